"""DuckDB SQL equivalents of ``wheelsdown.queries.exploration``, run against views named after the source tables."""

SPLIT_FLIGHTS = """
split_flights AS (
    SELECT *, CASE WHEN fl_month <= 3 THEN 'train' WHEN fl_month = 4 THEN 'val' ELSE 'test' END AS split_name
    FROM flights
    WHERE fl_month IN (1, 2, 3, 4, 6)
)
"""

CONTINUOUS_VALUES = """
continuous AS (
    UNPIVOT (
        SELECT arr_del15, crs_dep_time::DOUBLE AS crs_dep_time, crs_arr_time::DOUBLE AS crs_arr_time,
               crs_elapsed_time, distance
        FROM flights
    ) ON COLUMNS(* EXCLUDE (arr_del15)) INTO NAME column_name VALUE v
)
"""

# Distinct decile edges of the ascending list column `sorted`. Positions are computed with integer arithmetic.
DECILE_EDGES = """
list_sort(list_distinct(list_transform(
    list_transform(range(11), lambda k: k * (len(sorted) - 1)),
    lambda p: sorted[p // 10 + 1] + (sorted[(p + 9) // 10 + 1] - sorted[p // 10 + 1]) * (p % 10 / 10)
)))
"""

EXPLORE_FLIGHTS_REPORT = """
SELECT count(*) AS n_flights, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(DISTINCT airline) AS n_airlines, count(DISTINCT origin) AS n_origins, count(DISTINCT dest) AS n_dests,
       count(*) FILTER (arr_del15 = 0) AS n_on_time, count(*) FILTER (arr_del15 = 1) AS n_delayed,
       avg(arr_del15) AS delay_rate, n_on_time / nullif(n_delayed, 0) AS imbalance_ratio,
       count(*) FILTER (fl_month IN (1, 2, 3)) AS train_flights,
       avg(arr_del15) FILTER (fl_month IN (1, 2, 3)) AS train_delay_rate,
       count(*) FILTER (fl_month = 4) AS val_flights, avg(arr_del15) FILTER (fl_month = 4) AS val_delay_rate,
       count(*) FILTER (fl_month = 6) AS test_flights, avg(arr_del15) FILTER (fl_month = 6) AS test_delay_rate
FROM flights
"""

CLASS_BALANCE = """
SELECT count(*) FILTER (arr_del15 = 0) AS n_on_time, count(*) FILTER (arr_del15 = 1) AS n_delayed,
       100 * avg(1 - arr_del15) AS on_time_pct, 100 * avg(arr_del15) AS delayed_pct,
       n_on_time / nullif(n_delayed, 0) AS imbalance_ratio, avg(1 - arr_del15) AS naive_accuracy
FROM flights
"""

DELAY_BY_MONTH = """
SELECT fl_month,
       CASE WHEN fl_month BETWEEN 1 AND 12 THEN strftime(make_date(2000, fl_month, 1), '%b') END AS month_name,
       count(*) AS n_flights, avg(arr_del15) AS delay_rate
FROM flights
WHERE fl_month IS NOT NULL
GROUP BY fl_month
"""

DAILY_DELAY_TREND = """
SELECT flight_date, count(*) AS n_flights, avg(arr_del15) AS delay_rate,
       avg(avg(arr_del15)) OVER (ORDER BY flight_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS rolling_rate
FROM flights
GROUP BY flight_date
"""

DELAY_BY_WEEKDAY = """
WITH days AS (
    SELECT day_of_week,
           CASE WHEN day_of_week > 0 THEN ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week]
           END AS day_name,
           count(*) AS n_flights, avg(arr_del15) AS delay_rate, (SELECT avg(arr_del15) FROM flights) AS overall_rate
    FROM flights
    WHERE day_of_week IS NOT NULL
    GROUP BY day_of_week
)
SELECT *, delay_rate > overall_rate AS above_overall FROM days
"""

DELAY_BY_HOUR = """
SELECT crs_dep_time // 100 AS crs_dep_hour, count(*) AS n_flights, avg(arr_del15) AS delay_rate
FROM flights
GROUP BY crs_dep_hour
"""

BUSIEST_AIRLINE_DELAYS = """
WITH busiest AS (
    SELECT airline, count(*) AS n_flights, avg(arr_del15) AS delay_rate,
           (SELECT avg(arr_del15) FROM flights) AS overall_rate
    FROM flights
    WHERE airline IS NOT NULL
    GROUP BY airline
    ORDER BY n_flights DESC, airline
    LIMIT 15
)
SELECT airline, n_flights, delay_rate, row_number() OVER (ORDER BY delay_rate, airline) AS rate_rank,
       overall_rate, delay_rate > overall_rate AS above_overall
FROM busiest
"""

BUSIEST_AIRPORT_DELAYS = """
WITH busiest AS (
    SELECT airport_role, airport, count(*) AS n_flights, avg(arr_del15) AS delay_rate,
           (SELECT avg(arr_del15) FROM flights) AS overall_rate
    FROM (UNPIVOT flights ON origin, dest INTO NAME airport_role VALUE airport)
    GROUP BY airport_role, airport
    QUALIFY row_number() OVER (PARTITION BY airport_role ORDER BY count(*) DESC, airport) <= 20
)
SELECT airport_role, airport, n_flights, delay_rate,
       row_number() OVER (PARTITION BY airport_role ORDER BY delay_rate, airport) AS rate_rank,
       overall_rate, delay_rate > overall_rate AS above_overall
FROM busiest
"""

DELAY_BY_DISTANCE_DECILE = f"""
WITH deciles AS (SELECT {DECILE_EDGES} AS edges FROM (SELECT list(distance ORDER BY distance) AS sorted FROM flights)),
bins AS (
    SELECT i, edges[i] AS lower_edge, coalesce(edges[i + 1], edges[i]) AS upper_edge
    FROM (SELECT edges, unnest(range(1, greatest(len(edges), 2))) AS i FROM deciles)
)
SELECT row_number() OVER (ORDER BY lower_edge) AS bin_no, lower_edge, upper_edge,
       count(*) AS n_flights, avg(arr_del15) AS delay_rate
FROM flights JOIN bins ON (distance > lower_edge OR i = 1) AND distance <= upper_edge
GROUP BY lower_edge, upper_edge
"""

SCHEDULE_HISTOGRAMS = f"""
WITH {CONTINUOUS_VALUES},
spans AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM continuous
    GROUP BY column_name
),
bins AS (
    SELECT column_name, bin_no, low + (high - low) * bin_no / 60 AS lower_edge,
           low + (high - low) * (bin_no + 1) / 60 AS upper_edge
    FROM (SELECT *, unnest(range(60)) AS bin_no FROM spans)
)
SELECT bins.*, count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 59)) AS n_values
FROM bins JOIN continuous USING (column_name)
GROUP BY ALL
"""

BOX_STATS_BY_CLASS = f"""
WITH {CONTINUOUS_VALUES},
boxes AS (
    SELECT column_name, arr_del15, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM continuous
    GROUP BY column_name, arr_del15
)
SELECT column_name, arr_del15, count(*) AS n_values, q1, median, q3,
       least(min(v) FILTER (v >= low), q1) AS whisker_low, greatest(max(v) FILTER (v <= high), q3) AS whisker_high,
       count(*) FILTER (v < low OR v > high) AS n_outliers
FROM continuous JOIN boxes USING (column_name, arr_del15)
GROUP BY column_name, arr_del15, q1, median, q3
"""

CATEGORY_CARDINALITY = """
WITH names AS (
    SELECT unnest(['airline', 'tail_number', 'origin', 'dest', 'origin_state', 'dest_state', 'dep_time_blk'])
               AS column_name,
           (SELECT nullif(count(*), 0) FROM flights) AS n_flights
),
counts AS (
    SELECT column_name, v, count(*) AS n
    FROM (
        UNPIVOT flights ON airline, tail_number, origin, dest, origin_state, dest_state, dep_time_blk
        INTO NAME column_name VALUE v
    )
    GROUP BY column_name, v
)
SELECT column_name, count(v) AS n_distinct, first(v ORDER BY n DESC, v) AS top_value,
       100 * max(n) / n_flights AS top_value_pct, 100 * (n_flights - coalesce(sum(n), 0)) / n_flights AS null_pct,
       if(count(v) > 50, 'target_encode', 'one_hot') AS encoding_note
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name, n_flights
"""

CORRELATION_MATRIX = """
WITH names AS (
    SELECT unnest(['fl_quarter', 'fl_month', 'day_of_month', 'day_of_week', 'crs_dep_time', 'crs_arr_time',
                   'crs_elapsed_time', 'distance', 'distance_group', 'crs_dep_hour', 'crs_dep_minute', 'arr_del15'])
               AS name,
           unnest(range(1, 13)) AS i
),
numbers AS (
    SELECT [fl_quarter, fl_month, day_of_month, day_of_week, crs_dep_time, crs_arr_time, crs_elapsed_time, distance,
            distance_group, crs_dep_time // 100, crs_dep_time % 100, arr_del15]::DOUBLE[] AS v
    FROM flights
)
SELECT a.name AS column_a, b.name AS column_b, count(v[a.i] + v[b.i]) AS n_pairs,
       nullif(corr(v[a.i], v[b.i]), 'NaN') AS correlation
FROM names a JOIN names b ON b.i <= a.i LEFT JOIN numbers ON true
GROUP BY column_a, column_b
"""

LABEL_CORRELATIONS = f"""
SELECT column_b AS column_name, false AS is_post_departure, n_pairs, abs(correlation) AS abs_correlation,
       coalesce(abs_correlation > 0.5, false) AS is_high,
       row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, column_b) AS correlation_rank
FROM ({CORRELATION_MATRIX})
WHERE column_a = 'arr_del15' AND column_b <> column_a
"""

SPLIT_SUMMARY = f"""
WITH {SPLIT_FLIGHTS}
SELECT split_name, count(*) AS n_flights, avg(arr_del15) AS delay_rate,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_splits,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM split_flights
GROUP BY split_name
"""

SPLIT_DATE_OVERLAP = f"""
WITH {SPLIT_FLIGHTS},
days AS (SELECT DISTINCT split_name, flight_date FROM split_flights),
pairs AS (
    SELECT split_a, split_b,
           (SELECT count(*) FROM days WHERE split_name = split_a) AS n_dates_a,
           (SELECT count(*) FROM days WHERE split_name = split_b) AS n_dates_b,
           (
               SELECT count(*) FROM days a JOIN days b USING (flight_date)
               WHERE a.split_name = split_a AND b.split_name = split_b
           ) AS n_shared_dates
    FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) AS named(split_a, split_b)
)
SELECT *, n_shared_dates = 0 AS passed FROM pairs
"""
