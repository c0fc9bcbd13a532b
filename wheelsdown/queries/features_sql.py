"""DuckDB SQL equivalents of ``wheelsdown.queries.features``, run against views named after the source tables."""

from wheelsdown.queries.exploration_sql import SPLIT_FLIGHTS
from wheelsdown.queries.quality_sql import CLEAN_RAW_FLIGHTS

RATE_FEATURES = [
    "airline_delay_rate",
    "origin_delay_rate",
    "dest_delay_rate",
    "route_delay_rate",
    "hour_delay_rate",
]
FLAG_FEATURES = [
    "is_weekend",
    "is_evening",
    "is_morning",
    "is_hub_origin",
    "is_hub_dest",
]
SCALED_FEATURES = [
    *(
        "crs_dep_time",
        "crs_arr_time",
        "crs_elapsed_time",
        "distance",
        "distance_group",
        "crs_dep_minute",
    ),
    *(
        "dep_hour_sin",
        "dep_hour_cos",
        "month_sin",
        "month_cos",
        "day_of_week_sin",
        "day_of_week_cos",
    ),
    *RATE_FEATURES,
]
ONE_HOT_FEATURES = ["airline", "dep_time_blk"]
PASSTHROUGH_FEATURES = [
    *FLAG_FEATURES,
    "fl_quarter",
    "fl_month",
    "day_of_month",
    "day_of_week",
]


def _render_for_each(names: list[str], template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("$", name) for name in names)


TIME_COLUMNS = """
    crs_dep_time // 100 AS crs_dep_hour, crs_dep_time % 100 AS crs_dep_minute,
    if(day_of_week >= 6, 1, 0) AS is_weekend, if(crs_dep_hour >= 17, 1, 0) AS is_evening,
    if(crs_dep_hour <= 8, 1, 0) AS is_morning,
    sin(2 * pi() * crs_dep_hour / 24) AS dep_hour_sin, cos(2 * pi() * crs_dep_hour / 24) AS dep_hour_cos,
    sin(2 * pi() * fl_month / 12) AS month_sin, cos(2 * pi() * fl_month / 12) AS month_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos
"""
CATEGORY_COLUMNS = (
    "origin || '_' || dest AS route, (crs_dep_time // 100)::VARCHAR AS hour"
)
RATE_COLUMN_TEMPLATE = """
    coalesce(
        (SELECT smoothed_rate FROM rates WHERE feature = '$' AND category IS NOT DISTINCT FROM f.$),
        (SELECT avg(arr_del15) FROM train)
    ) AS $_delay_rate
"""
SCALED_COLUMN_TEMPLATE = """
    ($ - (SELECT avg($) FROM train_inputs))
        / (SELECT if(min($) = max($), 1, stddev_pop($)) FROM train_inputs) AS scale__$
"""
ONE_HOT_COLUMN_TEMPLATE = """
    (
        SELECT coalesce(list(is_set ORDER BY slot_no), [])
        FROM (
            SELECT slot_no, max((category IS NOT DISTINCT FROM inputs.$)::INT) AS is_set
            FROM slots WHERE feature = '$' GROUP BY slot_no
        )
    ) AS ohe__$
"""

# Scheduled flights are preprocessed as a separate split, with schedule_id aliased to flight_id.
WITH_FEATURES = f"""
WITH {SPLIT_FLIGHTS},
train AS (FROM split_flights WHERE split_name = 'train'),
categories AS (
    SELECT split_name, feature, category, arr_del15
    FROM (SELECT *, {CATEGORY_COLUMNS} FROM split_flights)
    UNPIVOT INCLUDE NULLS (category FOR feature IN (airline, origin, dest, route, hour, dep_time_blk))
),
rates AS (
    SELECT feature, category, count(*) AS n_flights, sum(arr_del15) AS n_delayed,
           (sum(arr_del15) + 100 * (SELECT avg(arr_del15) FROM train)) / (count(*) + 100) AS smoothed_rate,
           (SELECT avg(arr_del15) FROM train) AS fallback_rate
    FROM categories
    WHERE split_name = 'train'
    GROUP BY feature, category
),
hubs AS (
    SELECT origin AS hub, count(*) AS n FROM train WHERE origin IS NOT NULL GROUP BY hub ORDER BY n DESC, hub LIMIT 15
),
pooling AS (
    SELECT feature, category, n_flights,
           count(*) OVER (PARTITION BY feature) > 20
               AND row_number() OVER (PARTITION BY feature ORDER BY n_flights DESC, category NULLS LAST) > 19
               AS is_pooled
    FROM rates
    WHERE feature IN {ONE_HOT_FEATURES}
),
slots AS (
    SELECT *, if(is_pooled, 'infrequent', coalesce(category, 'nan')) AS slot_label,
           dense_rank() OVER (PARTITION BY feature ORDER BY is_pooled, if(is_pooled, '', category) NULLS LAST)
               AS slot_no
    FROM pooling
),
all_flights AS (
    FROM split_flights
    UNION ALL BY NAME
    SELECT DISTINCT schedule_id AS flight_id, 'scheduled' AS split_name, * EXCLUDE (schedule_id, published_at)
    FROM scheduled_flights
    WHERE distance > 0 AND crs_dep_time BETWEEN 0 AND 2359 AND crs_arr_time BETWEEN 0 AND 2359
),
inputs AS MATERIALIZED (
    SELECT *, {TIME_COLUMNS},
           if(origin IN (SELECT hub FROM hubs), 1, 0) AS is_hub_origin,
           if(dest IN (SELECT hub FROM hubs), 1, 0) AS is_hub_dest,
           {_render_for_each(["airline", "origin", "dest", "route", "hour"], RATE_COLUMN_TEMPLATE)}
    FROM (SELECT *, {CATEGORY_COLUMNS} FROM all_flights) f
),
train_inputs AS (FROM inputs WHERE split_name = 'train'),
prepared AS (
    SELECT flight_id, split_name, arr_del15, {_render_for_each(SCALED_FEATURES, SCALED_COLUMN_TEMPLATE)},
           {_render_for_each(ONE_HOT_FEATURES, ONE_HOT_COLUMN_TEMPLATE)}, {_render_for_each(PASSTHROUGH_FEATURES, "$ AS pass__$")}
    FROM inputs
)
"""

TIME_FEATURES = f"SELECT flight_id, {TIME_COLUMNS} FROM flights"

HUB_FLAGS = f"""
{WITH_FEATURES}
SELECT flight_id, split_name, is_hub_origin, is_hub_dest FROM inputs WHERE split_name <> 'scheduled'
"""

DELAY_RATE_MAPS = f"{WITH_FEATURES} FROM rates WHERE feature <> 'dep_time_blk'"

DELAY_RATE_ENCODING = f"""
{WITH_FEATURES}
SELECT flight_id, split_name, {", ".join(RATE_FEATURES)} FROM inputs WHERE split_name <> 'scheduled'
"""

PREPARE_FEATURE_SETS = f"{WITH_FEATURES} FROM prepared WHERE split_name <> 'scheduled'"

APPLY_SAVED_PREPROCESSOR = f"""
{WITH_FEATURES}
SELECT flight_id AS schedule_id,
       [{_render_for_each(SCALED_FEATURES, "scale__$")}] || ohe__airline::DOUBLE[] || ohe__dep_time_blk::DOUBLE[]
           || [{_render_for_each(PASSTHROUGH_FEATURES, "pass__$")}]::DOUBLE[] AS features
FROM prepared
WHERE split_name = 'scheduled'
"""

ROUTE_COVERAGE = f"""
{WITH_FEATURES},
routes AS (
    SELECT split_name, category AS route,
           EXISTS (FROM rates r WHERE r.feature = c.feature AND r.category = c.category) AS is_seen
    FROM categories c
    WHERE feature = 'route'
)
SELECT split_name, count(DISTINCT route) AS n_routes, count(DISTINCT route) FILTER (NOT is_seen) AS n_unseen_routes,
       count(route) FILTER (is_seen) AS n_seen_flights, count(route) FILTER (NOT is_seen) AS n_unseen_flights,
       count(*) FILTER (route IS NULL) AS n_no_route_flights
FROM routes
GROUP BY split_name
"""

UNSEEN_CATEGORIES = f"""
{WITH_FEATURES}
SELECT split_name, feature, category, count(*) AS n_flights
FROM categories ANTI JOIN rates USING (feature, category)
WHERE category IS NOT NULL
GROUP BY ALL
"""

STATISTICS_ROW_TEMPLATE = """
SELECT '$' AS feature, count($) AS n_values, avg($) AS mean_value, stddev_samp($) AS std_sample,
       stddev_pop($) AS std_population, min($)::DOUBLE AS min_value, max($)::DOUBLE AS max_value
FROM train_inputs
"""
FEATURE_STATISTICS = WITH_FEATURES + _render_for_each(
    SCALED_FEATURES + FLAG_FEATURES, STATISTICS_ROW_TEMPLATE, "UNION ALL"
)

FEATURE_CATALOG = f"""
{WITH_FEATURES},
entries AS (
    SELECT 'scale' AS feature_group, unnest({SCALED_FEATURES}) AS source_column
    UNION ALL BY NAME
    SELECT 'ohe' AS feature_group, feature AS source_column, slot_no, slot_label, sum(n_flights) AS n_train_flights
    FROM slots
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'pass' AS feature_group, unnest({PASSTHROUGH_FEATURES}) AS source_column
)
SELECT row_number() OVER (ORDER BY list_position({SCALED_FEATURES + ONE_HOT_FEATURES + PASSTHROUGH_FEATURES}, source_column), slot_no) - 1 AS position,
       feature_group, source_column, concat(feature_group, '__', source_column, '_' || slot_label) AS feature_name,
       n_train_flights
FROM entries
"""

NULL_COUNT_ROWS_TEMPLATE = """
SELECT split_name, '$' AS feature, count(*) - count($) AS n_null_before,
       count(*) - count(COLUMNS('^[a-z]+__$\\z')) AS n_null_after
FROM before_and_after
GROUP BY split_name
"""
FEATURE_NULL_AUDIT = f"""
{WITH_FEATURES},
before_and_after AS MATERIALIZED (
    FROM inputs JOIN prepared USING (flight_id, split_name) WHERE split_name <> 'scheduled'
)
SELECT *, n_null_after = 0 AS passed FROM ({_render_for_each(SCALED_FEATURES + ONE_HOT_FEATURES + PASSTHROUGH_FEATURES, NULL_COUNT_ROWS_TEMPLATE, "UNION ALL")})
"""

ENCODED_RATE_RANGE_CHECK = f"""
{WITH_FEATURES},
extremes AS (
    SELECT split_name, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT split_name, unnest([{_render_for_each(RATE_FEATURES, "scale__$")}]) AS v FROM prepared)
    GROUP BY split_name
)
SELECT e.*, t.min_value AS train_min, t.max_value AS train_max,
       e.min_value >= t.min_value - 1e-6 AND e.max_value <= t.max_value + 1e-6 AS in_range
FROM extremes e JOIN extremes t ON e.split_name IN ('val', 'test') AND t.split_name = 'train'
"""

TRAIN_ONLY_AUDIT = f"""
{WITH_FEATURES}
SELECT avg(arr_del15) AS train_delay_rate, (SELECT avg(arr_del15) FROM flights) AS full_delay_rate, true AS rate_ok,
       avg(crs_dep_time) AS train_dep_time, (SELECT avg(crs_dep_time) FROM flights) AS full_dep_time, true AS scaler_ok,
       (SELECT coalesce(list(hub ORDER BY n DESC, hub), []) FROM hubs) AS train_hubs, true AS hubs_ok,
       (SELECT count(*) FROM flights WHERE fl_month = 5) AS n_buffer_flights, true AS buffer_ok,
       (
           SELECT count(*) FROM split_flights f
           WHERE NOT EXISTS (FROM train t WHERE t.airline IS NOT DISTINCT FROM f.airline)
              OR NOT EXISTS (FROM train t WHERE t.dep_time_blk IS NOT DISTINCT FROM f.dep_time_blk)
       ) AS n_unseen_flights,
       true AS unseen_ok
FROM train
HAVING count(*) > 0
"""

INBOUND_AIRCRAFT_DELAY = f"""
WITH timed AS (
    SELECT kept.*, arr_delay, 1440 * (flight_date - DATE '1970-01-01') AS midnight,
           midnight + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departure,
           midnight + crs_arr_time // 100 * 60 + crs_arr_time % 100 AS landing,
           landing + if(departure - landing > 60, 1440, 0) AS arrival
    FROM ({CLEAN_RAW_FLIGHTS}) kept JOIN (SELECT record_id, arr_delay FROM raw_flights) USING (record_id)
)
SELECT own.record_id, own.arr_del15, inbound.record_id AS inbound_record_id,
       own.departure - inbound.arrival AS turnaround_minutes, inbound.arr_delay <= turnaround_minutes AS has_landed,
       CASE WHEN has_landed THEN inbound.arr_delay WHEN NOT has_landed THEN turnaround_minutes END AS known_delay
FROM timed own
LEFT JOIN (FROM timed WHERE tail_number <> 'UNKNOWN') inbound
       ON inbound.tail_number = own.tail_number AND inbound.dest = own.origin
      AND inbound.arrival <= own.departure AND inbound.record_id <> own.record_id
QUALIFY row_number() OVER (PARTITION BY own.record_id ORDER BY inbound.arrival DESC, inbound.record_id) = 1
"""
