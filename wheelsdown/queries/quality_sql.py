"""DuckDB SQL equivalents of ``wheelsdown.queries.quality``, run against views named after the tables."""

MODEL_COLUMNS = """
    fl_year, fl_quarter, fl_month, day_of_month, day_of_week, day AS flight_date, airline, tail_number, origin, dest,
    origin_airport_id, dest_airport_id, origin_state, dest_state, crs_dep_time, crs_arr_time, crs_elapsed_time,
    distance, distance_group, dep_time_blk, crs_dep_time // 100 AS crs_dep_hour, crs_dep_time % 100 AS crs_dep_minute,
    arr_del15
"""

# CTEs that add the parsed date and the first failed validation rule to a relation named `records`.
VALIDATED_RECORDS = r"""
dated AS (
    SELECT *, split_part(trim(flight_date, ' '), ' ', 1) AS day_text,
           CASE WHEN day_text LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(day_text, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(day_text, '%m/%d/%Y')
                WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(day_text, '%Y-%m-%d')
           END::DATE AS day
    FROM records
),
judged AS (
    SELECT *,
           CASE WHEN cancelled = 1 THEN 'cancelled'
                WHEN diverted = 1 THEN 'diverted'
                WHEN arr_del15 IS NULL THEN 'no_label'
                WHEN day IS NULL THEN 'bad_date'
                WHEN distance > 0 AND crs_dep_time BETWEEN 0 AND 2359 AND crs_arr_time BETWEEN 0 AND 2359 THEN 'valid'
                ELSE 'bad_schedule'
           END AS verdict
    FROM dated
)
"""
WITH_VALIDATED = f"WITH records AS (FROM raw_flights), {VALIDATED_RECORDS}"

# CTE that splits each CSV line into unquoted fields.
EXPORT_FIELDS = """
export_fields AS (
    SELECT file_name, line_no, line_text,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) AS fields
    FROM export_lines
    WHERE file_name LIKE '%.csv'
)
"""

EXPORT_FILE_INVENTORY = f"""
WITH {EXPORT_FIELDS},
headers AS (
    SELECT file_name, fields,
           ['YEAR', 'QUARTER', 'MONTH', 'DAY_OF_MONTH', 'DAY_OF_WEEK', 'FL_DATE', 'OP_UNIQUE_CARRIER', 'TAIL_NUM',
            'ORIGIN', 'DEST', 'ORIGIN_AIRPORT_ID', 'DEST_AIRPORT_ID', 'ORIGIN_STATE_ABR', 'DEST_STATE_ABR',
            'CRS_DEP_TIME', 'CRS_ARR_TIME', 'CRS_ELAPSED_TIME', 'DISTANCE', 'DISTANCE_GROUP', 'DEP_TIME_BLK',
            'DEP_DELAY', 'DEP_DEL15', 'ARR_DELAY', 'ARR_DEL15', 'CANCELLED', 'CANCELLATION_CODE', 'DIVERTED',
            'CARRIER_DELAY', 'WEATHER_DELAY', 'NAS_DELAY', 'SECURITY_DELAY', 'LATE_AIRCRAFT_DELAY'] AS expected
    FROM export_fields
    WHERE line_no = 1
)
SELECT file_name,
       (SELECT count(*) FROM export_lines l WHERE l.file_name = h.file_name AND line_no > 1 AND line_text <> '')
           AS n_records,
       len(fields) AS n_columns,
       list_sort(list_filter(expected, lambda name: NOT list_contains(fields, name))) AS missing_columns,
       list_sort(list_filter(fields, lambda name: NOT list_contains(expected, name))) AS unknown_columns
FROM headers h
"""

RANGE_CHECKS = """
WITH allowed(column_name, low, high) AS (
    VALUES ('fl_month', 1, 12), ('day_of_month', 1, 31), ('day_of_week', 1, 7), ('cancelled', 0, 1), ('diverted', 0, 1)
),
cells AS (UNPIVOT raw_flights ON fl_month, day_of_month, day_of_week, cancelled, diverted INTO NAME column_name VALUE v)
SELECT column_name, min(v) AS min_value, max(v) AS max_value,
       count(*) FILTER (v < low OR v > high) AS n_out_of_range, n_out_of_range > 0 AS needs_check
FROM allowed LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

MISSING_VALUES = """
SELECT column_name, n_null, 100 * n_null / (SELECT count(*) FROM raw_flights) AS null_pct
FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM raw_flights) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
WHERE n_null > 0
"""

MONTHLY_ROW_COUNTS = """
SELECT fl_month, CASE WHEN fl_month BETWEEN 1 AND 12 THEN monthname(make_date(2000, fl_month, 1)) END AS month_name,
       count(*) AS n_records, sum(count(*)) OVER (ORDER BY fl_month) AS running_total
FROM raw_flights
WHERE fl_month IS NOT NULL
GROUP BY fl_month
"""

DUPLICATE_FLIGHT_COUNT = """
SELECT count(*) AS n_records,
       count(*) - count(DISTINCT (flight_date, airline, origin, dest, crs_dep_time)) AS n_duplicates,
       100 * n_duplicates / nullif(n_records, 0) AS duplicate_pct
FROM raw_flights
"""

DUPLICATE_FLIGHT_RECORDS = """
SELECT record_id, flight_date, airline, origin, dest, crs_dep_time, arr_del15,
       count(*) OVER (PARTITION BY flight_date, airline, origin, dest, crs_dep_time) AS n_in_key
FROM raw_flights
QUALIFY n_in_key > 1
"""

LEAKAGE_SCREEN = """
WITH screened AS (
    SELECT unnest(['fl_quarter', 'fl_month', 'day_of_month', 'day_of_week', 'crs_dep_time', 'crs_arr_time',
                   'crs_elapsed_time', 'distance', 'distance_group']) AS column_name, false AS is_post_departure
    UNION ALL
    SELECT unnest(['dep_delay', 'dep_del15', 'arr_delay', 'cancelled', 'diverted', 'carrier_delay', 'weather_delay',
                   'nas_delay', 'security_delay', 'late_aircraft_delay']), true
),
cells AS (
    UNPIVOT (SELECT try_cast(COLUMNS(* EXCLUDE (received_at)) AS DOUBLE) FROM raw_flights)
    ON COLUMNS(* EXCLUDE (arr_del15)) INTO NAME column_name VALUE v
)
SELECT column_name, is_post_departure, count(v + arr_del15) AS n_pairs,
       abs(nullif(corr(v, arr_del15), 'NaN')) AS abs_correlation, coalesce(abs_correlation > 0.5, false) AS is_high
FROM screened LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_post_departure
"""

CLEANING_LOG = f"""
{WITH_VALIDATED},
fates AS (
    SELECT CASE WHEN verdict <> 'valid' THEN verdict
                WHEN row_number() OVER (PARTITION BY verdict, day, airline, origin, dest, crs_dep_time) > 1
                THEN 'duplicate'
           END AS fate
    FROM judged
),
steps(step_no, step_name) AS (
    VALUES (1, 'cancelled'), (2, 'diverted'), (3, 'no_label'), (4, 'bad_date'), (5, 'bad_schedule'), (6, 'duplicate')
),
counted AS (
    SELECT step_no, step_name, count(fate) AS rows_removed,
           (SELECT count(*) FROM raw_flights) - sum(count(fate)) OVER (ORDER BY step_no) AS rows_after
    FROM steps LEFT JOIN fates ON fate = step_name
    GROUP BY step_no, step_name
)
SELECT step_no, step_name, rows_after + rows_removed AS rows_before, rows_removed, rows_after,
       coalesce(100 * rows_removed / nullif(rows_before, 0), 0) AS pct_removed
FROM counted
"""

CLEAN_RAW_FLIGHTS = f"""
{WITH_VALIDATED}
SELECT record_id, {MODEL_COLUMNS}
FROM judged
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY day, airline, origin, dest, crs_dep_time ORDER BY record_id) = 1
"""

DEDUP_PARTIAL_KEY = f"""
{WITH_VALIDATED}
SELECT record_id, day AS flight_date, airline, origin, dest, arr_del15
FROM judged
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY day, airline, origin, dest ORDER BY record_id) = 1
"""

MERGE_MONTHLY_DELIVERIES = f"""
{WITH_VALIDATED},
deliveries AS (
    SELECT source_file, row_number() OVER (ORDER BY min(received_at), source_file) AS load_order,
           count(*) AS n_records, count(*) FILTER (verdict <> 'valid') AS n_rejected
    FROM judged
    GROUP BY source_file
),
offers AS (
    SELECT load_order, min(record_id) AS offered,
           min(min(record_id)) OVER (
               PARTITION BY day, airline, origin, dest, crs_dep_time
               ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS held
    FROM judged JOIN deliveries USING (source_file)
    WHERE verdict = 'valid'
    GROUP BY day, airline, origin, dest, crs_dep_time, load_order
),
effects AS (
    SELECT deliveries.*, count(offered) FILTER (held IS NULL) AS n_inserted,
           count(*) FILTER (offered < held) AS n_replaced
    FROM deliveries LEFT JOIN offers USING (load_order)
    GROUP BY ALL
)
SELECT *, n_records - n_rejected - n_inserted - n_replaced AS n_skipped,
       sum(n_inserted) OVER (ORDER BY load_order) AS n_dataset_rows
FROM effects
"""
