"""DuckDB SQL reference implementations of ``wheelsdown.queries.errors``, over views named after the tables."""

from wheelsdown.queries.evaluation_sql import (
    OUTCOME_COUNTS,
    RANKING_METRICS,
    THRESHOLD_SHIFT,
    UNCERTAINTY_ZONE,
    WITH_SCORES,
)
from wheelsdown.queries.exploration_sql import DECILE_EDGES
from wheelsdown.queries.features_sql import TRAIN_ONLY_AUDIT

WITH_PREDICTIONS = f"""
{WITH_SCORES},
details AS (SELECT flight_id, airline, origin, dest, distance, crs_dep_time // 100 AS crs_dep_hour FROM flights),
labelled AS (
    SELECT *, avg((y_pred <> y_true)::INT) OVER (PARTITION BY model_name, y_true) AS overall
    FROM released JOIN details USING (flight_id)
)
"""
MISSES = "count(*) AS n_delays, sum(1 - y_pred) AS n_missed, avg(1 - y_pred) AS fn_rate"
FALSE_ALARMS = (
    "count(*) AS n_on_time, sum(y_pred) AS n_false_alarms, avg(y_pred) AS fp_rate"
)


def _build_subgroup_auc_sql(by: str) -> str:
    """Build CTEs that compute subgroup and overall AUC from the midranks of the delayed flights (Mann-Whitney U)."""
    auc_template = "(sum(y_true * {}) - sum(y_true) * (sum(y_true) + 1) / 2) / nullif(sum(y_true) * sum(1 - y_true), 0)"
    return f"""
    {WITH_PREDICTIONS},
    mean_ranks AS (
        SELECT *, (rank() OVER part + count(*) OVER part) / 2 AS in_part,
               (rank() OVER whole + count(*) OVER whole) / 2 AS in_whole
        FROM test_rows JOIN details USING (flight_id)
        WINDOW part AS (PARTITION BY model_name, {by} ORDER BY y_prob),
               whole AS (PARTITION BY model_name ORDER BY y_prob)
    ),
    models AS (SELECT model_name, {auc_template.format("in_whole")} AS overall_auc FROM mean_ranks GROUP BY model_name),
    subgroups AS (
        SELECT model_name, {by}, count(*) AS n_scored, sum(y_true) AS n_delays, avg(y_true) AS delay_rate,
               {auc_template.format("in_part")} AS roc_auc, overall_auc, roc_auc < overall_auc AS below_overall
        FROM mean_ranks JOIN models USING (model_name)
        WHERE {by} IS NOT NULL
        GROUP BY model_name, {by}, overall_auc
    )
    """


LABEL_PREDICTION_ERRORS = f"""
{WITH_PREDICTIONS}
SELECT flight_id, model_name, airline, origin, dest, distance, crs_dep_hour, y_true, y_prob, y_pred,
       if(y_pred = y_true, 'T', 'F') || if(y_pred = 1, 'P', 'N') AS error_type
FROM labelled
"""

SCORE_COVERAGE_CHECK = """
WITH expected AS (
    SELECT flight_id, arr_del15, if(fl_month = 4, 'val', 'test') AS split_name FROM flights WHERE fl_month IN (4, 6)
),
counted AS (
    SELECT s.model_name, s.split_name,
           (SELECT count(*) FROM expected e WHERE e.split_name = s.split_name) AS n_flights, count(*) AS n_scores,
           (
               SELECT count(*) FROM expected e
               WHERE e.split_name = s.split_name AND e.flight_id NOT IN (
                   SELECT flight_id FROM flight_scores o
                   WHERE o.model_name = s.model_name AND o.split_name = s.split_name
               )
           ) AS n_unscored,
           count(*) - count(arr_del15) AS n_unmatched, count(*) - count(y_prob) AS n_null_scores,
           count(*) FILTER (y_true <> arr_del15) AS n_label_conflicts
    FROM flight_scores s LEFT JOIN expected USING (flight_id, split_name)
    GROUP BY s.model_name, s.split_name
)
SELECT *, n_unscored + n_unmatched + n_null_scores + n_label_conflicts = 0 AS passed FROM counted
"""

MISSED_DELAYS_BY_AIRLINE = f"""
{WITH_PREDICTIONS}
SELECT model_name, airline, {MISSES}, overall AS overall_fn_rate, fn_rate > overall AS above_overall,
       n_delays >= 200 AS is_reliable
FROM labelled
WHERE y_true = 1 AND airline IS NOT NULL
GROUP BY model_name, airline, overall
"""

MISSED_DELAYS_BY_HOUR = f"""
{WITH_PREDICTIONS}
SELECT model_name, crs_dep_hour, {MISSES}, overall AS overall_fn_rate,
       row_number() OVER (PARTITION BY model_name ORDER BY fn_rate DESC, crs_dep_hour) <= 5 AS is_worst
FROM labelled
WHERE y_true = 1
GROUP BY model_name, crs_dep_hour, overall
"""

MISSED_DELAYS_BY_ORIGIN = f"""
{WITH_PREDICTIONS},
origins AS (SELECT model_name, origin, {MISSES} FROM labelled WHERE y_true = 1 AND origin IS NOT NULL GROUP BY ALL),
worst AS (
    SELECT model_name, origin, row_number() OVER (PARTITION BY model_name ORDER BY fn_rate DESC, origin) AS worst_rank
    FROM origins
    WHERE n_delays >= 100
    QUALIFY worst_rank <= 20
)
FROM origins LEFT JOIN worst USING (model_name, origin)
"""

MISSED_DELAYS_BY_DISTANCE = f"""
{WITH_PREDICTIONS},
delayed AS (FROM labelled WHERE y_true = 1),
deciles AS (
    SELECT model_name, {DECILE_EDGES} AS edges
    FROM (SELECT model_name, list(distance ORDER BY distance) AS sorted FROM delayed GROUP BY model_name)
),
binned AS (
    SELECT *, len(list_filter(edges[2:], lambda edge: edge < distance)) AS bin_no
    FROM delayed JOIN deciles USING (model_name)
)
SELECT model_name, bin_no, {MISSES}, median(distance) AS median_distance FROM binned GROUP BY model_name, bin_no
"""

FALSE_ALARMS_BY_AIRLINE = f"""
{WITH_PREDICTIONS}
SELECT model_name, airline, {FALSE_ALARMS}, overall AS overall_fp_rate, fp_rate > overall AS above_overall,
       n_on_time >= 200 AS is_reliable
FROM labelled
WHERE y_true = 0 AND airline IS NOT NULL
GROUP BY model_name, airline, overall
"""

FALSE_ALARMS_BY_HOUR = f"""
{WITH_PREDICTIONS}
SELECT model_name, crs_dep_hour, {FALSE_ALARMS}, overall AS overall_fp_rate
FROM labelled
WHERE y_true = 0
GROUP BY model_name, crs_dep_hour, overall
"""

AUC_BY_AIRLINE = f"""
{_build_subgroup_auc_sql("airline")}
FROM (FROM subgroups QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY n_scored DESC, airline) <= 10)
WHERE n_delays >= 10 AND n_scored - n_delays >= 10
"""

AUC_BY_HOUR = f"""
{_build_subgroup_auc_sql("crs_dep_hour")}
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY roc_auc, crs_dep_hour) <= 3 AS is_worst
FROM subgroups
WHERE n_delays >= 10 AND n_scored - n_delays >= 10
"""

ERROR_ANALYSIS_REPORT = f"""
{WITH_SCORES},
outcomes AS (
    SELECT model_name, threshold, count(*) AS n, {OUTCOME_COUNTS} FROM released GROUP BY model_name, threshold
),
airlines AS (
    SELECT model_name, first(airline ORDER BY roc_auc DESC, airline) AS best_airline,
           first(airline ORDER BY roc_auc, airline) AS worst_airline
    FROM ({AUC_BY_AIRLINE})
    GROUP BY model_name
)
SELECT model_name, outcomes.threshold, n AS n_scored, tp, fn, fp, n - tp - fn - fp AS tn,
       fn / nullif(tp + fn, 0) AS fn_rate, fp / nullif(fp + tn, 0) AS fp_rate,
       roc_auc, separation, zone_share, best_f1_threshold, best_f1, best_airline, worst_airline
FROM outcomes
JOIN (FROM ({RANKING_METRICS}) WHERE split_name = 'test') USING (model_name)
JOIN ({UNCERTAINTY_ZONE}) USING (model_name)
JOIN ({THRESHOLD_SHIFT}) USING (model_name)
LEFT JOIN airlines USING (model_name)
"""


def _build_findings_sql(
    section: str,
    source_sql: str,
    subject_col: str,
    n_flights: str,
    order_by: str,
    condition: str,
) -> str:
    return f"""
    SELECT model_name, '{section}' AS section, {subject_col}::VARCHAR AS subject, {n_flights} AS n_flights,
           {order_by.split()[0]} AS value,
           row_number() OVER (PARTITION BY model_name ORDER BY {order_by}, {subject_col}) AS place
    FROM ({source_sql})
    WHERE {condition}
    """


PROFILE_FINDINGS = [
    (
        "missed_delays_by_airline",
        MISSED_DELAYS_BY_AIRLINE,
        "airline",
        "n_delays",
        "fn_rate DESC",
        "is_reliable",
    ),
    (
        "missed_delays_by_hour",
        MISSED_DELAYS_BY_HOUR,
        "crs_dep_hour",
        "n_delays",
        "fn_rate DESC",
        "is_worst",
    ),
    (
        "missed_delays_by_origin",
        MISSED_DELAYS_BY_ORIGIN,
        "origin",
        "n_delays",
        "fn_rate DESC",
        "worst_rank > 0",
    ),
    (
        "missed_delays_by_distance",
        MISSED_DELAYS_BY_DISTANCE,
        "bin_no",
        "n_delays",
        "fn_rate DESC",
        "true",
    ),
    (
        "false_alarms_by_airline",
        FALSE_ALARMS_BY_AIRLINE,
        "airline",
        "n_on_time",
        "fp_rate DESC",
        "is_reliable",
    ),
    (
        "false_alarms_by_hour",
        FALSE_ALARMS_BY_HOUR,
        "crs_dep_hour",
        "n_on_time",
        "fp_rate DESC",
        "true",
    ),
    ("auc_by_airline", AUC_BY_AIRLINE, "airline", "n_scored", "roc_auc", "true"),
    ("auc_by_hour", AUC_BY_HOUR, "crs_dep_hour", "n_scored", "roc_auc", "is_worst"),
]
FINDINGS_REPORT = f"""
SELECT * RENAME (place AS worst_rank)
FROM (
    {"UNION ALL".join(_build_findings_sql(*section) for section in PROFILE_FINDINGS)}
    UNION ALL
    SELECT model_name, 'train_only_audit', flag, NULL, passed::DOUBLE, NULL
    FROM model_registry,
         (UNPIVOT (SELECT COLUMNS('_ok$') FROM ({TRAIN_ONLY_AUDIT})) ON COLUMNS(*) INTO NAME flag VALUE passed)
)
WHERE model_name IN ({WITH_SCORES} SELECT model_name FROM released)
"""
