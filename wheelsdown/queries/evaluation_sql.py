"""DuckDB SQL equivalents of ``wheelsdown.queries.evaluation``, run against views named after the source tables."""

WITH_SCORES = """
WITH scored AS (FROM flight_scores WHERE y_prob IS NOT NULL),
test_rows AS (FROM scored WHERE split_name = 'test'),
released AS (
    SELECT *, (y_prob >= threshold)::INT AS y_pred, y_prob >= threshold - 0.1 AND y_prob < threshold + 0.1 AS in_zone
    FROM test_rows JOIN model_registry USING (model_name)
),
ranked AS (
    SELECT *, dense_rank() OVER falling AS point_no,
           sum(y_true) OVER falling AS tp, sum(1 - y_true) OVER falling AS fp,
           nullif(sum(y_true) OVER whole, 0) AS delays, nullif(sum(1 - y_true) OVER whole, 0) AS on_time,
           sum(1 - y_true) OVER (PARTITION BY model_name, split_name, y_prob) AS on_time_tied
    FROM scored
    WINDOW whole AS (PARTITION BY model_name, split_name),
           falling AS (PARTITION BY model_name, split_name ORDER BY y_prob DESC)
),
points AS (
    SELECT model_name, split_name, point_no, y_prob AS threshold, tp, fp, delays, on_time FROM ranked
    UNION
    SELECT model_name, split_name, 0, NULL, 0, 0, delays, on_time FROM ranked
)
"""

# Precision, recall and F1, computed from the tp, fp and fn columns.
RATIOS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

OUTCOME_COUNTS = """
    count(*) FILTER (y_true = 1 AND y_prob >= threshold) AS tp,
    count(*) FILTER (y_true = 0 AND y_prob >= threshold) AS fp,
    count(*) FILTER (y_true = 1 AND y_prob < threshold) AS fn
"""

ROC_CURVE = f"""
{WITH_SCORES}
SELECT model_name, split_name, point_no, threshold, tp, fp, tp / delays AS tpr, fp / on_time AS fpr FROM points
"""

PRECISION_RECALL_CURVE = f"""
{WITH_SCORES}
SELECT model_name, split_name, point_no, threshold, tp + fp AS n_flagged,
       if(point_no = 0, 1, tp / (tp + fp)) AS precision, tp / delays AS recall
FROM points
"""

RANKING_METRICS = f"""
{WITH_SCORES}
SELECT model_name, split_name, count(*) AS n_scored, avg(y_true) AS prevalence,
       sum(y_true * (on_time - fp + on_time_tied / 2)) / max(delays * on_time) AS roc_auc,
       avg(tp / (tp + fp)) FILTER (y_true = 1) AS avg_precision, avg((y_prob - y_true) ** 2) AS brier
FROM ranked
GROUP BY model_name, split_name
"""

YOUDEN_THRESHOLD = f"""
{WITH_SCORES},
chosen AS (
    SELECT model_name, if(max(j) > 0, first(y_prob ORDER BY j DESC, y_prob DESC), 0.5) AS threshold
    FROM (SELECT *, tp * on_time - fp * delays AS j FROM ranked WHERE split_name = 'val')
    GROUP BY model_name
)
SELECT model_name, threshold, avg((y_prob >= threshold)::INT) FILTER (y_true = 1) AS tpr,
       avg((y_prob >= threshold)::INT) FILTER (y_true = 0) AS fpr, tpr - fpr AS youden_j
FROM scored JOIN chosen USING (model_name)
WHERE split_name = 'val'
GROUP BY model_name, threshold
"""

MODEL_COMPARISON_REPORT = f"""
{WITH_SCORES},
outcomes AS (
    SELECT model_name, split_name, threshold, avg(((y_prob >= threshold)::INT = y_true)::INT) AS accuracy,
           {OUTCOME_COUNTS}, {RATIOS}
    FROM scored JOIN ({YOUDEN_THRESHOLD}) USING (model_name)
    GROUP BY model_name, split_name, threshold
),
metrics AS (FROM outcomes JOIN ({RANKING_METRICS}) USING (model_name, split_name))
SELECT model_name, v.threshold,
       v.accuracy AS val_accuracy, v.roc_auc AS val_roc_auc, v.avg_precision AS val_avg_precision,
       v.precision AS val_precision, v.recall AS val_recall, v.f1 AS val_f1, v.brier AS val_brier,
       t.accuracy AS test_accuracy, t.roc_auc AS test_roc_auc, t.avg_precision AS test_avg_precision,
       t.precision AS test_precision, t.recall AS test_recall, t.f1 AS test_f1, t.brier AS test_brier,
       row_number() OVER (ORDER BY v.roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM metrics v JOIN metrics t USING (model_name)
WHERE v.split_name = 'val' AND t.split_name = 'test'
"""

CONFUSION_MATRIX = f"""
{WITH_SCORES},
cells(y_true, y_pred, error_type) AS (VALUES (1, 1, 'TP'), (1, 0, 'FN'), (0, 1, 'FP'), (0, 0, 'TN'))
SELECT model_name, c.y_true, c.y_pred, error_type,
       count(*) FILTER (r.y_true = c.y_true AND r.y_pred = c.y_pred) AS n_scored,
       coalesce(n_scored / nullif(count(*) FILTER (r.y_true = c.y_true), 0), 0) AS class_share
FROM released r, cells c
GROUP BY model_name, c.y_true, c.y_pred, error_type
"""

THRESHOLD_SWEEP = f"""
{WITH_SCORES},
grid AS (
    SELECT *, threshold_pct / 100 AS threshold FROM (SELECT *, unnest(range(5, 96)) AS threshold_pct FROM test_rows)
)
SELECT model_name, threshold_pct, threshold, {OUTCOME_COUNTS}, {RATIOS}
FROM grid
GROUP BY model_name, threshold_pct, threshold
"""

OPERATING_POINTS = f"""
WITH sweep AS ({THRESHOLD_SWEEP}),
goals AS (
    SELECT model_name, unnest(['best_f1', 'recall_80', 'precision_70']) AS goal,
           unnest([
               first(threshold ORDER BY f1 DESC, threshold),
               max(threshold) FILTER (recall >= 0.8),
               min(threshold) FILTER (precision >= 0.7)
           ]) AS threshold
    FROM sweep
    GROUP BY model_name
)
SELECT model_name, goal, threshold, precision, recall, f1 FROM goals LEFT JOIN sweep USING (model_name, threshold)
"""

THRESHOLD_SHIFT = f"""
SELECT model_name, r.threshold, first(s.threshold ORDER BY f1 DESC, s.threshold) AS best_f1_threshold,
       best_f1_threshold - r.threshold AS threshold_gap, max(f1) AS best_f1,
       max(f1) FILTER (s.threshold BETWEEN r.threshold - 0.01 AND r.threshold + 0.01) AS near_f1
FROM ({THRESHOLD_SWEEP}) s JOIN model_registry r USING (model_name)
GROUP BY model_name, r.threshold
"""

SCORE_HISTOGRAMS = f"""
{WITH_SCORES},
scoped AS (
    SELECT model_name, y_true, y_prob, 'all' AS scope FROM released
    UNION ALL
    SELECT model_name, y_true, y_prob, 'zone' FROM released WHERE in_zone
),
spans AS (
    SELECT model_name, y_true, scope, count(*) AS n, if(scope = 'all', 50, 20) AS n_bins,
           if(scope = 'all', 0, min(y_prob) - if(min(y_prob) = max(y_prob), 0.5, 0)) AS low,
           if(scope = 'all', 1, max(y_prob) + if(min(y_prob) = max(y_prob), 0.5, 0)) AS high
    FROM scoped
    GROUP BY model_name, y_true, scope
),
bins AS (
    SELECT *, low + (high - low) * bin_no / n_bins AS lower_edge,
           low + (high - low) * (bin_no + 1) / n_bins AS upper_edge
    FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM spans)
)
SELECT model_name, y_true, scope, bin_no, lower_edge, upper_edge,
       count(*) FILTER (y_prob >= lower_edge AND (y_prob < upper_edge OR bin_no = n_bins - 1)) AS n_scored,
       n_scored / max(n * (high - low) / n_bins) AS density
FROM bins JOIN scoped USING (model_name, y_true, scope)
GROUP BY model_name, y_true, scope, bin_no, lower_edge, upper_edge
"""

UNCERTAINTY_ZONE = f"""
{WITH_SCORES}
SELECT model_name, count(*) AS n_scored, count(*) FILTER (in_zone) AS n_zone, n_zone / n_scored AS zone_share,
       avg(y_true) FILTER (in_zone) AS zone_delay_rate, avg(y_prob) FILTER (y_true = 0) AS mean_prob_on_time,
       avg(y_prob) FILTER (y_true = 1) AS mean_prob_delayed, mean_prob_delayed - mean_prob_on_time AS separation
FROM released
GROUP BY model_name
"""

CALIBRATION_CURVE = f"""
{WITH_SCORES},
quantiles AS (
    SELECT model_name,
           list_transform(
               list_transform(range(1, 15), lambda k: k * (len(sorted) - 1)),
               lambda p: sorted[p // 15 + 1] + (sorted[(p + 14) // 15 + 1] - sorted[p // 15 + 1]) * (p % 15 / 15)
           ) AS edges
    FROM (SELECT model_name, list(y_prob ORDER BY y_prob) AS sorted FROM test_rows GROUP BY model_name)
)
SELECT model_name, bin_no, count(*) AS n_scored, avg(y_prob) AS mean_prob, avg(y_true) AS delay_rate
FROM (
    SELECT *, len(list_filter(edges, lambda edge: edge < y_prob)) AS bin_no
    FROM test_rows JOIN quantiles USING (model_name)
)
GROUP BY model_name, bin_no
"""
