"""Threshold metrics: confusion matrices, threshold sweeps and score distributions near the released threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    when,
)

from wheelsdown.evaluation.scores import (
    OUTCOMES,
    class_counts,
    outcome_counts,
    get_released_test_scores,
    filter_scored,
)
from wheelsdown.functions.ratios import f1_sort_key, precision_recall_f1, ratio_or_zero
from wheelsdown.functions.reshape import explode_rows
from wheelsdown.functions.schedule import utc_week_start
from wheelsdown.operators.binning import histogram, histogram_span
from wheelsdown.operators.lookups import prepare_lookup

LOWEST_PCT, HIGHEST_PCT = 5, 95
TARGET_RECALL_PCT = 80
TARGET_PRECISION_PCT = 70
NEAR_THRESHOLD_MARGIN = 0.01
UNCERTAINTY_ZONE_MARGIN = 0.1
FULL_RANGE_BINS = 50
UNCERTAINTY_ZONE_BINS = 20


def confusion_matrix(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each released model's confusion matrix on the test split, with each cell's share of its true class."""
    class_size = {1: col("tp") + col("fn"), 0: col("fp") + col("tn")}
    cells = (
        {
            "y_true": label,
            "y_pred": prediction,
            "error_type": name,
            "n_scored": col(name.lower()),
            "class_share": ratio_or_zero(name.lower(), class_size[label]),
        }
        for name, (label, prediction) in OUTCOMES.items()
    )
    return (
        get_released_test_scores(scores, registry)
        .groupBy("model_name")
        .agg(*outcome_counts())
        .select("model_name", explode_rows(cells))
    )


def count_by_threshold_bin(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count batch or streaming rows by ``reached_pct``, the highest whole-percent threshold that their score meets."""
    score = col("y_prob")
    # Floating-point error can push score * 100 across an integer, so check the nearest percent against the score.
    nearest_pct = rint(score * 100).cast("int")
    reached_pct = nearest_pct - (nearest_pct / 100 > score).cast("int")
    return scored_df.groupBy(*keys, reached_pct.alias("reached_pct")).agg(
        *class_counts(), *extra_aggs
    )


def compute_sweep_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per grid threshold from ``count_by_threshold_bin`` (<= 101 rows per group)."""
    y_pred = (col("reached_pct") >= col("threshold_pct")).cast("int")
    return (
        counts.withColumn(
            "threshold_pct", explode(sequence(lit(LOWEST_PCT), lit(HIGHEST_PCT)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            (col("threshold_pct") / 100).alias("threshold"),
            F.sum(y_pred * col("n_delays")).alias("tp"),
            F.sum(y_pred * col("n_on_time")).alias("fp"),
            F.sum((1 - y_pred) * col("n_delays")).alias("fn"),
        )
        .withColumns(precision_recall_f1())
    )


def _operating_point_struct() -> Column:
    return struct("threshold", "precision", "recall", "f1")


def best_f1_point() -> Column:
    """Aggregate a sweep to the threshold, precision, recall and F1 at maximum F1; ties go to the lowest threshold."""
    return max_by(
        _operating_point_struct(), struct(f1_sort_key(), -col("threshold_pct"))
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute each model's test precision, recall and F1 at thresholds 0.05 to 0.95 in one pass over the scores."""
    return compute_sweep_metrics(
        count_by_threshold_bin(filter_scored(scores, "test"), ["model_name"]),
        ["model_name"],
    )


def operating_points(sweep_df: DataFrame) -> DataFrame:
    """Select three thresholds per model from ``threshold_sweep``: the best by F1, the highest that meets the recall
    target and the lowest that meets the precision target. An unmet target yields a row with nulls.
    """

    def meets_target(target_pct: int, error_col: str) -> Column:
        tp = col("tp")
        return (tp > 0) & (100 * tp >= target_pct * (tp + col(error_col)))

    points_by_goal = {
        "best_f1": best_f1_point(),
        f"recall_{TARGET_RECALL_PCT}": F.max(
            when(meets_target(TARGET_RECALL_PCT, "fn"), _operating_point_struct())
        ),
        f"precision_{TARGET_PRECISION_PCT}": F.min(
            when(meets_target(TARGET_PRECISION_PCT, "fp"), _operating_point_struct())
        ),
    }
    return (
        sweep_df.groupBy("model_name")
        .agg(
            explode_rows(
                {"goal": goal, "point": point} for goal, point in points_by_goal.items()
            )
        )
        .select("model_name", "goal", "point.*")
    )


def threshold_shift(sweep_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each released threshold, and the best F1 near it, with the best-F1 point in ``threshold_sweep``."""
    released = col("released_threshold")
    is_near = col("threshold").between(
        released - NEAR_THRESHOLD_MARGIN, released + NEAR_THRESHOLD_MARGIN
    )
    return (
        sweep_df.join(
            registry.selectExpr("model_name", "threshold AS released_threshold"),
            "model_name",
        )
        .groupBy("model_name", released)
        .agg(
            best_f1_point().alias("best"),
            F.max(when(is_near, col("f1"))).alias("near_f1"),
        )
        .selectExpr(
            "model_name",
            "released_threshold AS threshold",
            "best.threshold AS best_f1_threshold",
            "best.threshold - released_threshold AS threshold_gap",
            "best.f1 AS best_f1",
            "near_f1",
        )
    )


def weekly_counts(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Count classes and outcomes per released model, UTC week of ``scored_at`` and threshold bin, across all splits."""
    scored_df = filter_scored(scores).join(
        registry.select("model_name", "threshold"), "model_name"
    )
    weekly_df = scored_df.withColumns(
        {
            "week_start": utc_week_start("scored_at"),
            "released_threshold": col("threshold"),
        }
    )
    return count_by_threshold_bin(
        weekly_df, ["model_name", "week_start", "released_threshold"], *outcome_counts()
    )


def weekly_drift(counts: DataFrame) -> DataFrame:
    """Compute weekly F1 at the released threshold and at the best grid threshold from ``weekly_counts``."""
    keys = ["model_name", "week_start", "released_threshold"]
    totals = struct(
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(name)
            for name in ("tp", "fp", "fn", "tn")
        )
    )
    n_scored = expr("tp + fp + fn + tn")
    return (
        compute_sweep_metrics(
            counts.withColumn("outcomes", totals), [*keys, "outcomes"]
        )
        .groupBy(*keys, "outcomes")
        .agg(best_f1_point().alias("best"))
        .select("*", "outcomes.*")
        .select(
            "model_name",
            "week_start",
            n_scored.alias("n_scored"),
            (expr("tp + fn") / n_scored).alias("prevalence"),
            "tp",
            "fp",
            "fn",
            precision_recall_f1()["f1"].alias("f1"),
            col("best.f1").alias("best_f1"),
            col("best.threshold").alias("best_f1_threshold"),
            (col("best.threshold") - col("released_threshold")).alias("threshold_gap"),
        )
    )


def _in_uncertainty_zone() -> Column:
    score = col("y_prob")
    threshold = col("threshold")
    return (score >= threshold - UNCERTAINTY_ZONE_MARGIN) & (
        score < threshold + UNCERTAINTY_ZONE_MARGIN
    )


def uncertainty_zone(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarise the test scores near each released model's threshold and the separation between class means."""
    mean_on_time, mean_delayed = (
        avg(when(col("y_true") == label, col("y_prob"))) for label in (0, 1)
    )
    return (
        get_released_test_scores(scores, registry)
        .groupBy("model_name")
        .agg(
            count("*").alias("n_scored"),
            count_if(_in_uncertainty_zone()).alias("n_zone"),
            (count_if(_in_uncertainty_zone()) / count("*")).alias("zone_share"),
            avg(when(_in_uncertainty_zone(), col("y_true"))).alias("zone_delay_rate"),
            mean_on_time.alias("mean_prob_on_time"),
            mean_delayed.alias("mean_prob_delayed"),
            (mean_delayed - mean_on_time).alias("separation"),
        )
    )


def score_histograms(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute test score densities per released model and true class, over [0, 1] and within the uncertainty zone."""
    scored_df = get_released_test_scores(scores, registry)
    keys = ["model_name", "y_true"]
    full_range_df = scored_df.withColumns(
        {"scope": lit("all"), "low": lit(0.0), "high": lit(1.0)}
    )
    zone_df = scored_df.filter(_in_uncertainty_zone()).withColumn("scope", lit("zone"))
    zone_with_bounds = zone_df.join(
        prepare_lookup(zone_df.groupBy(*keys).agg(*histogram_span("y_prob"))), keys
    )
    return (
        histogram(full_range_df, [*keys, "scope"], "y_prob", FULL_RANGE_BINS)
        .unionByName(
            histogram(
                zone_with_bounds, [*keys, "scope"], "y_prob", UNCERTAINTY_ZONE_BINS
            )
        )
        .withColumnRenamed("n_values", "n_scored")
    )
