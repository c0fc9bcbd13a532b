"""Exact, tie-aware ranking metrics and curves.

Rows are pre-aggregated by distinct score, which removes skew from tied scores before any shuffle. The counts are then
sorted within balanced score ranges, so no model's curve is ever sorted by a single task.

AUC is derived from the pair margin in the ``lead`` column: the number of concordant (delayed, on-time) pairs, where the
delayed row scores higher, minus the number of discordant pairs. Ties contribute zero, and the margins of consecutive
score blocks can be merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, struct, when

from wheelsdown.evaluation.scores import class_counts, filter_scored
from wheelsdown.functions.ratios import ratio
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.operators.ordering import ValueRanges, with_running_totals
from wheelsdown.sources.workspace import checkpoint

MODEL_AND_SPLIT = ("model_name", "split_name")
DEFAULT_THRESHOLD = 0.5
AUC_HISTOGRAM_BINS = 2**14


def _pair_count() -> Column:
    return col("n_delays").cast("double") * col("n_on_time")


def auc_from_pair_margin() -> Column:
    """Compute AUC from the ``n_delays``, ``n_on_time`` and ``lead`` columns; null if either class is absent."""
    return ratio(_pair_count() + col("lead"), 2 * _pair_count())


def merge_score_blocks(
    blocks: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's score blocks into one row. Blocks must be disjoint, with scores ascending by ``order_col``."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concordant = col("n_delays").cast("double") * F.sum("n_on_time").over(
        running_window
    )
    discordant = col("n_on_time").cast("double") * F.sum("n_delays").over(
        running_window
    )
    return (
        blocks.withColumn("lead", col("lead") + (concordant - discordant))
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_delays", "n_on_time", "lead", *sum_cols)
            )
        )
    )


def grouped_auc(
    scored_df: DataFrame, keys: Sequence[str], ranges: ValueRanges | None = None
) -> DataFrame:
    """Compute ``n_delays``, ``n_on_time`` and ``roc_auc`` per group, including groups with null keys.

    Pass ``ranges`` fitted on the raw scores if ``scored_df`` is expensive to compute.
    """
    ranges = ranges or ValueRanges.fit(scored_df, "y_prob")
    score_counts = scored_df.groupBy(*keys, "y_prob").agg(
        *class_counts(), lit(0.0).alias("lead")
    )
    per_range = merge_score_blocks(
        ranges.assign(score_counts, "y_prob"), [*keys, "range_no"], "y_prob"
    )
    return (
        merge_score_blocks(per_range, keys, "range_no")
        .withColumn("roc_auc", auc_from_pair_margin())
        .drop("lead")
    )


def _counts_by_threshold(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` with each distinct score as the threshold, numbered in descending order."""
    score_counts = scored_df.groupBy(*keys, "y_prob").agg(
        *class_counts(), lit(1).alias("n_points")
    )
    count_cols = ["n_delays", "n_on_time", "n_points"]
    curve = with_running_totals(
        score_counts,
        keys,
        "y_prob",
        count_cols,
        ValueRanges.fit(scored_df, "y_prob"),
        descending=True,
    )
    return curve.withColumnsRenamed(
        {
            "running_n_delays": "tp",
            "running_n_on_time": "fp",
            "running_n_points": "point_no",
        }
    )


def _curve_points(scores: DataFrame) -> DataFrame:
    """Return the threshold counts per model and split, plus an initial point 0 with no predicted positives."""
    multipliers = when(col("point_no") == 1, lit([0, 1])).otherwise(lit([1]))
    return (
        _counts_by_threshold(filter_scored(scores), MODEL_AND_SPLIT)
        .withColumn("started", explode(multipliers))
        .withColumns(
            {name: col(name) * col("started") for name in ("point_no", "tp", "fp")}
        )
        .withColumn("threshold", when(col("started") == 1, col("y_prob")))
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the full ROC curve per model and split, with one point per distinct score."""
    return _curve_points(scores).select(
        *MODEL_AND_SPLIT,
        "point_no",
        "threshold",
        "tp",
        "fp",
        ratio("tp", "total_n_delays").alias("tpr"),
        ratio("fp", "total_n_on_time").alias("fpr"),
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Compute the full precision-recall curve per model and split, with one point per distinct score."""
    n_flagged = col("tp") + col("fp")
    return _curve_points(scores).select(
        *MODEL_AND_SPLIT,
        "point_no",
        "threshold",
        n_flagged.alias("n_flagged"),
        coalesce(ratio("tp", n_flagged), lit(1.0)).alias("precision"),
        ratio("tp", "total_n_delays").alias("recall"),
    )


def curve_summary(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, AUC, average precision, Brier score and Youden's J threshold per group.

    The threshold is the highest score that maximises ``tpr - fpr``, or 0.5 if no score does better than chance.
    """
    score = col("y_prob")
    n_delays = col("n_delays")
    n_on_time = col("n_on_time")
    tp, fp = col("tp"), col("fp")
    # Scale J by both class sizes to get an integer, so that ties compare exactly.
    scaled_j = tp.cast("decimal(18)") * col("total_n_on_time") - fp.cast(
        "decimal(18)"
    ) * col("total_n_delays")
    best_point = F.max(
        struct(scaled_j.alias("scaled_j"), score.alias("threshold"), tp, fp)
    )
    default_point = struct(
        lit(DEFAULT_THRESHOLD).alias("threshold"),
        F.sum(when(score >= DEFAULT_THRESHOLD, n_delays).otherwise(0)).alias("tp"),
        F.sum(when(score >= DEFAULT_THRESHOLD, n_on_time).otherwise(0)).alias("fp"),
    )
    totals = (
        _counts_by_threshold(scored_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(n_delays).alias("n_delays"),
            F.sum(n_on_time).alias("n_on_time"),
            F.sum(
                n_delays.cast("double") * (col("total_n_on_time") - 2 * fp + n_on_time)
            ).alias("lead"),
            F.sum(n_delays * (tp / (tp + fp))).alias("precision_sum"),
            F.sum(n_delays * (1 - score) ** 2 + n_on_time * score**2).alias(
                "squared_error"
            ),
            when(best_point["scaled_j"] > 0, best_point.dropFields("scaled_j"))
            .otherwise(default_point)
            .alias("chosen"),
        )
    )
    return totals.select(
        *keys,
        (n_delays + n_on_time).alias("n_scored"),
        ratio(n_delays, n_delays + n_on_time).alias("prevalence"),
        auc_from_pair_margin().alias("roc_auc"),
        ratio("precision_sum", n_delays).alias("avg_precision"),
        ratio("squared_error", n_delays + n_on_time).alias("brier"),
        "chosen.threshold",
        ratio("chosen.tp", n_delays).alias("tpr"),
        ratio("chosen.fp", n_on_time).alias("fpr"),
    )


def ranking_metrics(scores: DataFrame) -> DataFrame:
    """Compute AUC, uninterpolated average precision, its no-skill baseline and the Brier score per model and split."""
    return curve_summary(filter_scored(scores), MODEL_AND_SPLIT).drop(
        "threshold", "tpr", "fpr"
    )


def youden_threshold(scores: DataFrame) -> DataFrame:
    """Select each model's operating threshold by Youden's J, using only the validation split."""
    summary = curve_summary(filter_scored(scores, "val"), ["model_name"])
    return summary.selectExpr(
        "model_name", "threshold", "tpr", "fpr", "tpr - fpr AS youden_j"
    )


def approx_roc_auc(scores: DataFrame, max_width: float = 0.002) -> DataFrame:
    """Estimate AUC per model and split with guaranteed lower and upper bounds, normally in one histogram pass.

    The error comes only from pairs within the same bin, and only if that bin has more than one distinct score. Groups
    whose scores are so concentrated that the bounds would be more than ``max_width`` apart fall back to the exact AUC.
    """
    scored_df = filter_scored(scores)
    keys = list(MODEL_AND_SPLIT)
    bins = (
        scored_df.groupBy(
            *keys, floor(col("y_prob") * AUC_HISTOGRAM_BINS).alias("bin_no")
        )
        .agg(*class_counts(), (F.min("y_prob") < F.max("y_prob")).alias("is_mixed"))
        .withColumns(
            {
                "lead": lit(0.0),
                "in_doubt": when(col("is_mixed"), _pair_count()).otherwise(0.0),
            }
        )
    )
    estimates = checkpoint(
        merge_score_blocks(bins, keys, "bin_no", ["in_doubt"])
        .withColumns(
            {
                "roc_auc": auc_from_pair_margin(),
                "width": ratio("in_doubt", _pair_count()),
            }
        )
        .drop("lead", "in_doubt")
    )
    exceeds_max_width = coalesce("width", lit(0.0)) > max_width
    fallback_groups = estimates.filter(exceeds_max_width).select(*keys)
    if not fallback_groups.isEmpty():
        exact_auc = grouped_auc(
            scored_df.join(prepare_lookup(fallback_groups), keys, "left_semi"), keys
        ).withColumn("width", lit(0.0))
        estimates = estimates.filter(~exceeds_max_width).unionByName(exact_auc)
    return estimates.selectExpr(
        *keys,
        "n_delays + n_on_time AS n_scored",
        "n_delays",
        "roc_auc AS approx_auc",
        "roc_auc - LEAST(width / 2, roc_auc) AS auc_low",
        "roc_auc + LEAST(width / 2, 1 - roc_auc) AS auc_high",
    )
