"""Error analysis: join test predictions to flights and break errors down by airline, hour, origin and distance.

The join key ``flight_id`` is unique per model, so the join is not skewed. Error profiles use partial aggregation,
and window functions only process one row per model and category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from wheelsdown.evaluation.ranking import MODEL_AND_SPLIT, grouped_auc
from wheelsdown.evaluation.scores import (
    error_type,
    is_predicted_positive,
    filter_scored,
)
from wheelsdown.functions.ratios import ratio
from wheelsdown.functions.schedule import departure_hour
from wheelsdown.operators.binning import exact_quantiles, with_quantile_bins
from wheelsdown.operators.ordering import ValueRanges, top_n_per_group
from wheelsdown.operators.splits import DEFAULT_SPLITS, Splits
from wheelsdown.schema import LABEL
from wheelsdown.sources.workspace import checkpoint

FLIGHT_DETAIL_COLUMNS = ("airline", "origin", "dest", "distance", "crs_dep_hour")

# Maps each true label to its output column names: (row count, error count, error rate).
ERROR_COLUMNS = {
    1: ("n_delays", "n_missed", "fn_rate"),
    0: ("n_on_time", "n_false_alarms", "fp_rate"),
}


def join_flight_details(scores: DataFrame, flights: DataFrame) -> DataFrame:
    """Inner join scored test rows to flights to add ``FLIGHT_DETAIL_COLUMNS``. Split and label come from ``scores``."""
    details = flights.withColumn("crs_dep_hour", departure_hour()).select(
        "flight_id", *FLIGHT_DETAIL_COLUMNS
    )
    scored_flights = filter_scored(scores, "test").join(details, "flight_id")
    return scored_flights.select(
        "flight_id", "model_name", *FLIGHT_DETAIL_COLUMNS, "y_true", "y_prob"
    )


def label_errors(scored_flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``y_pred`` and ``error_type`` to the output of ``join_flight_details``, keeping only released models."""
    return scored_flights.join(
        registry.select("model_name", "threshold"), "model_name"
    ).select(
        *scored_flights.columns,
        is_predicted_positive().cast("int").alias("y_pred"),
        error_type().alias("error_type"),
    )


def score_coverage(
    scores: DataFrame, flights: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Count unscored flights, unmatched scores, null scores and label conflicts per model and split."""
    expected = splits.select(flights, "val", "test").select(
        "flight_id", "split_name", LABEL
    )
    split_sizes = expected.groupBy("split_name").agg(count("*").alias("n_flights"))
    issue_cols = ("n_unscored", "n_unmatched", "n_null_scores", "n_label_conflicts")
    return (
        scores.join(expected, ["flight_id", "split_name"], "left")
        .groupBy(*MODEL_AND_SPLIT)
        .agg(
            count("*").alias("n_scores"),
            count_if(col(LABEL).isNull()).alias("n_unmatched"),
            count_if(col("y_prob").isNull()).alias("n_null_scores"),
            count_if(col("y_true") != col(LABEL)).alias("n_label_conflicts"),
        )
        .join(split_sizes, "split_name", "left")
        .fillna({"n_flights": 0})
        .withColumn("n_unscored", expr("n_flights - (n_scores - n_unmatched)"))
        .select(
            *MODEL_AND_SPLIT,
            "n_flights",
            "n_scores",
            *issue_cols,
            (greatest(*issue_cols) == 0).alias("passed"),
        )
    )


def _error_counts(predictions: DataFrame, label: int, group_col: str) -> DataFrame:
    count_col, error_col, _ = ERROR_COLUMNS[label]
    return (
        predictions.filter(col("y_true") == label)
        .groupBy("model_name", group_col)
        .agg(
            count("*").alias(count_col),
            count_if(col("y_pred") != label).alias(error_col),
        )
    )


def _error_rates(predictions: DataFrame, label: int, group_col: str) -> DataFrame:
    """Compute a class's error rate per non-null category, plus the model's overall rate including null categories."""
    count_col, error_col, rate_col = ERROR_COLUMNS[label]
    model_window = Window.partitionBy("model_name")
    overall_rate = ratio(
        F.sum(error_col).over(model_window), F.sum(count_col).over(model_window)
    )
    rates = _error_counts(predictions, label, group_col).withColumns(
        {rate_col: ratio(error_col, count_col), f"overall_{rate_col}": overall_rate}
    )
    return rates.filter(col(group_col).isNotNull())


def _error_rates_by_airline(
    predictions: DataFrame, label: int, min_rows: int
) -> DataFrame:
    count_col, _, rate_col = ERROR_COLUMNS[label]
    return _error_rates(predictions, label, "airline").withColumns(
        {
            "above_overall": col(rate_col) > col(f"overall_{rate_col}"),
            "is_reliable": col(count_col) >= min_rows,
        }
    )


def missed_delays_by_airline(
    predictions: DataFrame, min_delays: int = 200
) -> DataFrame:
    """Compute the false negative rate per model and airline, marked unreliable below ``min_delays`` delays."""
    return _error_rates_by_airline(predictions, 1, min_delays)


def false_alarms_by_airline(
    predictions: DataFrame, min_on_time: int = 200
) -> DataFrame:
    """Compute the false positive rate per model and airline, marked unreliable below ``min_on_time`` negatives."""
    return _error_rates_by_airline(predictions, 0, min_on_time)


def missed_delays_by_hour(predictions: DataFrame, n_worst: int = 5) -> DataFrame:
    """Compute the false negative rate per model and departure hour, flagging the ``n_worst`` hours."""
    rank = row_number().over(
        Window.partitionBy("model_name").orderBy(desc("fn_rate"), "crs_dep_hour")
    )
    return _error_rates(predictions, 1, "crs_dep_hour").withColumn(
        "is_worst", rank <= n_worst
    )


def false_alarms_by_hour(predictions: DataFrame) -> DataFrame:
    """Compute the false positive rate per model and departure hour."""
    return _error_rates(predictions, 0, "crs_dep_hour")


def missed_delays_by_origin(
    predictions: DataFrame, min_delays: int = 100, n_worst: int = 20
) -> DataFrame:
    """Compute the false negative rate per model and origin, ranking the worst with at least ``min_delays`` delays."""
    is_eligible = col("n_delays") >= min_delays
    rank = row_number().over(
        Window.partitionBy("model_name", is_eligible).orderBy(desc("fn_rate"), "origin")
    )
    rates = _error_rates(predictions, 1, "origin").drop("overall_fn_rate")
    return rates.withColumn("worst_rank", when(is_eligible & (rank <= n_worst), rank))


def missed_delays_by_distance(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the false negative rate per model and distance bin, using exact quantiles of its delayed flights."""
    non_null_df = predictions.filter(col("distance").isNotNull())
    distance_counts = checkpoint(
        _error_counts(non_null_df, 1, "distance").withColumnRenamed(
            "n_delays", "n_values"
        )
    )
    ranges = ValueRanges.fit(distance_counts, "distance")
    keys = ["model_name", "bin_no"]
    binned = checkpoint(
        with_quantile_bins(distance_counts, ["model_name"], "distance", n_bins, ranges)
    )
    return (
        binned.groupBy(*keys)
        .agg(F.sum("n_values").alias("n_delays"), F.sum("n_missed").alias("n_missed"))
        .join(exact_quantiles(binned, keys, "distance", 2, ranges), keys)
        .withColumns(
            {
                "fn_rate": ratio("n_missed", "n_delays"),
                "median_distance": get("quantiles", 1),
            }
        )
        .drop("quantiles")
    )


def _subgroup_auc(
    scored_flights: DataFrame, group_col: str, ranges: ValueRanges | None
) -> DataFrame:
    """Compute subgroup and overall AUC per model, duplicating each row into both groups so they share the shuffles."""
    exploded = scored_flights.withColumn("is_overall", explode(lit([False, True])))
    grouped = exploded.withColumn(group_col, when(~col("is_overall"), col(group_col)))
    overall_auc = F.max(when(col("is_overall"), col("roc_auc"))).over(
        Window.partitionBy("model_name")
    )
    n_scored = col("n_delays") + col("n_on_time")
    return (
        grouped_auc(grouped, ["model_name", "is_overall", group_col], ranges)
        .select(
            "model_name",
            group_col,
            n_scored.alias("n_scored"),
            "n_delays",
            ratio("n_delays", n_scored).alias("delay_rate"),
            "roc_auc",
            overall_auc.alias("overall_auc"),
        )
        .filter(col(group_col).isNotNull())
        .withColumn("below_overall", col("roc_auc") < col("overall_auc"))
    )


def _filter_by_min_class_count(subgroups: DataFrame, min_class_count: int) -> DataFrame:
    return subgroups.filter(
        least("n_delays", col("n_scored") - col("n_delays")) >= min_class_count
    )


def auc_by_airline(
    scored_flights: DataFrame,
    ranges: ValueRanges | None = None,
    n_airlines: int = 10,
    min_class_count: int = 10,
) -> DataFrame:
    """Compute ROC AUC for each model's busiest airlines, dropping those below ``min_class_count`` in either class."""
    airline_auc = _subgroup_auc(scored_flights, "airline", ranges)
    busiest = top_n_per_group(
        airline_auc, ["model_name"], [desc("n_scored"), "airline"], n_airlines
    )
    return _filter_by_min_class_count(busiest, min_class_count)


def auc_by_hour(
    scored_flights: DataFrame,
    ranges: ValueRanges | None = None,
    n_worst: int = 3,
    min_class_count: int = 10,
) -> DataFrame:
    """Compute ROC AUC per model and departure hour, flagging the ``n_worst`` hours."""
    hourly_auc = _filter_by_min_class_count(
        _subgroup_auc(scored_flights, "crs_dep_hour", ranges), min_class_count
    )
    rank = row_number().over(
        Window.partitionBy("model_name").orderBy("roc_auc", "crs_dep_hour")
    )
    return hourly_auc.withColumn("is_worst", rank <= n_worst)
