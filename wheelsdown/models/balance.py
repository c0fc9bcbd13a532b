"""Class imbalance utilities: class weights, a stratified holdout and the majority-class baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    row_number,
    shiftright,
    when,
)

from wheelsdown.functions.draws import SEED, hash_flight_id
from wheelsdown.functions.ratios import precision_recall_f1
from wheelsdown.operators.splits import DEFAULT_SPLITS, Splits
from wheelsdown.runtime import get_shuffle_partitions
from wheelsdown.schema import LABEL

HOLDOUT_MODULUS = 10
BUCKETS_PER_TASK = 64


def class_weights(train_df: DataFrame) -> DataFrame:
    """Compute per-class weights: ``balanced_weight`` equalizes class totals; ``boosting_weight`` scales only delays."""
    global_window = Window.partitionBy()
    n_flights = col("n_flights")
    n_total = F.sum("n_flights").over(global_window)
    return (
        train_df.groupBy(LABEL)
        .agg(count("*").alias("n_flights"))
        .withColumn("balanced_weight", n_total / (2 * n_flights))
        .withColumn(
            "boosting_weight",
            when(col(LABEL) == 1, (n_total - n_flights) / n_flights).otherwise(1.0),
        )
    )


def with_holdout(
    df: DataFrame,
    label_col: str = LABEL,
    modulus: int = HOLDOUT_MODULUS,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_holdout`` flag that is true for exactly 1 / ``modulus`` of each class, rounded up.

    The flights with the lowest hashes are selected. Hashes are uniform, so a histogram of their leading bits narrows
    the cutoff to one small bucket per class. Only that bucket is sorted, and the input rows are not shuffled.
    """
    flight_hash = hash_flight_id(seed)
    bucket_bits = (
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    hashes = df.select(
        label_col,
        flight_hash.alias("draw"),
        shiftright(flight_hash, 64 - bucket_bits).alias("bucket"),
    )
    class_window = Window.partitionBy(label_col)
    # Both broadcast tables have one row per class.
    cutoff_buckets = (
        hashes.groupBy(label_col, "bucket")
        .count()
        .withColumn("n_class", F.sum("count").over(class_window))
        .withColumn(
            "n_before",
            F.sum("count").over(class_window.orderBy("bucket")) - col("count"),
        )
        .withColumn(
            "n_wanted", expr(f"(n_class + {modulus - 1}) DIV {modulus} - n_before")
        )
        .filter(col("n_wanted").between(1, col("count")))
    )
    cutoffs = (
        hashes.join(broadcast(cutoff_buckets), [label_col, "bucket"])
        .withColumn("place", row_number().over(class_window.orderBy("draw")))
        .filter(col("place") == col("n_wanted"))
        .select(label_col, col("draw").alias("cut_off"))
    )
    return df.join(broadcast(cutoffs), label_col).select(
        *df.columns, (flight_hash <= col("cut_off")).alias("is_holdout")
    )


def majority_baseline(flights: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Compute validation and test metrics for always predicting the training majority class, from class counts."""
    n_flights = col("n_flights")
    n_delayed = col("n_delayed")
    majority_class = col("majority_class")
    n_on_time = n_flights - n_delayed
    is_train = col("split_name") == "train"
    accuracy = when(majority_class == 1, n_delayed).otherwise(n_on_time) / n_flights
    return (
        splits.select(flights)
        .groupBy("split_name")
        .agg(count("*").alias("n_flights"), F.sum(LABEL).alias("n_delayed"))
        .withColumn(
            "majority_class",
            F.max(when(is_train, n_delayed > n_on_time))
            .over(Window.partitionBy())
            .cast("int"),
        )
        .filter(~is_train & majority_class.isNotNull())
        .withColumns(
            {
                "tp": majority_class * n_delayed,
                "fp": majority_class * n_on_time,
                "fn": (1 - majority_class) * n_delayed,
            }
        )
        .select(
            "split_name",
            "majority_class",
            "n_flights",
            accuracy.alias("accuracy"),
            when((n_delayed > 0) & (n_on_time > 0), 0.5).alias("roc_auc"),
            when(n_delayed > 0, n_delayed / n_flights).alias("avg_precision"),
            *(metric.alias(name) for name, metric in precision_recall_f1().items()),
            (1 - accuracy).alias("brier"),
        )
    )
