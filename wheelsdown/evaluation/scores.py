"""Helpers for filtering the score log and classifying predictions against a threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when

# Maps each confusion matrix outcome to its (label, prediction) pair.
OUTCOMES = {"TP": (1, 1), "FN": (1, 0), "FP": (0, 1), "TN": (0, 0)}


def filter_scored(scores: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows with a non-null score, optionally restricted to the given splits."""
    scored_df = scores.filter(col("y_prob").isNotNull())
    return (
        scored_df.filter(col("split_name").isin(*split_names))
        if split_names
        else scored_df
    )


def get_released_test_scores(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the scored test rows of registered models, joined with each model's ``threshold``."""
    return filter_scored(scores, "test").join(
        registry.select("model_name", "threshold"), "model_name"
    )


def is_predicted_positive() -> Column:
    """Return whether a row is predicted to be delayed."""
    return col("y_prob") >= col("threshold")


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``n_delays`` and ``n_on_time``."""
    return [
        count_if(col("y_true") == 1).alias("n_delays"),
        count_if(col("y_true") == 0).alias("n_on_time"),
    ]


def _is_outcome(name: str) -> Column:
    label, prediction = OUTCOMES[name]
    return (col("y_true") == label) & (
        is_predicted_positive() if prediction else ~is_predicted_positive()
    )


def error_type() -> Column:
    """Classify a row as TP, FN, FP or TN."""
    return coalesce(*(when(_is_outcome(name), name) for name in OUTCOMES))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fn``, ``fp`` and ``tn``."""
    return [count_if(_is_outcome(name)).alias(name.lower()) for name in OUTCOMES]
