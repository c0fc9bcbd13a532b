"""Division helpers that handle a zero denominator, and the classification metrics built on them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, expr, lit, try_divide


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return ratio(col(numerator) * 100.0, denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def precision_recall_f1() -> dict[str, Column]:
    """Compute precision, recall and F1 from the columns ``tp``, ``fp`` and ``fn``; 0 where undefined."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def f1_sort_key() -> Column:
    """Return a sort key that ranks by F1 to 24 decimal places; doubles lack the precision for very large counts."""
    return expr(
        "COALESCE(TRY_DIVIDE(CAST(tp AS DECIMAL(38, 24)), CAST(2 * tp + fp + fn AS DECIMAL(14, 0))), 0)"
    )
