"""Streaming metrics for deliveries, delays and released models. Read them with ``feeds.read_monitor``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.evaluation.thresholds import weekly_counts, weekly_drift
from wheelsdown.operators.cleaning import summarize_delivery_quality
from wheelsdown.operators.delay_rates import daily_counts, with_trend
from wheelsdown.streaming.feeds import start_monitor


def start_delivery_quality(
    records_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count the raw records that fail each cleaning rule, per delivery and date received."""
    return start_monitor(
        summarize_delivery_quality(records_df), lambda df: df, folder, interval
    )


def start_daily_delay_rate(
    flights: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the daily delay rate and its centred seven-day moving average."""
    return start_monitor(daily_counts(flights), with_trend, folder, interval)


def start_threshold_monitor(
    scores: DataFrame, registry: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track each released model's weekly F1 score and the optimal threshold for that week."""
    return start_monitor(
        weekly_counts(scores, registry), weekly_drift, folder, interval
    )
