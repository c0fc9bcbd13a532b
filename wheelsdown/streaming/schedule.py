"""Exactly-once streaming enrichment and scoring of scheduled flights.

A flight may be redelivered at any time, so the deduplication state never expires. It grows with the feed and is
stored on disk in RocksDB, unless the session configures another state store provider.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wheelsdown.features.categories import (
    HUB_FLAGS,
    RATE_COLUMNS,
    CategoryStats,
    with_hub_flags,
)
from wheelsdown.features.preprocessor import REQUIRED_COLUMNS
from wheelsdown.models.bundle import ModelBundle
from wheelsdown.operators.cleaning import clean_schedule
from wheelsdown.sources.tables import write_table
from wheelsdown.streaming.feeds import start

ALERT_SCHEMA = "schedule_id bigint, published_at timestamp, y_prob double, threshold double, is_alert boolean"
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["schedule_id"], return_index=True)
        yield batch.take(first_indices)


def _deduplicate_schedule(schedule_df: DataFrame) -> DataFrame:
    """Deduplicate map-side first to limit skew: stateful deduplication shuffles all copies of a flight to one task."""
    projected_df = schedule_df.select("schedule_id", "published_at", *REQUIRED_COLUMNS)
    return clean_schedule(
        projected_df.mapInArrow(_deduplicate_batches, projected_df.schema)
    )


def _start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query with RocksDB defaults, set only temporarily because a query copies the session config on start."""
    unset_keys = [
        key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
        return start(writer, folder, interval)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_encoding(
    schedule_df: DataFrame,
    category_stats: CategoryStats,
    hubs: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid flight's precomputed delay rates and hub flags to the Parquet table ``<folder>/encoded``."""
    enriched_df = with_hub_flags(
        category_stats.with_delay_rates(_deduplicate_schedule(schedule_df)), hubs
    )
    encoded_df = enriched_df.select("schedule_id", *RATE_COLUMNS, *HUB_FLAGS)
    writer = encoded_df.writeStream.format("parquet").option(
        "path", f"{folder}/encoded"
    )
    return _start_with_rocksdb_state(schedule_df.sparkSession, writer, folder, interval)


def start_alerts(
    schedule_df: DataFrame, bundle_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score valid flights with a saved bundle into ``<folder>/scores``; predicted delays also go to ``alerts``.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own partition.
    """
    bundle = ModelBundle.load(schedule_df.sparkSession, bundle_dir)
    predictions_df = bundle.predict(
        _deduplicate_schedule(schedule_df), ["schedule_id", "published_at"]
    )
    scores_df = predictions_df.withColumn("is_alert", col("y_pred") == 1).drop("y_pred")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = write_table(batch_df, f"{folder}/scores/batch_id={batch_id}")
        write_table(
            stored_df.filter("is_alert"), f"{folder}/alerts/batch_id={batch_id}"
        )

    return _start_with_rocksdb_state(
        schedule_df.sparkSession,
        scores_df.writeStream.foreachBatch(write_batch),
        folder,
        interval,
    )
