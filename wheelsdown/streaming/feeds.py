"""Helpers for reading Parquet file streams and starting streaming queries.

Every job checkpoints to ``<folder>/checkpoint``, so restarting it with the same folder resumes where it left off.
No job sets a watermark: deliveries can arrive months late, and late data must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wheelsdown.schema import DataError
from wheelsdown.sources.files import VersionedFolder
from wheelsdown.sources.tables import TABLE_TYPES, to_ddl, write_table

# Readers have this many micro-batches to finish before the table version they opened is deleted.
MAX_RETAINED_TABLES = 5


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``feed_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table]))
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(feed_dir)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``1 minute``); if None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_monitor(
    counts_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``finalize`` to a streaming aggregation and publish it to ``<folder>/published`` after each micro-batch.

    The state has one row per group (e.g. calendar period), not per flight, so complete output mode is cheap. Late rows
    update their period, and a batch replayed after a failure writes the same table again.
    """
    versions = VersionedFolder(
        counts_df.sparkSession, f"{folder}/published", MAX_RETAINED_TABLES
    )

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with versions.publish() as version_dir:
            write_table(finalize(batch_df), version_dir, mode="append")

    return start(
        counts_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        folder,
        interval,
    )


def read_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed table published by the monitor in ``folder``."""
    version_dir = VersionedFolder(spark, f"{folder}/published").newest()
    if version_dir is None:
        raise DataError(f"no monitor has published a table in {folder}")
    return spark.read.parquet(version_dir)
