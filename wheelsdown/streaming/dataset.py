"""Streaming cleaning and deduplication of raw records into the model dataset."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wheelsdown.operators.cleaning import filter_valid_records
from wheelsdown.sources.incremental import compact, upsert
from wheelsdown.streaming.feeds import start


def start_cleaning(
    records_df: DataFrame,
    folder: str,
    interval: str | None = None,
    batches_per_snapshot: int = 500,
) -> StreamingQuery:
    """Upsert each micro-batch into the dataset in ``folder``, read by ``wheelsdown.sources.incremental.read_dataset``.

    Streaming deduplication would keep the first record to arrive instead of the one with the lowest ID, and would hold
    every flight key in the state store. Here the stored dataset is the only state, and batch replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            filter_valid_records(batch_df),
            folder,
            f"batch-{batch_id}-{uuid.uuid4().hex}",
        )
        if (batch_id + 1) % batches_per_snapshot == 0:
            compact(batch_df.sparkSession, folder)

    return start(records_df.writeStream.foreachBatch(upsert_batch), folder, interval)
