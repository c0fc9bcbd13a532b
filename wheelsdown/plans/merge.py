"""Incrementally upsert deliveries (source files) into the model dataset, with the same result as a full rebuild."""

import hashlib
import logging
import uuid
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    struct,
    when,
    xxhash64,
)

from wheelsdown.operators.cleaning import filter_valid_records, with_validation_result
from wheelsdown.sources import files
from wheelsdown.sources.incremental import read_changes, staged_upserts
from wheelsdown.sources.tables import create_literal_table

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = """
    delivery string, source_file string, load_order int, n_records bigint, n_rejected bigint, digest string
"""


def _read_receipts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    files.make_folder(spark, f"{dataset_dir}/receipts")
    return spark.read.schema(RECEIPT_SCHEMA).json(f"{dataset_dir}/receipts")


def _write_receipt(spark: SparkSession, dataset_dir: str, receipt: dict) -> None:
    # Spark ignores files with a leading underscore, so writing to one and renaming it commits the receipt atomically.
    temp_path = f"{dataset_dir}/receipts/_{uuid.uuid4().hex}"
    files.write_json(spark, temp_path, receipt)
    files.rename(
        spark, temp_path, f"{dataset_dir}/receipts/{receipt['load_order']:09}.json"
    )


def _find_pending_deliveries(records: DataFrame, receipts: DataFrame) -> DataFrame:
    is_valid = col("verdict") == "valid"
    valid_date = when(is_valid, col("flight_date"))
    return (
        with_validation_result(records)
        .groupBy("source_file")
        .agg(
            F.min("received_at").alias("received_at"),
            count("*").alias("n_records"),
            count_if(~is_valid).alias("n_rejected"),
            F.sum(xxhash64("record_id", "verdict").cast("decimal(28)"))
            .cast("string")
            .alias("digest"),
            struct(F.min(valid_date), F.max(valid_date)).alias("period"),
        )
        .join(receipts, ["source_file", "n_records", "digest"], "left_anti")
    )


def _merge_in_order(
    records: DataFrame, deliveries: Sequence[tuple[int, Row]], dataset_dir: str
) -> None:
    spark = records.sparkSession
    # Hash the file name and content digest into a path-safe ID, since not every character is valid in a path.
    delivery_keys = {
        load_order: f"{delivery.source_file}/{delivery.digest}"
        for load_order, delivery in deliveries
    }
    delivery_ids = {
        load_order: hashlib.sha256(key.encode()).hexdigest()[:32]
        for load_order, key in delivery_keys.items()
    }
    delivery_lookup = create_literal_table(
        spark,
        [
            (delivery.source_file, load_order, delivery_ids[load_order])
            for load_order, delivery in deliveries
        ],
        "source_file string, load_order int, delivery string",
    )
    batch_df = records.filter(
        col("source_file").isin([delivery.source_file for _, delivery in deliveries])
    )
    valid_df = filter_valid_records(
        batch_df.join(broadcast(delivery_lookup), "source_file"),
        carry=("load_order", "delivery"),
    )
    dates = [date for _, delivery in deliveries for date in delivery.period if date]
    with staged_upserts(
        valid_df, dataset_dir, (min(dates, default=None), max(dates, default=None))
    ) as apply_upsert:
        for load_order, delivery in deliveries:
            apply_upsert(delivery_ids[load_order])
            metadata = {
                name: delivery[name]
                for name in ("source_file", "n_records", "n_rejected", "digest")
            }
            _write_receipt(
                spark,
                dataset_dir,
                {
                    "delivery": delivery_ids[load_order],
                    "load_order": load_order,
                    **metadata,
                },
            )
            log.info("merged delivery %d: %s", load_order, metadata)


def build_merge_log(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the inserted, replaced and skipped row counts of each merged delivery, derived from the stored rows.

    The unpartitioned window is safe because its input has only one row per delivery.
    """
    change_counts = (
        read_changes(spark, dataset_dir)
        .groupBy("delivery")
        .agg(
            count_if(col("replaces").isNull()).alias("n_inserted"),
            count("replaces").alias("n_replaced"),
        )
    )
    return (
        _read_receipts(spark, dataset_dir)
        .join(change_counts, "delivery", "left")
        .drop("delivery", "digest")
        .fillna({"n_inserted": 0, "n_replaced": 0})
        .withColumn(
            "n_skipped", expr("n_records - n_rejected - n_inserted - n_replaced")
        )
        .withColumn(
            "n_dataset_rows", F.sum("n_inserted").over(Window.orderBy("load_order"))
        )
    )


def merge_deliveries(
    records: DataFrame, dataset_dir: str, batch_size: int = 500
) -> DataFrame:
    """Upsert each raw ``source_file`` that has no receipt yet, in arrival order, and return the merge log.

    Up to ``batch_size`` deliveries are staged in one pass over the records, then applied sequentially. A receipt
    (commit marker) is written after each one, so an interrupted run resumes where it stopped. Read the result with
    ``sources.incremental.read_dataset``.

    A receipt stores the record count and an order-independent digest of the record IDs. A file redelivered with
    different records is therefore merged again and adds another row to the log. Data stored under a ``record_id``
    is immutable.
    """
    spark = records.sparkSession
    receipts = _read_receipts(spark, dataset_dir)
    pending = (
        _find_pending_deliveries(records, receipts)
        .orderBy("received_at", "source_file")
        .toLocalIterator()
    )
    for batch in batched(enumerate(pending, start=receipts.count() + 1), batch_size):
        _merge_in_order(records, batch, dataset_dir)
    return build_merge_log(spark, dataset_dir)
