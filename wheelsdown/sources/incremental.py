"""Incremental upserts of deliveries into the model dataset, stored as an append-only Parquet change log.

A merge appends only records with a new flight key or a lower ``record_id`` than the stored one, and ``replaces``
references the superseded record. Existing data is never rewritten, so a merge reads only the delivery and the key
columns for its date range. Merges are idempotent, and an interrupted merge can be completed by rerunning it. Only one
job at a time may merge into a folder.

``compact`` writes the current rows as a snapshot. Later reads and merges use the snapshot plus any newer deliveries.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, min_by, struct, trunc

from wheelsdown.operators.cleaning import to_model_rows
from wheelsdown.operators.duplicates import keep_first
from wheelsdown.schema import FLIGHT_KEY, LABEL, SCHEDULE_TYPES, DataError
from wheelsdown.sources import files
from wheelsdown.sources.tables import to_ddl, create_literal_table, write_table

# Inclusive date range of a set of records; both bounds are None if the set is empty.
Period = tuple[date | None, date | None]

RECORD_COLUMNS = ("record_id", *SCHEDULE_TYPES, LABEL)
STORED_TYPES = {
    "record_id": "bigint",
    **SCHEDULE_TYPES,
    LABEL: "int",
    "replaces": "bigint",
    "delivery": "string",
    "flight_month": "date",
}


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full change log: every upserted record, with its ``delivery`` and the record ID it ``replaces``."""
    if not files.exists(spark, f"{folder}/changes"):
        return create_literal_table(spark, [], to_ddl(STORED_TYPES))
    return spark.read.schema(to_ddl(STORED_TYPES)).parquet(f"{folder}/changes")


def _read_snapshot_and_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot plus the changes from deliveries that have not been compacted into it."""
    snapshot_dir = files.VersionedFolder(spark, f"{folder}/snapshots").newest()
    if snapshot_dir is None:
        return read_changes(spark, folder)
    compacted = set(files.read_json(spark, f"{snapshot_dir}/deliveries.json"))
    new_paths = [
        f"{folder}/changes/{name}"
        for name in _list_delivery_folders(spark, folder)
        if name not in compacted
    ]
    snapshot_df = spark.read.schema(to_ddl(STORED_TYPES)).parquet(
        f"{snapshot_dir}/rows"
    )
    reader = spark.read.schema(to_ddl(STORED_TYPES)).option(
        "basePath", f"{folder}/changes"
    )
    return (
        snapshot_df.unionByName(reader.parquet(*new_paths))
        if new_paths
        else snapshot_df
    )


def _list_delivery_folders(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, f"{folder}/changes")
        if name.startswith("delivery=")
    ]


def _read_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    changes_df = _read_snapshot_and_changes(spark, folder)
    replaced_ids_df = changes_df.filter(col("replaces").isNotNull()).selectExpr(
        "replaces AS record_id"
    )
    return changes_df.join(replaced_ids_df, "record_id", "left_anti").drop("replaces")


def read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current model dataset, which is equivalent to cleaning all merged records in a single batch."""
    return to_model_rows(_read_current_rows(spark, folder).select(*RECORD_COLUMNS))


def compact(spark: SparkSession, folder: str) -> None:
    """Write the current rows as a snapshot with balanced file sizes. The change log is retained as history."""
    if not files.exists(spark, f"{folder}/changes"):
        raise DataError(f"{folder} holds no merged dataset")
    with files.VersionedFolder(spark, f"{folder}/snapshots").publish() as snapshot_dir:
        files.write_json(
            spark,
            f"{snapshot_dir}/deliveries.json",
            _list_delivery_folders(spark, folder),
        )
        current_df = _read_current_rows(spark, folder).hint("rebalance", "flight_month")
        write_table(
            current_df, f"{snapshot_dir}/rows", ["flight_month"], mode="errorifexists"
        )


def _read_existing_keys(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    start_date, end_date = (lit(day).cast("date") for day in period)
    return (
        _read_snapshot_and_changes(spark, folder)
        .filter(col("flight_month").between(trunc(start_date, "month"), end_date))
        .filter(col("flight_date").between(start_date, end_date))
        .select(*FLIGHT_KEY, "record_id")
    )


def _append_changes(candidates_df: DataFrame, path: str) -> None:
    upserts_df = candidates_df.filter(
        "record_id IS NOT NULL AND (replaces IS NULL OR record_id < replaces)"
    )
    changes_df = upserts_df.withColumn(
        "flight_month", trunc("flight_date", "month")
    ).select(*STORED_TYPES)
    changes_df.write.mode("append").partitionBy("delivery", "flight_month").parquet(
        path
    )


def upsert(valid: DataFrame, folder: str, delivery: str) -> None:
    """Upsert one delivery's valid records, keeping the lowest ``record_id`` for each flight key.

    ``delivery`` must be unique per call, because snapshots track compacted deliveries by name.
    """
    period = valid.agg(F.min("flight_date"), F.max("flight_date")).first()
    existing_df = _read_existing_keys(
        valid.sparkSession, folder, period
    ).withColumnRenamed("record_id", "replaces")
    non_key_columns = [name for name in RECORD_COLUMNS if name not in FLIGHT_KEY]
    # Deduplicate the delivery and match it against existing keys in one aggregation, so there is a single shuffle.
    candidates_df = (
        valid.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*FLIGHT_KEY)
        .agg(
            min_by(struct(*non_key_columns), "record_id").alias("first"),
            F.min("replaces").alias("replaces"),
        )
        .select(*FLIGHT_KEY, "first.*", "replaces", lit(delivery).alias("delivery"))
    )
    _append_changes(candidates_df, f"{folder}/changes")


@contextmanager
def staged_upserts(
    valid: DataFrame, folder: str, period: Period
) -> Iterator[Callable[[str], None]]:
    """Stage the upserts for several deliveries in one pass, and yield a function that commits a single delivery.

    ``valid`` contains their valid records, with ``delivery`` and ``load_order`` (the commit order) columns.
    Each commit is a rename, so it is atomic for readers. Each window partition contains at most one row per
    delivery.
    """
    spark = valid.sparkSession
    key_window = Window.partitionBy(*FLIGHT_KEY).orderBy(asc_nulls_first("load_order"))
    candidates_df = (
        keep_first(valid, [*FLIGHT_KEY, "load_order"], "record_id")
        .unionByName(
            _read_existing_keys(spark, folder, period), allowMissingColumns=True
        )
        .withColumn(
            "replaces",
            F.min("record_id").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(col("delivery").isNotNull())
    )
    with files.scratch_folder(spark, folder) as staging_dir:

        def commit_delivery(delivery: str) -> None:
            if files.exists(spark, f"{staging_dir}/delivery={delivery}"):
                files.rename(
                    spark,
                    f"{staging_dir}/delivery={delivery}",
                    f"{folder}/changes/delivery={delivery}",
                )

        _append_changes(candidates_df, staging_dir)
        files.make_folder(spark, f"{folder}/changes")
        yield commit_delivery
