"""Schemas, readers and writers for Parquet tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wheelsdown.runtime import run_parallel_named
from wheelsdown.schema import LABEL, RECORD_TYPES, SCHEDULE_TYPES, DataError

TABLE_TYPES = {
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "raw_flights": {
        "record_id": "bigint",
        "source_file": "string",
        "received_at": "timestamp",
        **RECORD_TYPES,
    },
    "flights": {"flight_id": "bigint", **SCHEDULE_TYPES, LABEL: "int"},
    "scheduled_flights": {
        "schedule_id": "bigint",
        "published_at": "timestamp",
        **SCHEDULE_TYPES,
    },
    "flight_scores": {
        "flight_id": "bigint",
        "model_name": "string",
        "split_name": "string",
        "y_true": "int",
        "y_prob": "double",
        "scored_at": "timestamp",
    },
    "model_registry": {"model_name": "string", "threshold": "double"},
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their expected types. Missing and extra columns are left for jobs to report."""
    casts = {
        name: col(name).cast(types[name])
        for name, dtype in df.dtypes
        if types.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast its columns to the table's declared types."""
    return cast_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_TYPES[name]
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or fitted parameters, whose size is known to the query planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table by default, and return a DataFrame that reads it."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(
    spark: SparkSession,
    folder: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write each report table to ``<folder>/<name>`` in parallel, and return the written tables by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(table_builders[name](), f"{folder}/{name}")

    return run_parallel_named(
        spark, {name: partial(build_and_write, name) for name in table_builders}
    )


def verify_table(
    stored_df: DataFrame, expected_columns: Sequence[str], expected_count: int
) -> None:
    """Raise ``DataError`` unless a written table has the expected columns, in order, and the expected row count."""
    if stored_df.columns != list(expected_columns):
        raise DataError(
            f"read back the columns {stored_df.columns}, expected {list(expected_columns)}"
        )
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise DataError(f"read back {actual_count} rows, expected {expected_count}")
