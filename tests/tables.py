"""Helpers for building small test tables with defaults for unspecified columns. All flights are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wheelsdown.sources.tables import TABLE_TYPES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DEFAULT_TIMESTAMP = datetime(2024, 1, 15, 12, tzinfo=UTC)
DEFAULT_VALUES = {
    "fl_year": 2024,
    "fl_quarter": 1,
    "fl_month": 1,
    "day_of_month": 15,
    "day_of_week": 1,
    "flight_date": date(2024, 1, 15),
    "airline": "ZA",
    "tail_number": "N100ZA",
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": 930,
    "crs_arr_time": 1130,
    "crs_elapsed_time": 120.0,
    "distance": 600.0,
    "distance_group": 3,
    "dep_time_blk": "0900-0959",
    "arr_del15": 0,
    "cancelled": 0,
    "diverted": 0,
    "source_file": "jan.csv",
    "received_at": DEFAULT_TIMESTAMP,
    "published_at": DEFAULT_TIMESTAMP,
    "scored_at": DEFAULT_TIMESTAMP,
    "model_name": "forest",
    "split_name": "test",
    "y_true": 0,
    "threshold": 0.5,
}


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named Arrow table, filling omitted columns with defaults and omitted IDs with the 1-based row number."""
    defaults = DEFAULT_VALUES | (
        {"flight_date": "1/15/2024 12:00:00 AM"} if name == "raw_flights" else {}
    )
    filled_rows = [
        {
            **defaults,
            **dict.fromkeys(("flight_id", "record_id", "schedule_id"), row_number),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build the named table with ``arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(arrow_table(name, rows))


def make_score_rows(
    labels: Iterable[int], scores: Iterable[float], **common_values: str
) -> list[dict]:
    """Build score log rows with sequential flight IDs starting at 0."""
    pairs = enumerate(zip(labels, scores, strict=True))
    return [
        {"flight_id": i, "y_true": int(label), "y_prob": float(score), **common_values}
        for i, (label, score) in pairs
    ]


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Unspecified tables are written empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
