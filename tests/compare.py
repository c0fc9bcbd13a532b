"""Helpers for comparing Spark results with DuckDB queries or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wheelsdown.sources.tables import TABLE_TYPES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with floats last, so floating-point error can't reorder rows that have a key."""
    values = sorted(
        (value for value in row if not isinstance(value, list)),
        key=lambda value: isinstance(value, float),
    )
    return tuple(
        (type(value).__name__, value if value is not None else 0) for value in values
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(expected, list | tuple):
        return (
            found is not None
            and len(found) == len(expected)
            and all(map(_values_match, found, expected))
        )
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, with a tolerance of 1e-9 for doubles."""
    found = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(found) == len(
        expected_rows
    ), f"{len(found)} rows, expected {len(expected_rows)}: {found[:5]} against {expected_rows[:5]}"
    for row, expected_row in zip(found, expected_rows, strict=True):
        assert _values_match(
            row, expected_row
        ), f"{dict(zip(result.columns, row, strict=True))} is not {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns (in order) and rows as the DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns, f"{result.columns} are not {columns}"
    assert_rows_equal(result, rows)
