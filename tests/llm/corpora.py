"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tests.tables import ARROW_TYPES
from wheelsdown.llm.corpus import CORPUS_SCHEMAS

SYLLABLES = "ba ce di fo gu ka le mi no pu ré sö ti vu".split()
VOCABULARY = ["".join(syllables) for syllables in product(SYLLABLES, repeat=3)]


def random_text(n_words: int, seed: object) -> str:
    """Generate seeded random text in which repeated word trigrams are very unlikely."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def replace_word(text: str, index: int, word: str = "changed") -> str:
    """Return the text with the word at ``index`` replaced."""
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


# Nulls, blanks, a very long text, duplicate rows, and two different texts with the same ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (None, random_text(60, "no id")),
    (None, None),
    (-4, random_text(30_000, "long")),
    (-5, random_text(60, "repeated")),
    (-5, random_text(60, "repeated")),
    (-6, random_text(60, "one text")),
    (-6, random_text(60, "another text")),
]


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing trailing columns with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in CORPUS_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table(
    spark: SparkSession,
    name: str,
    rows: Iterable[Sequence],
    clashing: Iterable[str] = (),
) -> DataFrame:
    """Build a multi-partition DataFrame, adding ``clashing`` columns to test collisions with internal column names."""
    df = spark.createDataFrame(arrow_table(name, rows)).repartition(3)
    return df.withColumns(dict.fromkeys(clashing, lit("in the way")))


def write_tables(output_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns (in order) and rows as the DuckDB query."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
