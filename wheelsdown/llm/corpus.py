"""Corpus table schemas, and helpers for joining operator results back to their source rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from wheelsdown.operators.lookups import prepare_lookup, left_join_sparse
from wheelsdown.sources.tables import cast_columns

CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}
DOCUMENT_COLUMNS = tuple(CORPUS_SCHEMAS["documents"])
ID_COLUMNS = ("doc_id",)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to the table's expected schema."""
    return cast_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), CORPUS_SCHEMAS[name]
    )


def row_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def get_passthrough_columns(
    keep: Iterable[str], output_cols: Iterable[str]
) -> list[str]:
    """Return the distinct ``keep`` columns that don't collide with an output column."""
    output_names = set(output_cols)
    return [name for name in dict.fromkeys(keep) if name.lower() not in output_names]


def join_findings_to_ids(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings`` to each document's ``doc_id`` on ``row_key``, without shuffling any text."""
    return docs.select("doc_id", row_key().alias("row_key")).join(
        prepare_lookup(findings), "row_key", "left"
    )


def join_findings_to_docs(
    docs: DataFrame, findings: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``findings`` on ``row_key`` to each document's ``text`` and ``carried`` struct of passthrough columns.

    Few documents have findings, so most of the others avoid a shuffle even if ``findings`` is too large to broadcast.
    """
    keyed_df = docs.select(
        struct(*passthrough_cols).alias("carried"), "text", row_key().alias("row_key")
    )
    return left_join_sparse(keyed_df, findings, "row_key")
