"""Write pages as WARC 1.1 archives."""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from wheelsdown.llm.batches import iter_chunks
from wheelsdown.llm.warc.records import GZIP_WBITS, PAGE_ID_FIELD, RECORD_END
from wheelsdown.operators.lookups import left_join_sparse

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 4


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compress: bool = False,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to a new ``output_dir``, one archive per task. The payload is the UTF-8 encoded HTML.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is
    written as a response record and the rest as revisit records that refer to it. Null IDs sort last and ties are
    broken by the smallest URL; exact duplicate rows produce identical records. Null HTML becomes an empty payload and a
    null URL becomes ``about:blank``. With ``compress``, each record is a separate gzip member.

    Spark's file writer commits the archives, so failed or retried tasks leave no partial or duplicate files.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_revisit_targets(_build_captures(pages), min_revisit_bytes).select(
        _serialize_record(warc_date).alias("record")
    )
    # The text writer emits each row's bytes unchanged plus a line separator, so use the record's trailing bytes as one.
    separator = RECORD_END
    if compress:
        records = records.mapInArrow(_compress_batches, "record binary")
        separator = b"\0"
    records.select(col("record").cast("string")).write.text(
        output_dir, compression="none", lineSep=separator.decode()
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    return captures.withColumn(
        "page", struct(col("page_id").isNull(), "page_id", "uri")
    )


def _with_revisit_targets(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page that a revisit record refers to. The lookup shuffles digests, not payloads."""
    by_digest = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page").alias("first"), count("*").alias("n_pages")
    ).filter(col("n_pages") > 1)
    joined = left_join_sparse(captures, duplicates.drop("n_pages"), "digest")
    return joined.withColumn(
        "original", when(col("first") != col("page"), col("first"))
    )


def _build_record_id(page: Column) -> Column:
    """Build a name-based UUID (version 8), so a revisit record can reference its original without a lookup."""
    hex_digest = sha2(concat(to_json(page), "digest"), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_record(warc_date: str) -> Column:
    """Serialize a record without its trailing blank lines. Null header fields are omitted."""
    is_revisit = col("original").isNotNull()
    http_headers = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        length("payload").cast("string"),
        lit("\r\n\r\n"),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(col("page")),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("uri"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _build_record_id(col("original")),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in warc_fields.items()
    ]
    headers = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body)


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, by="record"):
        yield pa.record_batch(
            {
                "record": [
                    _compress_record(record) for record in chunk["record"].to_pylist()
                ]
            }
        )


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the line separator restores.

    That byte is the high byte of the size field, so it is zero below 16 MB. Otherwise an empty member is appended.
    """
    member = zlib.compress(record + RECORD_END, GZIP_LEVEL, GZIP_WBITS)
    return (member + zlib.compress(b"", wbits=GZIP_WBITS) if member[-1] else member)[
        :-1
    ]
