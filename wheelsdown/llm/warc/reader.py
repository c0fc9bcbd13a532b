"""Parallel WARC reader that verifies record boundaries by following the chain of record offsets.

A task that starts mid-file can't distinguish a real record from a payload that looks like one, such as a nested WARC
archive. However, each real record determines the offset of the next. Tasks therefore emit every candidate offset in
their split with its successor, and only offsets reachable from the start of the file are kept. Reachability is
computed by pointer jumping: first within each split, then across splits with a number of joins that is logarithmic in
the number of splits per file.
"""

import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence, struct

from wheelsdown.llm.warc.records import (
    GZIP_MAGIC,
    PAGE_ID_FIELD,
    PLAIN_MAGIC,
    CorruptRecordError,
    read_records,
    split_block,
    find_next_offset,
)
from wheelsdown.schema import DataError
from wheelsdown.sources.workspace import materialize

SPLIT_BYTES = 16 << 20
READ_AHEAD_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
CANDIDATE_SCHEMA = "path string, offset bigint, successor bigint, landing bigint"
RECORD_SCHEMA = "path string, offset bigint, fields map<string, string>, http_head string, payload binary"


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the WARC archives at ``path`` into one row per record. Files may be uncompressed or gzipped per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_id``, ``url``, ``page_id``,
    ``fields`` (all headers, keyed by lowercase name), ``http_head`` and the raw ``payload``; missing fields are null.
    Empty files yield no records. A corrupt or truncated archive fails the job, reporting the file and offset where the
    record chain breaks. ``split_bytes`` sets the input size per task and does not affect the result. Tasks open files
    through ``pyarrow.fs``.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("path"), "length")
    )
    files = materialize(file_listing.filter(col("length") > 0), "warc-files")
    splits_per_file = ceil(col("length") / split_bytes)
    n_splits, max_splits = (
        count or 1
        for count in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )

    split_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.withColumn("offset", split_offsets).repartition(n_splits)
    candidates = splits.mapInArrow(
        lambda batches: _scan_candidates(batches, split_bytes), CANDIDATE_SCHEMA
    )
    pointers = materialize(candidates, "warc-candidates").select(
        "path", "offset", col("landing").alias("target")
    )
    reachable = find_reachable_offsets(
        files.select("path", lit(0).cast("long").alias("offset")),
        pointers,
        max_splits - 1,
    )

    entry_offsets = (
        reachable.join(files, "path")
        .filter(col("offset") < col("length"))
        .repartition(n_splits)
    )
    header_columns = {
        "record_type": col("fields")["warc-type"],
        "record_id": col("fields")["warc-record-id"],
        "refers_to_id": col("fields")["warc-refers-to"],
        "url": col("fields")["warc-target-uri"],
        "page_id": col("fields")[PAGE_ID_FIELD.lower()].try_cast("long"),
    }
    return entry_offsets.mapInArrow(
        lambda batches: _read_split_records(batches, split_bytes), RECORD_SCHEMA
    ).withColumns(header_columns)


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the referenced record, or null if there is none."""
    materialized = materialize(records, "warc-records")
    revisits = materialized.filter(col("refers_to_id").isNotNull())
    referenced_ids = revisits.select(col("refers_to_id").alias("record_id")).distinct()
    originals = materialized.join(
        referenced_ids, "record_id", "left_semi"
    ).dropDuplicates(["record_id"])
    originals = originals.select(
        col("record_id").alias("refers_to_id"), struct(*columns).alias("original")
    )
    # Materializing both sides lets Spark split skewed partitions when many revisits refer to the same payload.
    resolved = revisits.join(
        materialize(originals, "warc-originals"), "refers_to_id", "left"
    )
    return materialized.filter(col("refers_to_id").isNull()).unionByName(
        resolved, allowMissingColumns=True
    )


def find_reachable_offsets(
    starts: DataFrame, pointers: DataFrame, max_steps: int
) -> DataFrame:
    """Return the ``path`` and ``offset`` rows reachable from ``starts`` within ``max_steps`` ``target`` pointers.

    Each iteration follows the pointers from every offset reached so far, then doubles the jump length. Pointers only
    go forward, so no offset is reached twice.
    """
    join_keys = ["path", "offset"]
    targets = (
        pointers.select("path", col("target").alias("offset"))
        .distinct()
        .unionByName(starts)
    )
    reachable = starts
    jumps = pointers.join(targets, join_keys, "left_semi")
    for _ in range(math.ceil(math.log2(max_steps + 1))):
        jumps = materialize(jumps, "warc-jumps")
        new_offsets = reachable.join(jumps, join_keys).select(
            "path", col("target").alias("offset")
        )
        reachable = materialize(reachable.unionByName(new_offsets), "warc-reached")
        next_jumps = jumps.select(
            "path", col("offset").alias("target"), col("target").alias("beyond")
        )
        jumps = jumps.join(next_jumps, ["path", "target"]).select(
            *join_keys, col("beyond").alias("target")
        )
    return reachable


def _open(split: dict, n_bytes: int) -> tuple[BinaryIO, bool]:
    """Return a stream at the split's offset that buffers about ``n_bytes``, and whether the file is gzipped."""
    filesystem, file_path = FileSystem.from_uri(split["path"])
    source = filesystem.open_input_file(file_path)
    is_gzip = source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream = io.BufferedReader(source, n_bytes + READ_AHEAD_BYTES)
    stream.seek(split["offset"])
    return stream, is_gzip


def _iter_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[dict, int]]:
    """Yield each row with the end offset of the split that contains its offset."""
    for batch in batches:
        for row in batch.to_pylist():
            yield row, min(
                (row["offset"] // split_bytes + 1) * split_bytes, row["length"]
            )


def _scan_candidates(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate record offsets with their successor and ``landing``, the offset where the chain exits the split."""
    for split, end in _iter_splits(batches, split_bytes):
        start = split["offset"]
        stream, is_gzip = _open(split, end - start)
        with stream:
            magic = GZIP_MAGIC if is_gzip else PLAIN_MAGIC
            data = stream.read(end - start + len(magic) - 1)
            offsets = [
                start + match.start() for match in re.finditer(re.escape(magic), data)
            ]
            links = [
                (offset, find_next_offset(stream, offset, split["length"], is_gzip))
                for offset in offsets
            ]
        offsets, successors = (
            np.array([link for link in links if link[1]], np.int64).reshape(-1, 2).T
        )
        paths = pa.repeat(split["path"], len(offsets))
        exit_offsets = _find_exit_offsets(offsets, successors)
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "landing": exit_offsets,
            }
        )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Apply pointer jumping until no pointer targets one of ``offsets``, which must be sorted."""
    targets = successors
    while True:
        indices = np.minimum(np.searchsorted(offsets, targets), len(offsets) - 1)
        has_next = offsets[indices] == targets
        if not has_next.any():
            return targets
        targets = np.where(has_next, targets[indices], targets)


def _read_split_records(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the records from each verified offset to the end of its split."""
    string_type = pa.string()
    row_type = pa.struct(
        {
            "path": string_type,
            "offset": pa.int64(),
            "fields": pa.map_(string_type, string_type),
            "http_head": string_type,
            "payload": pa.binary(),
        }
    )
    for split, end in _iter_splits(batches, split_bytes):
        stream, is_gzip = _open(split, end - split["offset"])
        rows, n_bytes = [], 0
        with stream:
            while (offset := stream.tell()) < end:
                try:
                    records = read_records(stream, split["length"], is_gzip)
                except CorruptRecordError as error:
                    raise DataError(
                        f"no WARC record at offset {offset} of {split['path']}"
                    ) from error
                for fields, block in records:
                    rows.append(
                        (split["path"], offset, fields, *split_block(fields, block))
                    )
                    n_bytes += len(block)
                if n_bytes >= BATCH_BYTES or stream.tell() >= end:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, n_bytes = [], 0
