"""Writing and reading WARC archives. The records, forged and damaged ones included, are made up for the tests."""

import gzip
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    assert_matches_sql,
    random_text,
    read_rows,
    table,
    write_tables,
)
from wheelsdown.llm import queries
from wheelsdown.llm.queries_sql import ARCHIVED_PAGES
from wheelsdown.llm.warc import read_warc, write_warc


def make_warc_record(block, record_type="resource"):
    return b"WARC/1.0\r\nwarc-type:\r\n %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        record_type.encode(),
        len(block),
        block,
    )


# Embeds complete records. The last ends exactly where the enclosing record does, so it links into the real record chain.
FAKE_RECORDS_PAYLOAD = (
    b"\r\n\r\n"
    + make_warc_record(b"forged") * 20
    + b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"
    + make_warc_record(b"last")[:-4]
)


def test_round_trip_matches_sql(spark, sample_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    payloads = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        FAKE_RECORDS_PAYLOAD.decode(),
        random_text(30_000, 0),
    ]
    rows += [
        (-i, None if i % 2 else "http://a.example/\r\nWARC-Type: x", payloads[i % 6])
        for i in range(1, 40)
    ]
    data_dir = write_tables(tmp_path, pages=[*rows, *rows[-8:], (None, None, "no id")])
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), ARCHIVED_PAGES, data_dir
    )


@pytest.mark.parametrize(
    "pack", [bytes, lambda data: gzip.compress(data, 0)], ids=["plain", "gzip"]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, pack):
    blocks = [
        b"",
        FAKE_RECORDS_PAYLOAD,
        b"short",
        pack(make_warc_record(b"an archive in an archive")) * 9,
        b"\xff\x00",
        FAKE_RECORDS_PAYLOAD,
    ]
    (tmp_path / "a 1%.warc").write_bytes(
        b"".join(pack(make_warc_record(block)) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    actual = (
        read_warc(spark, str(tmp_path), split_bytes=600).orderBy("offset").collect()
    )
    assert [(row.record_type, row.payload) for row in actual] == [
        ("resource", block) for block in blocks
    ]


def test_compressed_archives_are_valid_after_task_retries(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    rows = [
        (1, "http://a.example/", "é"),
        (2, "http://b.example/", "x" * 2**24),
        (3, "http://c.example/", ""),
    ]
    pages = table(spark, "pages", rows, clashing=["payload", "digest", "record"])
    output_dir = str(tmp_path / "archives")
    write_warc(
        pages.mapInArrow(fail_on_first_attempt, pages.schema), output_dir, compress=True
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(output_dir).glob("part-*")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 3
    assert_rows_equal(
        read_warc(spark, output_dir).selectExpr("page_id", "url", "STRING(payload)"),
        rows,
    )


def test_truncated_record_raises_instead_of_dropping_records(spark, tmp_path):
    valid_record = make_warc_record(b"sound")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record(b"cut short")[:-9] + valid_record
    )
    with pytest.raises(
        PythonException,
        match=f"no WARC record at offset {len(valid_record)} of .*cut.warc",
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert queries.archived_pages(spark, write_tables(tmp_path)).isEmpty()
