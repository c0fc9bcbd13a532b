"""Tests for document quality rules based on repetition coverage."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    random_text,
    table,
    write_tables,
)
from wheelsdown.llm import queries
from wheelsdown.llm.batches import iter_chunks
from wheelsdown.llm.quality import QualityRules, assess_quality
from wheelsdown.llm.queries_sql import DOCUMENT_QUALITY


def test_metrics_match_hand_computed_values(spark):
    text = "a b c\n\n \n \na b c\né😀# x y\na b c\r\n<|>"
    result = assess_quality(table(spark, "documents", [(1, text)]))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "line_coverage",
    ]
    assert_rows_equal(
        result.select(*metric_cols, "ngram_coverage_3"),
        [(12, 18, 4, 1, 9, 6 / 18, 9 / 18)],
    )


def test_quality_flags_at_threshold_boundaries(spark):
    def make_text_with_repeat(n_repeated):
        """Return 100 equal-length words in which a span of ``n_repeated`` words occurs twice."""
        words = [f"w{i:02}" for i in range(100 - n_repeated)]
        return " ".join(words + words[:n_repeated])

    rows = [
        (49, random_text(49, 0)),
        (50, random_text(50, 0)),
        *((n, make_text_with_repeat(n)) for n in (15, 16, 25, 26)),
    ]
    flags_df = assess_quality(table(spark, "documents", rows)).select(
        "doc_id", "base_failed", "kept"
    )
    expected = [
        (49, True, False),
        (50, False, True),
        (15, False, True),
        (16, False, False),
    ]
    assert_rows_equal(flags_df, [*expected, (25, False, False), (26, True, False)])


def test_edge_case_and_repetitive_texts_match_sql(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "bb", "é", "#", " ", " ", " ", "\n", "\t", "\r\n", "a bb é\n"]
    random_rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(300)))) for i in range(150)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*EDGE_CASE_ROWS, *random_rows, (200, "a b"), (201, "c a b c")],
    )
    assert_matches_sql(
        queries.document_quality(spark, data_dir), DOCUMENT_QUALITY, data_dir
    )


def test_realistic_texts_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.document_quality(spark, sample_dir), DOCUMENT_QUALITY, sample_dir
    )


def test_output_columns_override_passthrough_columns_with_same_name(spark):
    docs = table(spark, "documents", [(1, None)], clashing=["kept", "N_WORDS", "note"])
    result = assess_quality(docs, keep=docs.columns)
    assert_rows_equal(
        result.select("doc_id", "text", "note", "n_words", "kept"),
        [(1, None, "in the way", 0, False)],
    )


def test_empty_input(spark):
    assert assess_quality(table(spark, "documents", [])).isEmpty()


def test_rejects_unigram_coverage_rule():
    with pytest.raises(ValueError, match="two words"):
        QualityRules(max_ngram_coverage={1: 0.5})


def test_chunking_preserves_order_and_does_not_split_texts():
    texts = ["aaaa", None, "b" * 25, "", "cc", "dddddddd", "e"]
    actual = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], n_bytes=10)
    ]
    assert actual == [["aaaa", None, "b" * 25], ["", "cc"], ["dddddddd", "e"]]
