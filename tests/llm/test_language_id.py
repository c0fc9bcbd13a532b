"""Tests for compression-based language identification."""

import zlib

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    read_rows,
    table,
    write_tables,
)
from wheelsdown.llm import queries
from wheelsdown.llm.language_id import fit_dictionaries, identify_language

DICTIONARIES = {
    "xx": random_text(3000, 1).encode(),
    "ru": "это просто пример текста на другом языке ".encode() * 3,
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def predictions(spark, larger_dir):
    return queries.document_languages(spark, larger_dir).collect()


def test_identifies_language_of_held_out_documents(larger_dir, predictions):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(larger_dir, "documents")}
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accepted = [row for row in held_out if row.accepted_lang != "und"]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(
        row.accepted_lang == labels[row.doc_id] for row in accepted
    ) >= 0.99 * len(accepted)
    assert len(accepted) >= 0.95 * len(held_out)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, larger_dir, predictions, tmp_path
):
    documents = read_rows(larger_dir, "documents")[::-1]
    rows = [
        (
            row["doc_id"],
            row["text"],
            "zz" if is_held_out(row["doc_id"]) else row["lang"],
        )
        for row in documents
    ]
    assert_rows_equal(
        queries.document_languages(spark, write_tables(tmp_path, documents=rows)),
        predictions,
    )


def test_texts_without_letters_are_undetermined(spark):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀"), (2, "ПРОСТО ПРИМЕР")]
    result = identify_language(
        table(spark, "documents", rows, clashing=["margin"]), DICTIONARIES
    )
    expected = [
        (i, "ru" if i == 2 else "xx" if any(map(str.isalpha, text or "")) else "und")
        for i, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "closest_lang"), expected)


def test_tie_is_broken_alphabetically_and_rejected(spark):
    identical_dictionaries = dict.fromkeys(["b", "a"], DICTIONARIES["xx"])
    assert_rows_equal(
        identify_language(
            table(spark, "documents", [(1, random_text(40, 2))]), identical_dictionaries
        ),
        [(1, "a", 0.0, "und")],
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(1, "copy", "a")] * 50 + [
        (2, "rare", "a"),
        (3, "123", "c"),
        (4, "text", None),
        (5, None, "c"),
    ]
    docs = table(
        spark,
        "documents",
        rows + [(6, "x" * length, "b") for length in range(20, 30)],
        clashing=["draw"],
    )
    dictionaries = fit_dictionaries(docs, sample_texts=3, excerpt_chars=5)
    assert {
        lang: sorted(content.split()) for lang, content in dictionaries.items()
    } == {
        "a": [b"copy", b"rare"],
        "b": [b"xxxxx"] * 3,
    }


def test_empty_training_data(spark, tmp_path):
    assert queries.document_languages(spark, write_tables(tmp_path)).isEmpty()
    result = identify_language(table(spark, "documents", [(1, "text")]), {})
    assert_rows_equal(result.select("closest_lang", "margin"), [("und", 0.0)])
