"""Tests for license detection."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    read_rows,
    table,
    replace_word,
)
from wheelsdown.llm import queries
from wheelsdown.llm.license_templates import LICENSE_TEMPLATES
from wheelsdown.llm.licenses import MIN_WINDOW_JACCARD, MinHashBands, scan_licenses

TEMPLATE_CASES = [
    (name, text, offset)
    for name, texts in LICENSE_TEMPLATES.items()
    for text in texts
    for offset in range(4)
]
MIT_GRANT = LICENSE_TEMPLATES["MIT"][-1]
BSD_2 = LICENSE_TEMPLATES["BSD-2-Clause"][-1]
BSD_3 = LICENSE_TEMPLATES["BSD-3-Clause"][-1]
DOCS = {
    **{
        i: f"{random_text(offset, i)} {text} {random_text(i % 5, -i)}"
        for i, (_, text, offset) in enumerate(TEMPLATE_CASES)
    },
    1000: "// " + replace_word(MIT_GRANT, 20).upper().replace(", ", ",\n// "),
    1001: MIT_GRANT[: len(MIT_GRANT) // 2],
    1002: f"all rights {random_text(30, 0)} rights reserved",
    1003: f"{LICENSE_TEMPLATES['GPL-2.0'][0]} {random_text(20_000, 1)} {LICENSE_TEMPLATES['GPL-3.0'][0]}",
    1004: "GNU General Public License, version 1",
    1005: "one two " + "All rights reserved. " * 500,
    1006: f"{BSD_3} {random_text(40, 2)} {BSD_2}",
    1007: f"{BSD_3} {BSD_2}",
    1008: f"{BSD_2} {BSD_3}",
    1009: f"{BSD_3} {BSD_3}",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        *DOCS.items(),
        *EDGE_CASE_ROWS,
        (1004, DOCS[1004]),
        (None, "Tous droits réservés"),
    ]
    scanned = scan_licenses(
        table(spark, "documents", rows, ["licenses", "matches", "hashes", "row_key"])
    ).collect()
    return lambda doc_id, column="licenses": sorted(
        row[column] for row in scanned if row.doc_id == doc_id
    )


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(found):
    assert [found(i) for i in range(len(TEMPLATE_CASES))] == [
        [[name]] for name, _, _ in TEMPLATE_CASES
    ]


def test_detects_edited_text_but_not_partial_or_scattered_matches(found):
    ((match,),) = found(1000, "matches")
    assert (match.license, match.first_word) == ("MIT", 0)
    assert 0.9 < match.containment < 1
    assert found(1001) == found(1002) == [[]]


def test_reports_version_only_on_explicit_match(found):
    assert found(1003) == [["GPL-2.0", "GPL-3.0"]]
    assert found(1004) == [["GPL"], ["GPL"]]


def test_template_contained_in_longer_template_is_reported_only_when_standalone(found):
    positions = {
        i: [(match.first_word, match.license) for match in found(i, "matches")[0]]
        for i in range(1006, 1010)
    }
    assert positions == {
        1006: [(0, "BSD-3-Clause"), (99, "BSD-2-Clause")],
        1007: [(0, "BSD-3-Clause"), (59, "BSD-2-Clause")],
        1008: [(0, "BSD-2-Clause"), (29, "BSD-3-Clause")],
        1009: [(0, "BSD-3-Clause")],
    }


def test_edge_case_rows(found):
    ((match,),) = found(1005, "matches")
    assert match.first_word == 2
    assert found(None) == [[], [], ["all-rights-reserved"]]
    assert [found(doc_id) for doc_id in (-1, -2, -3, -4, -5)] == [[[]]] * 4 + [[[], []]]


def test_matches_substring_search_on_realistic_documents(spark, larger_dir):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "under the mit license",
        "all-rights-reserved": "all rights reserved",
    }
    texts = {
        row["doc_id"]: row["text"].lower() for row in read_rows(larger_dir, "documents")
    }
    expected = [
        (doc_id, [name for name in notices if notices[name] in text])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.document_licenses(spark, larger_dir).select("doc_id", "licenses"),
        expected,
    )


@pytest.mark.parametrize(
    "bands", [MinHashBands(), MinHashBands(rows=3, miss_probability=0.01)]
)
def test_lsh_bands_meet_recall_target_at_min_jaccard(bands):
    assert bands.collision_probability(MIN_WINDOW_JACCARD) >= 1 - bands.miss_probability


def test_empty_input(spark):
    assert scan_licenses(table(spark, "documents", [])).isEmpty()


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(table(spark, "documents", []), {"MIT": ["MIT License"]})
