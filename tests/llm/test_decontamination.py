"""Tests for benchmark decontamination, windowed SimHash and Hamming distance search."""

import math
import random
import re
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    read_rows,
    table,
    replace_word,
)
from tests.tables import session_settings
from wheelsdown.llm import queries
from wheelsdown.llm.decontamination import (
    WINDOW_SIZES,
    drop_contaminated,
    find_benchmark_items,
    window_fingerprints,
)
from wheelsdown.llm.hamming import HammingIndex
from wheelsdown.operators.lookups import BROADCAST_LIMIT_CONF
from wheelsdown.sources.tables import create_literal_table

LENGTHS = [*range(5, 80), 400]
INSTRUCTION = random_text(50, "instruction")
ITEMS = {
    **{length: random_text(length, length) for length in LENGTHS},
    **{500 + i: f"{INSTRUCTION} {random_text(6, -i)}" for i in range(10)},
    600: "Große Straße, kleines Haus: wer wohnt da?",
    601: "GROSSE STRASSE kleines Haus wer wohnt da",
    None: random_text(20, "no id"),
    700: None,
    701: "",
    702: "four words are few",
}
# Single-word substitutions, starting at the shortest item length that still meets the similarity threshold.
EDITS = [
    (length, position)
    for length in range(29, 80)
    for position in range(4, length - 4, 9)
]
DOCS = {
    **{
        2000 + i: f"{random_text(i % 7, 0)} {replace_word(ITEMS[n], pos, str(i))}"
        for i, (n, pos) in enumerate(EDITS)
    },
    **{
        length: f"{random_text(length % 13, 0)} {ITEMS[length]}\n{random_text(length % 3, 1)}"
        for length in LENGTHS
    },
    1000: f"{random_text(9, 2)} {replace_word(ITEMS[70], 35)}",
    1001: replace_word(ITEMS[400], 200, "two more"),
    1002: " ".join(ITEMS[44].split()[:36]),
    1003: " ".join(ITEMS[44].split()[:35]),
    1004: " ".join(reversed(ITEMS[30].split())),
    1005: f"{INSTRUCTION} {random_text(6, 'another question')}",
    1006: ITEMS[503],
    1007: "*** große strasse!! KLEINES -- haus,\nwer wohnt da ***",
    1008: f"{random_text(20_000, 3)} {ITEMS[20]} {ITEMS[20]} {ITEMS[9]}",
}


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def found(spark):
    clashing = ["matches", "size", "hashes", "words", "row_key", "sought"]
    docs = table(
        spark,
        "documents",
        [*DOCS.items(), *EDGE_CASE_ROWS, (20, DOCS[20]), (21, "clean")],
        clashing,
    )
    benchmark = table(spark, "benchmark", [*ITEMS.items(), (20, ITEMS[20])], clashing)
    rows = find_benchmark_items(docs, benchmark).collect()
    assert all(row.is_contaminated == bool(row.matches) for row in rows)
    return lambda doc_id: sorted(
        [tuple(match) for match in row.matches] for row in rows if row.doc_id == doc_id
    )


def test_detects_exact_copies_at_any_length_and_offset(found):
    assert [found(length)[-1] for length in LENGTHS] == [
        [(length, 1.0, length % 13)] for length in LENGTHS
    ]


def test_detects_edited_copies_down_to_similarity_threshold(found):
    assert [found(doc_id)[0][0][:2] for doc_id in (1000, 1001, 1002)] == [
        (70, pytest.approx(61 / 66)),
        (400, pytest.approx(391 / 396)),
        (44, 0.8),
    ]
    assert found(1003) == found(1004) == [[]]


def test_full_recall_on_single_word_substitutions(found):
    recall = sum(bool(found(2000 + i)[0]) for i in range(len(EDITS))) / len(EDITS)
    assert recall == 1


def brute_force_matches(texts, items):
    """Yield the matches for each text by comparing every benchmark item at every word offset."""

    def get_shingles(text):
        words = text.split()
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    item_frequency = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    weights = [
        {shingle: 1 / item_frequency[shingle] for shingle in get_shingles(item)}
        for item in items
    ]
    for doc_shingles in map(get_shingles, texts):
        best_matches = {}
        for item_id, (item, item_weights) in enumerate(
            zip(items, weights, strict=True)
        ):
            span = len(get_shingles(item)) + 2 * (
                2 + math.ceil(len(item.split()) * 0.1)
            )
            for start in (
                position
                for position, shingle in enumerate(doc_shingles)
                if shingle in item_weights
            ):
                matched_weight = sum(
                    item_weights.get(shingle, 0)
                    for shingle in set(doc_shingles[start : start + span])
                )
                similarity = round(matched_weight / sum(item_weights.values()), 9)
                if similarity >= 0.8 and (
                    item_id not in best_matches or similarity > best_matches[item_id][1]
                ):
                    best_matches[item_id] = (item_id, similarity, start)
        yield list(best_matches.values())


def test_matches_brute_force_for_all_edit_types(spark):
    items = [ITEMS[item_id] for item_id in (*range(12, 80, 2), 500, 501, 502)]
    texts = []
    # Generate synthetic edited copies of each item.
    for words in map(str.split, items):
        head, tail, n_trimmed = (
            words[: len(words) // 2],
            words[len(words) // 2 :],
            (len(words) - 4) // 5,
        )
        copies = [
            *([*head, *["new"] * n_inserted, *tail] for n_inserted in (2, 3, 11, 24)),
            [*head, "one", "two", "three", *tail[3:]],
            [*head[:-7], "one", *head[-7:], *tail[:7], "two", *tail[7:]],
            head + tail[2:],
            head + head[-4:] + tail,
            tail + head,
            words[:-n_trimmed],
            words[n_trimmed:],
            words[n_trimmed + 1 :],
        ]
        texts += [
            f"{random_text(7 * i, 0)} {' '.join(copy)} {random_text(i % 3, 1)}"
            for i, copy in enumerate(copies)
        ]
    docs = table(spark, "documents", enumerate(texts))
    benchmark = table(spark, "benchmark", enumerate(items))
    rows = sorted(find_benchmark_items(docs, benchmark).collect())
    matches = [
        [
            (item_id, round(similarity, 9), start)
            for item_id, similarity, start in row.matches
        ]
        for row in rows
    ]
    assert matches == list(brute_force_matches(texts, items))


def test_downweights_instruction_shared_by_many_items(found):
    assert found(1005) == [[]]
    assert found(1006) == [[(503, 1.0, 0)]]


def test_matching_ignores_case_and_punctuation(found):
    assert found(1007) == [[(600, 1.0, 0), (601, 1.0, 0)]]


def test_edge_case_rows_are_matched_independently(found):
    assert found(1008) == [[(9, 1.0, 20_040), (20, 1.0, 20_000)]]
    assert [len(matches) for doc_id in (20, 21) for matches in found(doc_id)] == [
        1,
        1,
        0,
        1,
    ]
    assert found(None) == [[], [(None, 1.0, 0)]]
    assert [found(doc_id) for doc_id in (-1, -2, -3, -4, -5)] == [[[]]] * 4 + [[[], []]]


def test_matches_substring_search_on_realistic_documents(spark, larger_dir):
    items = {
        row["item_id"]: row["text"].upper()
        for row in read_rows(larger_dir, "benchmark")
    }
    documents = read_rows(larger_dir, "documents")
    expected = [
        (row["doc_id"], [i for i in sorted(items) if items[i] in row["text"].upper()])
        for row in documents
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, larger_dir).select(
            "doc_id", "matches.item_id"
        ),
        expected,
    )


def test_empty_benchmark_keeps_all_rows(spark):
    docs = table(
        spark, "documents", EDGE_CASE_ROWS, clashing=["found", "carried", "row_key"]
    )
    assert_rows_equal(
        drop_contaminated(docs, table(spark, "benchmark", [])), docs.collect()
    )


def test_empty_input(spark):
    assert find_benchmark_items(
        table(spark, "documents", []), table(spark, "benchmark", [(1, ITEMS[9])])
    ).isEmpty()


def test_window_fingerprints_match_bitwise_majority_and_fit_jit_method_limit(
    spark, capsys
):
    rng = random.Random(5)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    hashes_df = create_literal_table(
        spark,
        [(n, 3, hashes) for n in WINDOW_SIZES],
        "size int, stride int, hashes array<long>",
    )

    def bitwise_majority(window):
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(x >> bit & 1 for x in window) > len(window)
            )
        )

    expected = [
        (n, start, bitwise_majority(hashes[start : start + n]))
        for n in WINDOW_SIZES
        for start in range(0, 71 - n, 3)
    ]
    assert_rows_equal(window_fingerprints(hashes_df), expected)

    non_null_df = spark.range(9).selectExpr(
        "INT(id) AS size", "3 AS stride", "SEQUENCE(0L, id) AS hashes"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        window_fingerprints(non_null_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    ("index", "broadcast_limit", "shuffles_probes"),
    [
        pytest.param(HammingIndex(), "67108864", False, id="the index flips"),
        pytest.param(HammingIndex(), "4000", False, id="the probes flip"),
        pytest.param(HammingIndex(), "0", True, id="nothing is broadcast"),
        pytest.param(HammingIndex(4, 5), "0", True, id="exact blocks"),
    ],
)
def test_hamming_index_finds_all_fingerprints_within_radius(
    spark, index, broadcast_limit, shuffles_probes, capsys
):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 10)) for i in range(500)
    ]
    probes = [
        (i, 0, to_signed_int64(centres[i // 100] ^ mask))
        for i, mask in enumerate(flip_masks)
    ]
    indexed = [
        (i, kind, to_signed_int64(centre))
        for i, centre in enumerate(centres)
        for kind in (0, 1)
    ]
    with session_settings(spark, {BROADCAST_LIMIT_CONF: broadcast_limit}):
        pairs = index.search(
            create_literal_table(
                spark, probes, "probe int, kind int, fingerprint long"
            ),
            create_literal_table(
                spark, indexed, "centre int, kind int, fingerprint long"
            ),
            within="kind",
        )
    expected = [(i, i // 100) for i in range(500) if i % 10 <= index.radius]
    assert_rows_equal(pairs.select("probe", "centre").distinct(), expected)
    pairs.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffles_probes
