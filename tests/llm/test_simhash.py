"""Tests for SimHash near-duplicate grouping, the underlying grid join, and connected components."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    read_rows,
    table,
    replace_word,
    write_tables,
)
from wheelsdown.llm import queries
from wheelsdown.llm.components import connected_components
from wheelsdown.llm.simhash import (
    SimHashConfig,
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wheelsdown.sources.tables import create_literal_table

ORIGINAL = random_text(4000, "original")
NEAR_DUPLICATES = [(1000 + i, replace_word(ORIGINAL, 50 * i)) for i in range(40)]


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    ]
    member_ids = [
        [rows[j][0] for j in group if rows[j][0] is not None]
        for group in groups(range(len(rows)), edges).values()
    ]
    return [
        (row[0], f"{fingerprint:016x}", min(ids, default=None))
        for row, fingerprint, ids in zip(rows, fingerprints, member_ids, strict=True)
    ]


def test_groups_match_brute_force(spark, sample_dir, tmp_path):
    short_rows = [
        (2000, "One"),
        (2001, "oNE\n"),
        (2002, "É b"),
        (2003, "é b"),
        (2004, "a b c d"),
        (2005, "a b c"),
    ]
    rows = (
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
        + EDGE_CASE_ROWS
        + NEAR_DUPLICATES
        + short_rows
    )
    expected = expected_groups(rows)
    assert (
        len(
            {fingerprint for _, fingerprint, component in expected if component == 1000}
        )
        > 3
    )
    assert_rows_equal(
        queries.near_duplicate_documents(spark, write_tables(tmp_path, documents=rows)),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*EDGE_CASE_ROWS, *NEAR_DUPLICATES, *[(None, ORIGINAL)] * 30]
    docs = table(
        spark,
        "documents",
        rows,
        clashing=["row", "row_key", "stays", "place", "fingerprint", "group"],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter(
        {component for _, _, component in expected_groups(rows)}
    ) + Counter([-6])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(2, 2), (1, 4), (3, 8), (4, 16)]
)
def test_grid_join_finds_each_similar_pair_once(spark, max_distance, segment_bits):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = [
        sum(
            1 << bit
            for bit in rng.sample([0, 1, 2, 3, 9, 31, 32, 60, 61, 62, 63], n % 4)
        )
        for n in range(60)
    ]
    unsigned = {centre ^ mask for centre in centres for mask in flip_masks}
    values = sorted(value - (value >> 63 << 64) for value in unsigned)
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in values * 2], "fingerprint bigint"
    )
    assert_rows_equal(
        find_similar_pairs(
            fingerprints_df,
            SimHashConfig(max_distance=max_distance, segment_bits=segment_bits),
        ),
        expected,
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)
    ]
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *((400, leaf) for leaf in range(100, 400)),
        *random_edges,
    ]
    components = groups({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(create_literal_table(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(
        table(spark, "documents", [], clashing=["component_id"])
    ).isEmpty()
