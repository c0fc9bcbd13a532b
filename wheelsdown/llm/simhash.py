"""Near-duplicate detection with SimHash, using a segment-popcount embedding to generate candidate pairs.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point on an integer grid.
Flipping a bit moves the point one step along one axis, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. A range join on the grid therefore has no false negatives, and an
exact Hamming distance check removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from wheelsdown.llm.batches import (
    TokenizedTexts,
    compute_text_metrics,
    hash_spans,
    lengths_to_offsets,
)
from wheelsdown.llm.components import connected_components
from wheelsdown.llm.corpus import row_key, join_findings_to_docs
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.operators.ordering import top_n_per_group
from wheelsdown.runtime import get_shuffle_partitions
from wheelsdown.sources.workspace import materialize

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting parameters and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 2
    segment_bits: int = 2
    """Affects performance only. Wider segments produce fewer neighbor cells but more collisions: two unrelated
    fingerprints share a cell with a probability of about 1e-11 at two bits and about 1e-7 at four."""

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (2, 4, 8, 16)
        ):
            raise ValueError(f"invalid settings: {self}")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row, including duplicate rows.

    ``component_id`` is the smallest ID in the connected component, and is null only if all of its IDs are null.
    Shingles are space-joined words with ASCII letters lowercased; a text shorter than the shingle size forms a single
    shingle. A fingerprint bit is set if it is set in more than half of the shingle hashes, so ties resolve to zero.
    Null and blank texts have a fingerprint of zero and are grouped like any other text.
    """
    members = _with_group_representative(
        _assign_groups(docs, settings or SimHashConfig())
    )
    return members.select(
        "row_key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig | None = None
) -> DataFrame:
    """Deduplicate to one row per group, keeping all columns of the row with the smallest ID (nulls last).

    Ties on the ID are broken by a hash of the row contents. Most texts without a near duplicate are not shuffled.
    """
    members = _with_group_representative(
        _assign_groups(docs, settings or SimHashConfig())
    )
    is_representative = col("row_key") == col("first")
    keep_flags = members.filter(col("n_members") > 1).select(
        "row_key", is_representative.alias("stays")
    )
    flagged_docs = join_findings_to_docs(docs, keep_flags.distinct(), ["*"]).drop(
        "text"
    )
    representatives = top_n_per_group(
        flagged_docs.filter("stays"), ["row_key"], [xxhash64(to_json("carried"))], 1
    )
    return (
        flagged_docs.filter(col("stays").isNull())
        .unionByName(representatives)
        .select("carried.*")
    )


def find_similar_pairs(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return the unique pairs ``low < high`` of ``fingerprint`` values within the maximum Hamming distance.

    Any two points within that distance have a midpoint cell. Exploding each point into the cells within half the
    distance therefore turns the range join into an equi-join on the cell. Fingerprints are deduplicated first, so
    exact duplicates add no join cost.
    """
    # Make the column non-nullable so that the join doesn't recompute every cell for a null check.
    points = fingerprints.select(
        coalesce("fingerprint", lit(0)).alias("fingerprint")
    ).distinct()
    half_distance = settings.max_distance // 2
    low = _explode_neighbor_cells(
        points, settings.max_distance - half_distance, settings.segment_bits
    ).alias("low")
    high = _explode_neighbor_cells(points, half_distance, settings.segment_bits).alias(
        "high"
    )
    a = col("low.fingerprint")
    b = col("high.fingerprint")
    coordinates = zip(
        _segment_popcounts(a, settings.segment_bits),
        _segment_popcounts(b, settings.segment_bits),
        strict=True,
    )
    manhattan = reduce(add, (F.abs(x - y) for x, y in coordinates))
    # A pair can share several cells. Emit it only at the midpoint of the shortest path in ascending axis order.
    is_midpoint = (
        (col("low.steps") - col("high.steps")).between(0, 1)
        & (col("low.last_axis") <= col("high.first_axis"))
        & (col("low.steps") + col("high.steps") == manhattan)
    )
    candidates = low.join(high.hint("merge"), "cell").filter((a < b) & is_midpoint)
    verified = candidates.filter(bit_count(a.bitwiseXOR(b)) <= settings.max_distance)
    return verified.select(a.alias("low"), b.alias("high"))


def _compute_fingerprints(
    settings: SimHashConfig, texts: pa.Array
) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    data, offsets = words.spaced()
    n_shingles = np.maximum(words.counts - settings.shingle_words + 1, words.counts > 0)
    shingle_bounds = lengths_to_offsets(n_shingles)
    starts = np.arange(shingle_bounds[-1]) + np.repeat(
        (words.bounds - shingle_bounds)[:-1], n_shingles
    )
    ends = np.minimum(
        starts + settings.shingle_words, np.repeat(words.bounds[1:], n_shingles)
    )
    hashes = hash_spans(data.lower(), offsets[starts], offsets[ends] - 1, settings.seed)

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(n_shingles)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_bounds[non_empty])
        fingerprints[non_empty] |= (2 * bit_counts > n_shingles[non_empty]).astype(
            np.uint64
        ) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def _segment_popcounts(fingerprint: Column, segment_bits: int) -> Sequence[Column]:
    """Return the number of set bits in each segment of the fingerprint."""
    mask = (1 << segment_bits) - 1
    return [
        bit_count(shiftright(fingerprint, axis).bitwiseAND(mask))
        for axis in range(0, FINGERPRINT_BITS, segment_bits)
    ]


def _explode_neighbor_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into one row per grid cell within Manhattan distance ``radius``.

    A cell is a long with each coordinate packed into its segment's bits, and an axis is identified by its bit offset.
    Paths traverse the axes in ascending order and never reverse direction, so each cell is generated exactly once.
    """
    axes = range(0, FINGERPRINT_BITS, segment_bits)
    origin_cell = lit(0)
    for count, axis in zip(
        _segment_popcounts(col("fingerprint"), segment_bits), axes, strict=True
    ):
        origin_cell = origin_cell.bitwiseOR(shiftleft(count.cast("long"), axis))
    initial_state = {
        "cell": origin_cell,
        "steps": lit(0),
        "first_axis": lit(FINGERPRINT_BITS),
        "last_axis": lit(-1),
        "heading": lit(0),
    }
    neighbors = points.withColumns(initial_state)

    axis_steps = [(0, 0), *((axis, step) for axis in axes for step in (-1, 1))]
    moves = array(
        *(
            struct(lit(axis).alias("axis"), lit(step).alias("step"))
            for axis, step in axis_steps
        )
    )
    axis, step, is_noop = col("axis"), col("step"), col("step") == 0
    coordinate = call_function("shiftright", col("cell"), axis).bitwiseAND(
        (1 << segment_bits) - 1
    )
    changed_bits = call_function(
        "shiftleft", coordinate.bitwiseXOR(coordinate + step), axis
    )
    is_monotonic = (axis > col("last_axis")) | (
        (axis == col("last_axis")) & (step == col("heading"))
    )
    for depth in range(radius):
        is_valid_move = (
            (col("steps") == depth)
            & is_monotonic
            & (coordinate + step).between(0, segment_bits)
        )
        neighbors = (
            neighbors.select("*", inline(moves))
            .filter(is_noop | is_valid_move)
            .select(
                "fingerprint",
                col("cell").bitwiseXOR(changed_bits).alias("cell"),
                (col("steps") + F.abs(step)).alias("steps"),
                least("first_axis", when(~is_noop, axis)).alias("first_axis"),
                greatest("last_axis", when(~is_noop, axis)).alias("last_axis"),
                step.alias("heading"),
            )
        )
    return neighbors.drop("heading")


def _assign_groups(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``group`` (its connected component's smallest fingerprint)."""
    texts = docs.select(row_key().alias("row_key"), "text")
    fingerprinted = compute_text_metrics(
        texts,
        partial(_compute_fingerprints, settings),
        {"fingerprint": "bigint"},
        ["row_key"],
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    roots = connected_components(
        find_similar_pairs(fingerprinted, settings)
    ).withColumnRenamed("node", "fingerprint")
    joined = fingerprinted.join(prepare_lookup(roots), "fingerprint", "left")
    return joined.select(
        "row_key", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )


def _with_group_representative(members: DataFrame) -> DataFrame:
    """Add ``first`` (the row key with the group's smallest ID) and ``n_members``, salting groups to mitigate skew."""
    salted = members.withColumn(
        "salt",
        pmod(xxhash64("row_key"), lit(get_shuffle_partitions(members.sparkSession))),
    )
    sort_key = struct(col("row_key.doc_id").isNull(), "row_key")
    partial_aggs = salted.groupBy("group", "salt").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_members")
    )
    group_window = Window.partitionBy("group")
    final_aggs = {
        "first": F.min("first").over(group_window)["row_key"],
        "n_members": F.sum("n_members").over(group_window),
    }
    return salted.join(partial_aggs.withColumns(final_aggs), ["group", "salt"])
