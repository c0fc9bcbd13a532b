"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

1. Select each item's highest-weight shingles as anchors, until the rest can't reach the similarity threshold alone.
2. Join the shingle at every offset of every document against the anchors to find candidates.
3. Verify all passages around each candidate by computing their exact weighted shingle overlap with the item.

Any passage that meets the threshold must contain an anchor, however it was edited (prefix filtering), so the result
equals a brute-force comparison of every passage with every item. All steps use built-in functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wheelsdown.llm.corpus import join_findings_to_ids, row_key, join_findings_to_docs
from wheelsdown.llm.hamming import with_bitwise_majority
from wheelsdown.llm.passages import (
    compare_passages,
    normalized_words,
    shingles,
    passage_padding_words,
    word_hashes,
)
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.sources.workspace import materialize

# Sizes are odd so that the SimHash majority vote can't tie.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Criteria for matching a passage to a benchmark item."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    """The fraction of the item's shingle weight that the passage must contain. A shingle found in ``n`` distinct items
    has weight ``1 / n``, which down-weights shared instructions and answer formats."""


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``is_contaminated`` and ``matches`` for every input row, including duplicates.

    ``matches`` lists each matched ``item_id`` in ascending order, with the ``similarity`` and 0-based ``first_word`` of
    its best passage; ties go to the earliest. A passage is the item's length plus padding at both ends. Words are
    case-insensitive runs of letters and digits. Null and blank documents are never contaminated. Items that are null or
    shorter than a shingle never match. Items with the same words are searched once, and all their ids are reported.
    """
    findings = _find_matches(docs, benchmark, settings or DecontaminationSettings())
    return join_findings_to_ids(docs, findings).select(
        "doc_id",
        col("matches").isNotNull().alias("is_contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings | None = None,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, preserving all columns."""
    findings = _find_matches(
        docs, benchmark, settings or DecontaminationSettings()
    ).select("row_key", lit(True).alias("found"))
    return (
        join_findings_to_docs(docs, findings, ["*"])
        .filter(col("found").isNull())
        .select("carried.*")
    )


def window_fingerprints(texts: DataFrame) -> DataFrame:
    """Explode ``hashes`` into sliding windows by ``size`` and ``stride``, each with its ``offset`` and SimHash."""
    max_offset = size("hashes") - col("size")
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset, col("stride")))
    windows = texts.select("*", explode(offsets).alias("offset"))
    # Pad positions past the window with alternating all-zero and all-one values, which cancel out in the majority vote.
    votes = [
        f"IF({pos} < size, hashes[offset + {pos}], -{pos % 2}L)"
        for pos in range(max(WINDOW_SIZES))
    ]
    return with_bitwise_majority(windows, votes, "fingerprint").drop("hashes", "stride")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    items = _deduplicate_items(benchmark, settings.shingle_words)
    weighted_df = materialize(
        _weighted_shingles(items, settings.shingle_words), "benchmark-shingles"
    )
    shingle_weights = sort_array(collect_list(struct("shingle", "weight")))
    item_shingles = weighted_df.groupBy("sought", "item_ids", "passage_words").agg(
        shingle_weights["shingle"].alias("wanted"),
        shingle_weights["weight"].alias("weights"),
    )
    candidate_spans = _find_candidate_spans(
        docs, _select_anchor_shingles(weighted_df, settings), settings.shingle_words
    )
    passages = _score_passages(
        compare_passages(docs, candidate_spans, item_shingles, settings.shingle_words),
        settings,
    )
    best_matches = (
        passages.groupBy("row_key", "item_ids")
        .agg(
            F.max(struct("similarity", (-col("first_word")).alias("earliness"))).alias(
                "best"
            )
        )
        .filter(col("best.similarity") >= settings.min_similarity)
        .select("row_key", explode("item_ids").alias("item_id"), "best.*")
    )
    match = struct("item_id", "similarity", (-col("earliness")).alias("first_word"))
    return best_matches.groupBy("row_key").agg(
        sort_array(collect_list(match)).alias("matches")
    )


def _deduplicate_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Deduplicate items by ``words``, adding the surrogate key ``sought``, ``item_ids`` and ``passage_words``."""
    tokenized_df = benchmark.select(
        "item_id", normalized_words("text").alias("words")
    ).filter(size("words") >= min_words)
    # Wrap the id in a struct so that collect_set keeps nulls.
    item_ids = sort_array(collect_set(struct("item_id")))["item_id"]
    items = tokenized_df.groupBy("words").agg(item_ids.alias("item_ids"))
    passage_words = size("words") + 2 * passage_padding_words(size("words"))
    keyed_df = items.withColumns(
        {"sought": monotonically_increasing_id(), "passage_words": passage_words}
    )
    return materialize(keyed_df, "benchmark-items")


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per distinct ``shingle``, with its ``weight``."""
    shingles_df = items.withColumn(
        "shingle", explode(array_distinct(shingles("words", shingle_words)))
    ).drop("words")
    shared_shingles = (
        shingles_df.groupBy("shingle")
        .agg(count("*").alias("n_items"))
        .filter(col("n_items") > 1)
    )
    weight = 1 / coalesce("n_items", lit(1))
    return (
        shingles_df.join(prepare_lookup(shared_shingles), "shingle", "left")
        .withColumn("weight", weight)
        .drop("n_items")
    )


def _select_anchor_shingles(
    weighted_df: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return each item's ``shingle_key`` values, except the lowest-weight ones that sum to less than the threshold."""
    item_window = Window.partitionBy("sought")
    cumulative_share = F.sum("weight").over(
        item_window.orderBy("weight", F.length("shingle"), "shingle")
    ) / F.sum("weight").over(item_window)
    # The tolerance keeps a shingle that reaches the threshold only after rounding.
    anchors = weighted_df.withColumn("share", cumulative_share).filter(
        col("share") >= settings.min_similarity - 1e-9
    )
    hashed_df = anchors.withColumn("hashes", word_hashes(split("shingle", " ")))
    return hashed_df.select(
        "sought", "passage_words", _shingle_key(lit(0), settings.shingle_words)
    )


def _shingle_key(offset: Column, shingle_words: int) -> Column:
    return xxhash64(
        *(col("hashes")[offset + pos] for pos in range(shingle_words))
    ).alias("shingle_key")


def _find_candidate_spans(
    docs: DataFrame, anchors: DataFrame, shingle_words: int
) -> DataFrame:
    """For each anchor found in a document, return a span that covers every passage containing that anchor."""
    hashed_df = docs.select(
        row_key().alias("row_key"),
        word_hashes(normalized_words("text")).alias("hashes"),
    )
    max_offset = size("hashes") - shingle_words
    offsets_df = hashed_df.withColumn(
        "offset", explode(when(max_offset >= 0, sequence(lit(0), max_offset)))
    )
    offset = col("offset")
    length = col("passage_words")
    doc_shingles = offsets_df.select(
        "row_key", "offset", _shingle_key(offset, shingle_words)
    )
    # Align spans to multiples of the passage length so that nearby hits share a span.
    span_cols = (offset - offset % length - length).alias("start"), (3 * length).alias(
        "n_words"
    )
    return doc_shingles.join(prepare_lookup(anchors), "shingle_key").select(
        "row_key", "sought", *span_cols
    )


def _score_passages(spans: DataFrame, settings: DecontaminationSettings) -> DataFrame:
    """Compute ``similarity`` and ``first_word`` for the passages in spans that meet the similarity threshold."""
    candidates = spans.filter(
        _matched_weight_fraction(_shingle_indices("held")) >= settings.min_similarity
    )
    indexed_df = candidates.withColumn("numbers", _shingle_indices("offered"))
    match_positions = array_compact(
        transform("numbers", lambda index, pos: when(index > 0, pos))
    )
    n_shingles = col("passage_words") - settings.shingle_words + 1
    # Starting before the first matching shingle or sliding past the last one can't improve the score.
    min_shift = array_min("places")
    max_shift = array_max("places") - n_shingles + 1
    shifts = sequence(min_shift, greatest(min_shift, max_shift))
    passages = indexed_df.withColumn("places", match_positions).withColumn(
        "shift", explode(shifts)
    )
    matched_indices = array_remove(
        array_distinct(F.slice("numbers", col("shift") + 1, n_shingles)), 0
    )
    first_word = col("first") + array_min(
        F.filter("places", lambda pos: pos >= col("shift"))
    )
    return passages.withColumns(
        {
            "similarity": _matched_weight_fraction(matched_indices),
            "first_word": first_word,
        }
    )


def _shingle_indices(column: str) -> Column:
    """Map each shingle to its 1-based index in the item's shingles (``wanted``), or 0 if it is absent."""
    return transform(
        column, lambda shingle: array_position("wanted", shingle).cast("int")
    )


def _matched_weight_fraction(indices: Column) -> Column:
    matched_weights = transform(indices, lambda index: element_at("weights", index))
    # Round so that a similarity exactly at the threshold passes regardless of floating-point summation order.
    return F.round(_array_sum(matched_weights) / _array_sum(col("weights")), 12)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
