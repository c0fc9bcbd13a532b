"""License detection: retrieve candidate templates with MinHash LSH, then verify them by exact shingle containment.

Notices can be as short as three words, so shingles are word bigrams and each sliding window holds four of them.
Document windows overlap by half; every window of a template is indexed. If a document contains a whole three-word
template, or four consecutive words of any template, one of its windows is similar enough to a template window for a
band to collide with high probability. All steps use built-in Spark functions only.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wheelsdown.llm.corpus import join_findings_to_ids, row_key
from wheelsdown.llm.license_templates import LICENSE_TEMPLATES
from wheelsdown.llm.passages import (
    compare_passages,
    normalized_words,
    shingles,
    word_hashes,
)
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.sources.tables import create_literal_table

SHINGLE_WORDS = 2
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
MIN_TEMPLATE_WORDS = 3
# Worst case for a verbatim copy: both shingles of the shortest template share a window with two unrelated shingles.
MIN_WINDOW_JACCARD = 0.5


@dataclass(frozen=True)
class MinHashBands:
    """MinHash LSH parameters, with enough bands to keep the false negative rate within ``miss_probability``."""

    rows: int = 2
    miss_probability: float = 1e-4

    @property
    def count(self) -> int:
        """The number of bands."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log(1 - MIN_WINDOW_JACCARD**self.rows)
        )

    def collision_probability(self, jaccard: float) -> float:
        """Return the probability that two windows with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.count


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    bands: MinHashBands | None = None,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and ``matches`` for each input row, including duplicate rows.

    Each match has a zero-based ``first_word``, a ``license`` and a ``containment``: the fraction of the template's
    shingles found in the template-length passage at that position. Where passages overlap, the highest-scoring template
    wins, with ties going to the one listed first. Each template is then reported at its best remaining passage, the
    earliest on a tie. Null and blank texts yield empty arrays. Templates under three words raise ``ValueError``.
    """
    template_df = _build_template_table(docs.sparkSession, templates)
    template_shingles = template_df.select(
        "sought",
        "license",
        array_distinct(shingles("words", SHINGLE_WORDS)).alias("wanted"),
    )
    passages = compare_passages(
        docs,
        _find_candidates(docs, template_df, bands or MinHashBands()),
        template_shingles,
        SHINGLE_WORDS,
    )
    return join_findings_to_ids(
        docs, _verify_matches(passages, min_containment)
    ).select(
        "doc_id",
        coalesce(sort_array(array_distinct("matches.license")), array()).alias(
            "licenses"
        ),
        coalesce("matches", array()).alias("matches"),
    )


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    variants = [(name, text) for name, texts in templates.items() for text in texts]
    rows = [(template_id, *variant) for template_id, variant in enumerate(variants)]
    table = create_literal_table(spark, rows, "sought int, license string, text string")
    table = table.withColumn("words", normalized_words("text")).withColumn(
        "n_words", size("words")
    )
    too_short = table.filter(col("n_words") < MIN_TEMPLATE_WORDS).first()
    if too_short:
        raise ValueError(
            f"the template {too_short.text!r} has fewer than {MIN_TEMPLATE_WORDS} words"
        )
    return table


def _explode_band_keys(texts: DataFrame, stride: int, bands: MinHashBands) -> DataFrame:
    """Explode ``hashes`` into one row per window and band, with its ``offset``, ``window`` and ``band_key``."""
    last_shingle = size("hashes") - SHINGLE_WORDS
    last_offset = greatest(last_shingle - WINDOW_SHINGLES + stride, lit(0))
    offsets = when(last_shingle >= 0, sequence(lit(0), last_offset, lit(stride)))

    def shingle_hash(position: int) -> Column:
        # Pad past the end of the text by repeating the last shingle, which leaves the MinHash values unchanged.
        start = least(col("offset") + position, last_shingle)
        return xxhash64(*(col("hashes")[start + i] for i in range(SHINGLE_WORDS)))

    shingle_cols = {
        f"shingle_{position}": shingle_hash(position)
        for position in range(WINDOW_SHINGLES)
    }
    windows = (
        texts.select("*", explode(offsets).alias("offset"))
        .withColumns(shingle_cols)
        .drop("hashes")
    )
    banded = windows.select(
        "*", explode(sequence(lit(0), lit(bands.count - 1))).alias("band")
    )
    minhashes = [
        least(
            *(
                xxhash64(col(name).bitwiseXOR(col("band") * bands.rows + row))
                for name in shingle_cols
            )
        )
        for row in range(bands.rows)
    ]
    return banded.withColumns(
        {"band_key": xxhash64(*minhashes), "window": array(*shingle_cols)}
    ).drop("band", *shingle_cols)


def _find_candidates(
    docs: DataFrame, template_df: DataFrame, bands: MinHashBands
) -> DataFrame:
    template_bands = _explode_band_keys(
        template_df.select("sought", "n_words", word_hashes("words").alias("hashes")),
        1,
        bands,
    )
    index = prepare_lookup(
        template_bands.withColumnsRenamed({"offset": "piece_offset", "window": "piece"})
    )
    hashed = docs.select(
        row_key().alias("row_key"),
        word_hashes(normalized_words("text")).alias("hashes"),
    )
    collisions = _explode_band_keys(hashed, WINDOW_STRIDE, bands).join(
        index, "band_key"
    )
    # A single common bigram such as "of the" often causes a band collision; drop those to avoid re-reading the document.
    n_shared = sum(
        array_contains("piece", col("window")[i]).cast("int")
        for i in range(WINDOW_SHINGLES)
    )
    similar = collisions.filter(n_shared >= MIN_WINDOW_JACCARD * WINDOW_SHINGLES)
    return similar.select(
        "row_key",
        "sought",
        (col("offset") - col("piece_offset")).alias("start"),
        "n_words",
    )


def _verify_matches(passages: DataFrame, min_containment: float) -> DataFrame:
    n_matched = size("held")
    n_expected = size("wanted")
    verified = passages.withColumn("containment", n_matched / n_expected).filter(
        col("containment") >= min_containment
    )
    # A changed word loses two shingles, so its penalty must outweigh the one or two that a longer template adds.
    score = n_matched - 2 * (n_expected - n_matched)
    neg_position = -col("first_word")
    rank = struct(score, -col("sought"), neg_position).alias("rank")
    candidates = _trim_passages(verified).select(
        "row_key", rank, "sought", "first_word", "end", "license", "containment"
    )
    match = max_by(struct("first_word", "license", "containment"), "rank")
    best = (
        _resolve_overlaps(candidates.distinct())
        .groupBy("row_key", "sought")
        .agg(match.alias("match"))
    )
    return best.groupBy("row_key").agg(
        sort_array(collect_list("match")).alias("matches")
    )


def _trim_passages(passages: DataFrame) -> DataFrame:
    """Set ``first_word`` and ``end`` to the shortest span covering all matched shingles.

    Without trimming, the padding could overlap an adjacent passage.
    """

    def covering_prefix_length(shingle_array: Column) -> Column:
        return array_position(
            shingle_array,
            try_element_at(array_intersect(shingle_array, "held"), lit(-1)),
        ).cast("int")

    def span_from(offset: Column) -> Column:
        length = covering_prefix_length(F.slice("offered", offset + 1, size("offered")))
        return struct(length.alias("length"), (col("first") + offset).alias("first"))

    offsets = sequence(
        lit(0), size("offered") - covering_prefix_length(reverse("offered"))
    )
    spans = passages.withColumn("run", array_min(transform(offsets, span_from)))
    return spans.withColumns(
        {"first_word": col("run.first"), "end": col("run.first") + col("run.length")}
    )


def _resolve_overlaps(candidates: DataFrame) -> DataFrame:
    """Greedily select non-overlapping passages by rank, resolving each group of overlapping passages independently."""

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        has_overlap = exists(
            selected,
            lambda other: (other["first_word"] < candidate["end"])
            & (candidate["first_word"] < other["end"]),
        )
        return when(has_overlap, selected).otherwise(array_append(selected, candidate))

    position_window = Window.partitionBy("row_key").orderBy("first_word")
    max_prev_end = coalesce(
        F.max("end").over(position_window.rangeBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    with_group_start = candidates.withColumn(
        "opening", when(col("first_word") >= max_prev_end, col("first_word"))
    )
    overlap_groups = with_group_start.withColumn(
        "chain", F.max("opening").over(position_window)
    ).groupBy("row_key", "chain")
    candidate = struct("rank", *candidates.drop("row_key", "rank").columns)
    ranked = overlap_groups.agg(
        sort_array(collect_list(candidate), asc=False).alias("ranked")
    )
    return ranked.select(
        "row_key",
        inline(aggregate("ranked", F.slice("ranked", 1, 0), append_if_disjoint)),
    )
