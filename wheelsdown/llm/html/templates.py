"""Deduce each host's template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count in every page of its host. Tokens generated by the same template fragment
share a vector, while data tokens don't, so large and frequent classes of equal vectors are template fragments. A class
is valid if its tokens always appear in the same order and inside the same gap of another class. The valid classes
therefore form a tree whose gaps are the data slots.

Vectors are never materialized. Each is represented by an order-independent hash, so the aggregation is distributed
across many tasks regardless of host size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    bool_and,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wheelsdown.llm.batches import iter_chunks
from wheelsdown.llm.html.tokens import TEXT, iter_container_scores, tokenize
from wheelsdown.operators.lookups import prepare_lookup, join_skewed
from wheelsdown.sources.workspace import materialize

SKELETON_SCHEMA = (
    "host string, tokens array<bigint>, counts array<struct<token: bigint, n: int>>, "
    "credits array<struct<token: bigint, frame: bigint, credit: bigint>>"
)
PLACEMENT_SCHEMA = "host string, class_id bigint, placement struct<tokens: array<bigint>, parent_id: bigint, gap: int>"
MIN_CLASS_TOKENS = 2
# Templates up to this size are joined to each page in full. Larger ones are split by class, and each page is joined
# only with the classes it contains. This affects performance only, never the result.
MAX_UNSPLIT_TOKENS = 2_000
UNSPLIT_PART = 0

Placement = tuple[tuple[int, ...], int | None, int]


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def deduce_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Deduce each host's template, returning one row per ``host`` and ``part``.

    ``part`` is ``UNSPLIT_PART``, or the class id if the template is large enough to be split. ``classes`` lists the
    valid classes: ``class_id``, ``n_pages``, the ordered ``tokens``, and the ``gap`` of class ``parent_id`` in which
    they are nested. ``slot_weights`` maps each template container to the mean score of its non-link content.

    A class must occur in at least ``min_pages`` distinct pages, regardless of how many its host has. Pages without a
    host have no template.
    """
    html_df = pages.select(extract_host("url").alias("host"), "html").dropna()
    schema = to_arrow_schema(StructType.fromDDL(SKELETON_SCHEMA))
    skeletons = html_df.mapInArrow(
        lambda batches: _extract_skeletons(batches, schema), SKELETON_SCHEMA
    )
    skeletons = skeletons.withColumn("page", xxhash64("tokens")).dropDuplicates(
        ["host", "page"]
    )
    skeletons = materialize(skeletons, "page-skeletons")

    candidates = _assign_class_parts(
        materialize(_find_equivalence_classes(skeletons, min_pages), "token-classes")
    )
    classes = materialize(
        _filter_consistent_classes(skeletons, candidates), "template-classes"
    )
    class_struct = struct("class_id", "n_pages", "tokens", "parent_id", "gap")
    trees = classes.groupBy("host", "part").agg(
        sort_array(collect_list(class_struct)).alias("classes")
    )
    return trees.join(
        _compute_slot_weights(skeletons, classes), ["host", "part"], "left"
    )


def _extract_skeletons(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Reduce each page to its tokens, token counts and container scores, dropping the text."""
    for chunk in iter_chunks(batches, by="html"):
        pages = [tokenize(source) for source in chunk["html"].to_pylist()]
        counts = [list(Counter(page.tokens).items()) for page in pages]
        scores = [
            [
                (block.token, elem.role, n)
                for block, elem, n in iter_container_scores(page)
            ]
            for page in pages
        ]
        yield pa.record_batch(
            [chunk["host"], [page.tokens for page in pages], counts, scores],
            schema=schema,
        )


def _find_equivalence_classes(skeletons: DataFrame, min_pages: int) -> DataFrame:
    """Find the large and frequent equivalence classes. Repeated text without its own markup is treated as data."""
    vectors = (
        skeletons.select("host", "page", inline("counts"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "n")).alias("class_id"),
            count("*").alias("n_pages"),
            F.sum("n").alias("n_occurrences"),
        )
        .where(col("n_pages") >= min_pages)
    )
    classes = vectors.groupBy("host", "class_id", "n_pages", "n_occurrences").agg(
        collect_list("token").alias("members")
    )
    has_markup = exists("members", lambda token: token.bitwiseAND(TEXT) == 0)
    return classes.where((size("members") >= MIN_CLASS_TOKENS) & has_markup)


def _assign_class_parts(classes: DataFrame) -> DataFrame:
    sizes = classes.groupBy("host").agg(F.sum(size("members")).alias("n_tokens"))
    part = when(col("n_tokens") > MAX_UNSPLIT_TOKENS, col("class_id")).otherwise(
        UNSPLIT_PART
    )
    return (
        join_skewed(classes, sizes, "host", spread_by="class_id")
        .withColumn("part", part)
        .drop("n_tokens")
    )


def _join_candidate_classes(skeletons: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each page's ``tokens`` with its host's ``ranked`` classes, limited to those in it if ``page`` is set."""
    sort_key = struct("n_pages", size("members"), "class_id", "members")
    ranked = sort_array(collect_list(sort_key), asc=False).alias("ranked")
    unsplit = candidates.where(col("part") == UNSPLIT_PART)
    split = candidates.where(col("part") != UNSPLIT_PART)
    pages = skeletons.select("host", "page", "tokens")
    by_host = pages.join(prepare_lookup(unsplit.groupBy("host").agg(ranked)), "host")
    by_host = by_host.withColumn("page", lit(None).cast("long"))
    if split.isEmpty():
        return by_host
    # A page contains either all tokens of a class or none, so a single token is enough as the join key.
    lookup = prepare_lookup(split.withColumn("token", array_min("members")))
    matched = skeletons.select("host", "page", inline("counts")).join(
        lookup, ["host", "token"]
    )
    return by_host.unionByName(
        pages.join(matched.groupBy("host", "page").agg(ranked), ["host", "page"])
    )


def _filter_consistent_classes(
    skeletons: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Keep the classes that have the same valid placement in every page that contains them."""
    schema = to_arrow_schema(StructType.fromDDL(PLACEMENT_SCHEMA))
    tokens = _join_candidate_classes(skeletons, candidates)
    placements = tokens.mapInArrow(
        lambda batches: _extract_placements(batches, schema), PLACEMENT_SCHEMA
    )
    is_consistent = bool_and(col("placement").isNotNull()) & (
        F.min("placement") == F.max("placement")
    )
    by_class = placements.groupBy("host", "class_id").agg(
        when(is_consistent, F.min("placement")).alias("placement")
    )
    valid = by_class.dropna(subset="placement").select(
        "host", "class_id", "placement.*"
    )
    return valid.join(candidates.drop("members"), ["host", "class_id"])


def _extract_placements(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the placements of each class, deduplicated within each batch."""
    for batch in batches:
        validators: dict[tuple[str, int | None], NestingValidator] = {}
        distinct_rows = set()
        for i, (host, page) in enumerate(
            zip(batch["host"].to_pylist(), batch["page"].to_pylist(), strict=True)
        ):
            if (host, page) not in validators:
                ranked = batch["ranked"][i].as_py()
                members = {entry["class_id"]: entry["members"] for entry in ranked}
                validators[host, page] = NestingValidator(
                    members, {entry["class_id"]: entry["n_pages"] for entry in ranked}
                )
            placements = validators[host, page].place(
                batch["tokens"][i].values.to_numpy().tolist()
            )
            distinct_rows.update(
                (host, class_id, placement)
                for class_id, placement in placements.items()
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(distinct_rows), pa.struct(schema))
        )


class NestingValidator:
    """Validates the order and nesting of a host's classes in a page. Classes are keyed by id, highest ranked first."""

    def __init__(
        self,
        members: Mapping[int, Sequence[int]],
        n_pages: Mapping[int, int] | None = None,
    ) -> None:
        self.n_pages = {None: math.inf, **(n_pages or dict.fromkeys(members, 1))}
        self.class_of = {
            token: class_id for class_id, tokens in members.items() for token in tokens
        }
        self.rank = {class_id: rank for rank, class_id in enumerate(members)}

    def place(self, tokens: Sequence[int]) -> dict[int, Placement | None]:
        """Map each class in a page to its ordered tokens, its parent class and its 1-based gap in that parent.

        A class maps to ``None`` if its occurrences differ in order or gap, or if it crosses a higher-ranked class.
        """
        tokens = [token for token in tokens if token in self.class_of]
        sequences = defaultdict(list)
        for token in tokens:
            sequences[self.class_of[token]].append(token)
        orders = {}
        for class_id, sequence in sequences.items():
            order = list(dict.fromkeys(sequence))
            if order * sequence.count(sequence[0]) == sequence:
                orders[class_id] = tuple(order)

        gaps, conflicting_id = self._gaps(tokens, orders)
        while conflicting_id is not None:
            del orders[conflicting_id]
            gaps, conflicting_id = self._gaps(tokens, orders)
        return {
            key: (orders[key], *gaps[key].pop()) if len(gaps[key]) == 1 else None
            for key in sequences
        }

    def _gaps(
        self, tokens: Sequence[int], orders: Mapping[int, tuple[int, ...]]
    ) -> tuple[dict[int, set], int | None]:
        """Collect the gaps in which each ordered class starts, stopping at the first pair of classes that cross.

        Returns the gaps and the id of the lower-ranked class in that pair, or ``None`` if no classes cross.
        """
        gaps = defaultdict(set)
        stack: list[tuple[int | None, int]] = [(None, 0)]
        for token in tokens:
            class_id = self.class_of[token]
            if class_id not in orders:
                continue
            if token == orders[class_id][0]:
                # Skip less frequent classes: they can't be the parent in every page, and would make the placement of
                # the enclosed class inconsistent.
                enclosing_gaps = (
                    gap
                    for gap in reversed(stack)
                    if self.n_pages[gap[0]] >= self.n_pages[class_id]
                )
                gaps[class_id].add(next(enclosing_gaps))
                stack.append((class_id, 0))
            innermost, n_seen = stack.pop()
            if innermost != class_id:
                return gaps, max(innermost, class_id, key=self.rank.get)
            if token != orders[class_id][-1]:
                stack.append((class_id, n_seen + 1))
        return gaps, None


def _compute_slot_weights(skeletons: DataFrame, classes: DataFrame) -> DataFrame:
    template = prepare_lookup(
        classes.select(
            "host", "part", explode("tokens").alias("token"), "n_occurrences"
        )
    )
    content_scores = skeletons.select("host", inline("credits")).join(
        template, ["host", "token"], "left_anti"
    )
    totals = content_scores.groupBy("host", col("frame").alias("token")).agg(
        F.sum("credit").alias("credit")
    )
    weight = struct("token", col("credit") / col("n_occurrences"))
    weights = totals.join(template, ["host", "token"]).groupBy("host", "part")
    return weights.agg(map_from_entries(collect_list(weight)).alias("slot_weights"))
