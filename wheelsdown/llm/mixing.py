"""Mixing sources to target weights: hierarchical token budgets, filled from seeded epochs.

Documents are the leaves' contents in a tree such as domain, language, source. Each node shares its budget among its
children by weight, and no child gets more than it can supply. What one lacks goes to its siblings; only what the whole
family lacks goes to the siblings of an ancestor. A leaf then reads its documents epoch after epoch, each in a seeded
order, and stops at the very token that fills its budget. All steps use built-in functions only.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from wheelsdown.llm.corpus import ID_COLUMNS, get_passthrough_columns
from wheelsdown.operators.lookups import join_skewed
from wheelsdown.runtime import get_shuffle_partitions
from wheelsdown.sources.workspace import materialize

WILDCARD = "*"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RESULT_COLUMNS = ("epoch", "draw", "n_tokens", "tokens_taken")


@dataclass(frozen=True)
class MixtureConfig:
    """The wanted mixture."""

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    """A node's weight among its siblings, by its path from the root, such as ``("web",)`` or ``("*", "en")``. The path
    with the fewest wildcards counts. Nodes that no path names weigh 1, and a weight of 0 leaves a node out."""
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    corpus_share: float = 1.0
    """Without ``total_tokens``, the budget as a multiple of the tokens in the input."""
    max_epochs: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        amounts = [
            *self.weights.values(),
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if (
            min(amounts) < 0
            or not self.levels
            or any(not 0 < len(path) <= len(self.levels) for path in self.weights)
        ):
            raise ValueError(f"invalid recipe: {self}")

    def weight(self, depth: int) -> Column:
        """The weight of the node at this depth of the column ``path``."""
        weight = lit(1.0)
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: -path.count(WILDCARD),
        ):
            applies = lit(True)
            for level, label in enumerate(path):
                applies &= (
                    lit(True)
                    if label == WILDCARD
                    else col("path")[level].eqNullSafe(label)
                )
            weight = when(applies, float(self.weights[path])).otherwise(weight)
        return weight


def mix_sources(
    docs: DataFrame,
    recipe: MixtureConfig,
    n_tokens: Column | None = None,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """The mixture: a row for each document and ``epoch`` (from 0) that uses it, with ``keep`` and the levels.

    ``draw`` orders the documents of an epoch. ``tokens_taken`` is ``n_tokens``, except in the one document at which a
    leaf's budget ends; its text stays whole. Tokens are words between white space unless ``n_tokens`` counts others.
    The result depends on the data and the seed alone, and holds fewer tokens than wanted only if the tree runs dry.

    A null label is a node of its own. Documents without tokens, such as null or blank ones, are never drawn. Repeated
    rows are documents of their own; they tie in every draw and follow each other.
    """
    carried = get_passthrough_columns([*keep, *recipe.levels], RESULT_COLUMNS)
    n_tokens = regexp_count("text", lit(WORD_PATTERN)) if n_tokens is None else n_tokens
    sized = docs.select(
        struct(*carried).alias("carried"),
        array(*(col(level).cast("string") for level in recipe.levels)).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    sized = materialize(sized, "sized-documents").filter(col("n_tokens") > 0)
    leaves = materialize(
        sized.groupBy("path").agg(F.sum("n_tokens").alias("leaf_tokens")), "leaves"
    )
    plan = allocate_leaf_budgets(leaves, recipe).selectExpr(
        "path",
        "int(budget div leaf_tokens) AS last_epoch",
        "budget % leaf_tokens AS remainder",
    )
    planned = join_skewed(sized, plan, "path", spread_by="identity")
    return _sample_to_token_budget(planned, recipe.seed).select(
        "carried.*", *RESULT_COLUMNS
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add the ``budget`` to the rows of ``path`` and ``leaf_tokens`` that can supply any tokens.

    Filling from the root down, with each node limited to what its whole subtree can supply, settles every shortage at
    the lowest level that has tokens to spare.
    """
    depths = range(1, len(recipe.levels) + 1)
    is_wanted = array_min(array(*map(recipe.weight, depths))) > 0
    capacity = floor(col("leaf_tokens") * recipe.max_epochs)
    supply = leaves.withColumn("capacity", capacity).filter(is_wanted & (capacity > 0))

    total = coalesce(
        lit(recipe.total_tokens), floor(F.sum("leaf_tokens") * recipe.corpus_share)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total.alias("budget")
    )
    for depth in depths:
        nodes = supply.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": recipe.weight(depth)}
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        )
    return leaves.join(budgets, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Water-filling: siblings run dry in the order of capacity per weight, and the others share what is left."""
    siblings = Window.partitionBy("parent")
    in_order = siblings.orderBy(col("capacity") / col("weight"), "path")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")

    budget_left = col("parent_budget") - F.sum(capacity).over(so_far) + capacity
    weight_left = F.sum(weight).over(siblings) - F.sum(weight).over(so_far) + weight
    marked = nodes.withColumn(
        "runs_dry", capacity * weight_left <= budget_left * weight
    )

    runs_dry = col("runs_dry")
    shared = marked.withColumns(
        {
            "rest": col("parent_budget")
            - F.sum(when(runs_dry, capacity).otherwise(0)).over(siblings),
            "weight_so_far": F.sum(when(~runs_dry, weight)).over(so_far),
        }
    )
    # Rounding the running total instead of each share makes the shares add up exactly.
    rest_so_far = F.round(
        col("rest") * (col("weight_so_far") / F.max("weight_so_far").over(siblings))
    )
    rounded = shared.withColumn("rest_so_far", rest_so_far.cast("long"))
    share = col("rest_so_far") - coalesce(lag("rest_so_far").over(in_order), lit(0))
    return rounded.select(
        "path",
        when(runs_dry, capacity).otherwise(least(share, capacity)).alias("budget"),
    )


def _sample_to_token_budget(planned: DataFrame, seed: int) -> DataFrame:
    """All of each leaf's epochs before ``last_epoch``, and the first ``remainder`` tokens of that one.

    No leaf is sorted. The leading bits of the draw cut the last epoch into as many ranges as there are tasks; their
    totals tell which are taken whole, and only the one range in which the budget ends is put in order.
    """

    def draw(epoch: str) -> Column:
        return xxhash64(lit(seed), epoch, "identity")

    range_bits = max(
        1, math.ceil(math.log2(get_shuffle_partitions(planned.sparkSession)))
    )
    ranged = planned.withColumn(
        "range_no", shiftright(draw("last_epoch"), 64 - range_bits)
    )
    ranges = ranged.groupBy("path", "remainder", "range_no").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cuts = (
        ranges.withColumn(
            "needed", col("remainder") - _preceding_token_count("range_no")
        )
        .filter(col("needed").between(0, col("n_tokens") - 1))
        .select("path", col("range_no").alias("cut_range"), "needed")
    )
    ranged = join_skewed(ranged, cuts, "path", spread_by="identity")

    n_epochs = col("last_epoch") + (col("range_no") < col("cut_range")).cast("int")
    epochs = explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    whole = ranged.withColumn("epoch", epochs).withColumn(
        "tokens_taken", col("n_tokens")
    )

    still_needed = col("needed") - _preceding_token_count(
        draw("epoch"), xxhash64(to_json("carried"))
    )
    at_cut = (
        ranged.filter(col("range_no") == col("cut_range"))
        .withColumn("epoch", col("last_epoch"))
        .withColumn("tokens_taken", least("n_tokens", still_needed))
        .filter(col("tokens_taken") > 0)
    )
    return whole.unionByName(at_cut).withColumn("draw", draw("epoch"))


def _preceding_token_count(*order: Column | str) -> Column:
    so_far = (
        Window.partitionBy("path")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(so_far) - col("n_tokens")
