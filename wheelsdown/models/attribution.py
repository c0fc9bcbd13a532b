"""Per-flight SHAP values for random forest predictions.

Features absent from a coalition take their values from a background flight, and the background dataset is the full
training set. For a given tree, flight and background flight the values are exact (interventional Tree SHAP, Lundberg et
al. 2020); the traversal only forks where the two flights diverge. Pairing every flight with every training flight would
require a cross join, so the training set is hash-partitioned instead and each (flight, tree) pair gets its own
background sample. This gives an unbiased estimate of the mean over the full training set. Sampling errors average out
across flights, and standard errors are reported per flight.
"""

import math
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wheelsdown.features.preprocessor import Preprocessor
from wheelsdown.features.sets import FeatureSets
from wheelsdown.functions.draws import SEED, hash_flight_id
from wheelsdown.models.blocks import take_flat
from wheelsdown.models.ensemble import RankedTrees, Tree, TreeEnsemble
from wheelsdown.runtime import get_shuffle_partitions

SHAP_VALUES_SCHEMA = """
    flight_id bigint, y_prob double, base_value double, contributions array<double>, standard_errors array<double>
"""
ATTRIBUTION_SCHEMA = (
    f"{SHAP_VALUES_SCHEMA}, top_feature string, top_contribution double"
)
ATTRIBUTION_SUMMARY_SCHEMA = """
    importance_rank int, position int, feature_name string, n_flights bigint,
    mean_abs_contribution double, mean_contribution double, min_contribution double, max_contribution double
"""

BACKGROUNDS_PER_TREE_CONF = "spark.wheelsdown.backgroundsPerTree"
FLIGHTS_PER_GROUP = 500
TRAIN_FLIGHTS_PER_POOL = 2_000
# Groups that share a background pool are traversed together to amortize the fixed cost of each tree level.
GROUPS_PER_BATCH = 4
# Hash partitioning is uneven, so use more, smaller partitions to limit the impact of straggler tasks.
PARTITION_MULTIPLIER = 4


class _PathSplit(NamedTuple):
    """The paths that fork at one tree level, their copies, and the flat (flight, feature) index of each fork."""

    originals: np.ndarray
    copies: slice
    cells: np.ndarray


def _compute_feature_masks(tree: Tree) -> np.ndarray:
    """Return a single-bit mask per node that identifies its feature on all paths through it, or 0 for a leaf.

    Features are numbered in order of first appearance on each path, so the masks need at most one bit per tree level.
    """
    feature, _, children, _ = tree
    is_split = children[:, 0] != np.arange(len(feature))
    bit_numbers = np.zeros(len(feature), np.intp)
    nodes = np.zeros(1, np.intp)
    n_seen = np.zeros(1, np.int16)
    seen = np.zeros((1, feature.max() + 1), np.int16)
    while len(active := np.flatnonzero(is_split[nodes])):
        nodes = nodes[active]
        n_seen = n_seen[active // 2]
        seen = seen[active // 2]
        split_idx = np.arange(len(nodes)), feature[nodes]
        n_seen += seen[split_idx] == 0
        bit_numbers[nodes] = seen[split_idx] = np.where(
            seen[split_idx], seen[split_idx], n_seen
        )
        nodes = children[nodes].ravel()
    masks = [2**bit_number // 2 for bit_number in range(bit_numbers.max() + 1)]
    return np.array(masks, np.min_scalar_type(masks[-1]))[bit_numbers]


def _traverse_paths(
    tree: Tree, feature_masks: np.ndarray, flights: np.ndarray, background: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[_PathSplit]]:
    """Find every leaf reachable by mixing a flight's (foreground) feature values with those of its background.

    Where the two diverge on an unassigned feature, the path forks: the original follows the foreground value and a
    copy follows the background value. Returns the leaves, their foreground and background masks, and the forks.
    """
    feature = tree[0].astype(np.intp)
    threshold = tree[1]
    children = tree[2].astype(np.intp)
    row_offset = np.arange(len(flights)) * flights.shape[1]
    node = np.zeros(len(flights), np.intp)
    (assigned_mask, bg_mask), forks = (
        np.zeros((2, len(flights)), feature_masks.dtype),
        [],
    )
    while np.count_nonzero(bit := take_flat(feature_masks, node)):
        flat_idx = take_flat(feature, node)
        node_threshold = take_flat(threshold, node)
        flat_idx += row_offset
        is_above = take_flat(flights, flat_idx) > node_threshold
        # The feature only matters where the foreground and background take different branches.
        bit *= is_above ^ (take_flat(background, flat_idx) > node_threshold)
        (originals,) = (bit & ~assigned_mask != 0).nonzero()
        assigned_mask |= bit
        branch = np.add(node, node, out=node)
        branch += is_above ^ (bit & bg_mask != 0)

        forks.append(
            _PathSplit(
                originals,
                slice(len(branch), len(branch) + len(originals)),
                take_flat(flat_idx, originals),
            )
        )
        node = take_flat(
            children, np.concatenate([branch, take_flat(branch, originals) ^ 1])
        )
        row_offset = np.concatenate([row_offset, take_flat(row_offset, originals)])
        assigned_mask = np.concatenate(
            [assigned_mask, take_flat(assigned_mask, originals)]
        )
        bg_mask = np.concatenate([bg_mask, take_flat(bg_mask | bit, originals)])
    return node, assigned_mask ^ bg_mask, bg_mask, forks


@cache
def _shapley_weights(size: int) -> np.ndarray:
    """Return the Shapley weight table.

    Entry [a, b] is the fraction of permutations in which a given feature is the last of a features and precedes b others.
    """
    return np.array(
        [
            [1 / (a * math.comb(a + b, a)) if a else 0.0 for b in range(size)]
            for a in range(size)
        ]
    )


def _explain_tree(
    tree: Tree,
    flights: np.ndarray,
    background: np.ndarray,
    feature_masks: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the SHAP values and the tree's predictions for the flights and their backgrounds, in one traversal."""
    leaves, fg_mask, bg_mask, forks = _traverse_paths(
        tree,
        _compute_feature_masks(tree) if feature_masks is None else feature_masks,
        flights,
        background,
    )
    # A path's flat index into the weight table is its foreground feature count * ``size`` + its background count.
    size = len(forks) + 1
    weight_idx = (
        np.bitwise_count(fg_mask).astype(np.int32) * size + np.bitwise_count(bg_mask)
    ).astype(np.intp)

    # Leaves on the foreground side of a fork add to the feature's contribution; those on the background side subtract.
    leaf_values = take_flat(tree[-1], leaves)
    weights = _shapley_weights(size)
    positive = leaf_values * take_flat(weights, weight_idx)
    negative = leaf_values * take_flat(weights.T, weight_idx)
    contributions = np.zeros(len(leaves))
    for originals, copies, _ in reversed(forks):
        fg_positive = take_flat(positive, originals)
        bg_negative = negative[copies]
        contributions[copies] = fg_positive - bg_negative
        positive[originals] = fg_positive + positive[copies]
        negative[originals] = take_flat(negative, originals) + bg_negative
    n_flights, n_features = flights.shape
    flat_idx = np.concatenate(
        [np.arange(n_flights) * n_features, *(fork.cells for fork in forks)]
    )

    # A flight's first path uses only foreground values. The path that uses none of them ends at the background's leaf.
    bg_paths = np.flatnonzero(fg_mask == 0)
    base_values = np.empty(n_flights)
    base_values[flat_idx[bg_paths] // n_features] = leaf_values[bg_paths]
    return (
        np.bincount(flat_idx, contributions, flights.size).reshape(flights.shape),
        leaf_values[:n_flights],
        base_values,
    )


def compute_tree_contributions(
    tree: Tree, flights: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute one tree's SHAP values for each row of ``flights`` against the corresponding row of ``background``."""
    return _explain_tree(tree, flights, background)[0]


def _explain_batch(
    ranked_trees: RankedTrees,
    feature_masks: list[np.ndarray],
    per_tree: int,
    batch: pa.Table,
    pool: pa.Table,
) -> list:
    """Compute the ``SHAP_VALUES_SCHEMA`` columns. Each flight cycles through the pool from a random offset."""
    batch = batch.sort_by([("group", "ascending"), ("draw", "ascending")])
    pool, trees = pool.sort_by("draw"), ranked_trees.trees
    flights, backgrounds = (
        np.frombuffer(
            b"".join(table["ranks"].to_pylist()), ranked_trees.rank_type
        ).reshape(-1, len(ranked_trees.thresholds))
        for table in (batch, pool)
    )
    per_tree = min(per_tree, len(pool))
    group_sizes = np.unique(batch["group"].to_numpy(), return_counts=True)[1]
    offsets = np.concatenate(
        [
            np.random.default_rng(SEED).integers(len(pool), size=size)
            for size in group_sizes
        ]
    )

    (scores, base_values), (totals, sum_squares) = np.zeros(
        (2, len(flights))
    ), np.zeros((2, *flights.shape))
    for step, (tree_idx, sample_idx) in enumerate(
        product(range(len(trees)), range(per_tree))
    ):
        background = backgrounds.take(offsets + step, axis=0, mode="wrap")
        shap_values, fg_scores, bg_scores = _explain_tree(
            trees[tree_idx], flights, background, feature_masks[tree_idx]
        )
        if not sample_idx:
            scores += fg_scores
        base_values += bg_scores / per_tree
        shap_values /= per_tree
        totals += shap_values
        sum_squares += np.square(shap_values, out=shap_values)
    standard_errors = np.sqrt(
        np.maximum(sum_squares - totals**2 / (len(trees) * per_tree), 0)
    )
    return [
        batch["flight_id"],
        scores,
        base_values,
        list(totals),
        list(standard_errors),
    ]


def compute_flight_attributions(
    forest: TreeEnsemble, feature_sets: FeatureSets, per_tree: int | None = None
) -> DataFrame:
    """Return one row per test flight with its score, per-feature contributions and top feature by absolute value.

    The contributions sum exactly to the score minus ``base_value``, the trees' mean score for the flight's background
    samples. ``standard_errors`` are conservative because they include the variance between trees. They shrink with the
    square root of ``per_tree``, the number of background samples per tree, which defaults to
    ``spark.wheelsdown.backgroundsPerTree`` or 1.
    """
    if forest.sums_log_odds:
        raise ValueError("only a forest's contributions add up to a probability")
    per_tree = per_tree or int(
        feature_sets.rows.sparkSession.conf.get(BACKGROUNDS_PER_TREE_CONF, "1")
    )
    ranked_trees = forest.ranked
    schema = to_arrow_schema(StructType.fromDDL(SHAP_VALUES_SCHEMA))
    feature_masks = feature_sets.rows.sparkSession.sparkContext.broadcast(
        [_compute_feature_masks(tree) for tree in ranked_trees.value.trees]
    )

    def explain(batch: pa.Table, pool: pa.Table) -> pa.Table:
        if not len(batch):
            return schema.empty_table()
        return pa.table(
            _explain_batch(
                ranked_trees.value, feature_masks.value, per_tree, batch, pool
            ),
            schema,
        )

    test_batches, background_pools = _assign_batches_and_pools(
        feature_sets, ranked_trees
    )
    abs_contributions = transform("contributions", lambda value: F.abs(value))
    top_position = array_position(abs_contributions, array_max(abs_contributions)).cast(
        "int"
    )
    shap_df = (
        test_batches.groupBy("batch")
        .cogroup(background_pools.groupBy("batch"))
        .applyInArrow(explain, SHAP_VALUES_SCHEMA)
    )
    return shap_df.select(
        "*",
        element_at(lit(feature_sets.preprocessor.feature_names), top_position).alias(
            "top_feature"
        ),
        element_at("contributions", top_position).alias("top_contribution"),
    )


def _assign_batches_and_pools(
    feature_sets: FeatureSets, ranked_trees: Broadcast[RankedTrees]
) -> tuple[DataFrame, DataFrame]:
    """Hash test flights into batches of small groups, and training flights into pools replicated to their batches."""
    n_pools = math.ceil(feature_sets.size("train") / TRAIN_FLIGHTS_PER_POOL)
    groups_per_pool = max(
        1, math.ceil(feature_sets.size("test") / (n_pools * FLIGHTS_PER_GROUP))
    )
    n_batches = n_pools * math.ceil(groups_per_pool / GROUPS_PER_BATCH)
    group_id = pmod("draw", lit(n_pools * groups_per_pool))
    pool_batch_ids = explode(
        sequence(pmod("draw", lit(n_pools)), lit(n_batches - 1), lit(n_pools))
    )

    @arrow_udf("binary")
    def encode_ranks(batch: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in ranked_trees.value.ranks(batch)], pa.binary()
        )

    def partition_by_batch(split_name: str, batch_id: Column) -> DataFrame:
        ranks_df = feature_sets.vectors(split_name).select(
            col("flight_id").cast("bigint"), encode_ranks("features").alias("ranks")
        )
        batched_df = ranks_df.withColumn("draw", hash_flight_id()).withColumn(
            "batch", batch_id
        )
        # Cost depends on the trees rather than the data size, so fix the partition count to prevent AQE coalescing.
        return batched_df.repartition(
            PARTITION_MULTIPLIER * get_shuffle_partitions(ranks_df.sparkSession),
            "batch",
        )

    return partition_by_batch("test", group_id % n_batches).withColumn(
        "group", group_id
    ), partition_by_batch("train", pool_batch_ids)


def attribution_summary(
    attributions: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Rank features by mean absolute contribution, given the output of ``compute_flight_attributions``."""
    contribution = col("contribution")
    feature_stats = (
        attributions.select(
            posexplode("contributions").alias("position", "contribution")
        )
        .groupBy("position")
        .agg(
            count("*").alias("n_flights"),
            avg(F.abs(contribution)).alias("mean_abs_contribution"),
            avg(contribution).alias("mean_contribution"),
            F.min(contribution).alias("min_contribution"),
            F.max(contribution).alias("max_contribution"),
        )
    )
    rank = row_number().over(Window.orderBy(desc("mean_abs_contribution"), "position"))
    named_stats = (
        preprocessor.catalog()
        .select("position", "feature_name")
        .join(feature_stats, "position")
    )
    return named_stats.select(rank.alias("importance_rank"), "*")
