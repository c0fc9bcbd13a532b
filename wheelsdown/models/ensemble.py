"""Tree ensembles stored as a node table, with vectorized scoring.

MLlib's ``transform`` deserializes all node objects in every task, which for a deep forest takes longer than the scoring
itself. This module broadcasts the nodes once as flat arrays and traverses each tree with a whole Arrow batch at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, get, least, lit, try_divide

from wheelsdown.functions.ratios import sigmoid
from wheelsdown.models.batches import as_matrix
from wheelsdown.models.blocks import take_flat
from wheelsdown.models.classifier import Classifier
from wheelsdown.runtime import run_parallel
from wheelsdown.schema import DataError
from wheelsdown.sources import files
from wheelsdown.sources.tables import create_literal_table, union_all, write_table
from wheelsdown.sources.workspace import materialize, new_temp_path

MLlibTreeModel = RandomForestRegressionModel | GBTClassificationModel
# Arrays indexed by node, root first: split feature, threshold, left (<=) and right (>) children, and value.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Hyperparameters bound the node count for any data: 200 full trees of depth 15 stay below this. A node takes 26 bytes.
MAX_NODES = 16_000_000
NODE_SCHEMA = """
    tree int, node int, feature smallint, threshold double, at_most int, above int, value double, decrease double
"""


def _export_nodes(
    spark: SparkSession, model: MLlibTreeModel, first_tree: int
) -> DataFrame:
    """Save an MLlib model and read back its nodes. Leaves point to themselves, so a batch can traverse in lockstep."""
    model_dir = new_temp_path(spark, "trees")
    model.save(model_dir)
    return (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            f"treeID + {first_tree} AS tree",
            "id AS node",
            "SMALLINT(GREATEST(split.featureIndex, 0)) AS feature",
            "COALESCE(GET(split.leftCategoriesOrThreshold, 0), DOUBLE('inf')) AS threshold",
            "GREATEST(leftChild, id) AS at_most",
            "GREATEST(rightChild, id) AS above",
            "prediction AS value",
            "IF(leftChild < 0, 0D, gain * impurityStats[0]) AS decrease",
        )
    )


def sum_leaf_values(trees: Sequence[Tree], flights: np.ndarray) -> np.ndarray:
    """Sum the leaf values across all trees for each row of ``flights``."""
    n_flights = len(flights)
    column_major = flights.T.ravel()
    row_idx = np.arange(n_flights)
    total = np.zeros(n_flights)
    for feature, threshold, children, value in trees:
        offset = feature.astype(np.intp) * n_flights
        children = children.astype(np.intp)
        node, previous = np.zeros_like(row_idx), None
        while not np.array_equal(node, previous):
            is_above = take_flat(
                column_major, take_flat(offset, node) + row_idx
            ) > take_flat(threshold, node)
            node, previous = take_flat(children, 2 * node + is_above), node
        total += take_flat(value, node)
    return total


@dataclass(frozen=True)
class RankedTrees:
    """Trees that split on a value's rank among its feature's ``thresholds`` instead of the raw value.

    Ranks give identical split decisions but usually take a single byte, so a batch fits in the CPU cache.
    """

    thresholds: list[np.ndarray]
    trees: list[Tree]

    @classmethod
    def of(cls, trees: Sequence[Tree], n_features: int) -> Self:
        """Convert the trees' thresholds to ranks."""
        feature, threshold = (
            np.concatenate([tree[column] for tree in trees]) for column in (0, 1)
        )
        end_offsets = np.bincount(feature, minlength=n_features).cumsum()
        nodes_by_feature = np.split(feature.argsort(kind="stable"), end_offsets[:-1])
        thresholds = [np.unique(threshold[nodes]) for nodes in nodes_by_feature]
        node_ranks = np.empty(
            len(feature), np.min_scalar_type(max(map(len, thresholds)))
        )
        for nodes, feature_thresholds in zip(nodes_by_feature, thresholds, strict=True):
            node_ranks[nodes] = np.searchsorted(feature_thresholds, threshold[nodes])
        ranks_by_tree = np.split(
            node_ranks, np.cumsum([len(tree[0]) for tree in trees])[:-1]
        )
        return cls(
            thresholds,
            [
                (tree[0], tree_ranks, *tree[2:])
                for tree, tree_ranks in zip(trees, ranks_by_tree, strict=True)
            ],
        )

    @property
    def rank_type(self) -> np.dtype:
        """The smallest dtype that can hold every rank."""
        return self.trees[0][1].dtype

    def ranks(self, features: pa.Array) -> np.ndarray:
        """Encode feature arrays as a matrix of ranks, the number of thresholds each value exceeds. NaN gets rank 0."""
        flights = as_matrix(features, len(self.thresholds))
        ranks = np.empty(flights.shape, self.rank_type)
        for position, feature_thresholds in enumerate(self.thresholds):
            ranks[:, position] = np.searchsorted(
                feature_thresholds, flights[:, position]
            )
        ranks[np.isnan(flights)] = 0
        return ranks


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """Trees whose leaf values sum to the delay probability, or to its log odds if ``sums_log_odds`` is set."""

    n_nodes: int
    sums_log_odds: bool
    nodes: DataFrame

    @classmethod
    def undecided(cls, spark: SparkSession, n_features: int) -> Self:
        """Create the initial model for boosting: a single leaf with zero log odds."""
        leaf = create_literal_table(
            spark, [(0, 0, 0, np.inf, 0, 0, 0.0, 0.0)], NODE_SCHEMA
        )
        return cls(
            n_features, n_iterations=1, n_nodes=1, sums_log_odds=True, nodes=leaf
        )

    @classmethod
    def from_nodes(
        cls,
        spark: SparkSession,
        trees: list[dict[str, np.ndarray]],
        n_features: int,
        sums_log_odds: bool,
    ) -> Self:
        """Materialize an ensemble from per-tree arrays of the ``NODE_SCHEMA`` columns, excluding ``tree`` and ``node``."""
        broadcast_trees = spark.sparkContext.broadcast(trees)

        def build_node_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_idx in batch["id"].to_pylist():
                    node_ids = np.arange(
                        len(broadcast_trees.value[tree_idx]["value"]), dtype=np.int32
                    )
                    yield pa.record_batch(
                        {
                            "tree": np.full_like(node_ids, tree_idx),
                            "node": node_ids,
                            **broadcast_trees.value[tree_idx],
                        }
                    )

        nodes = materialize(
            spark.range(len(trees)).mapInArrow(build_node_batches, NODE_SCHEMA), "trees"
        )
        broadcast_trees.destroy()
        n_nodes = sum(len(tree["value"]) for tree in trees)
        return cls(
            n_features,
            n_iterations=len(trees),
            n_nodes=n_nodes,
            sums_log_odds=sums_log_odds,
            nodes=nodes,
        )

    @classmethod
    def from_forests(
        cls, spark: SparkSession, forests: Sequence[RandomForestRegressionModel]
    ) -> Self:
        """Merge MLlib forests with equal tree counts into one ensemble that averages all their trees."""
        n_trees = sum(forest.getNumTrees for forest in forests)
        return cls._from_groups(
            spark, forests, [1 / n_trees] * n_trees, sums_log_odds=False
        )

    @classmethod
    def from_boosting(cls, spark: SparkSession, model: GBTClassificationModel) -> Self:
        """Convert an MLlib GBT model. Tree weights are doubled because MLlib's weighted sum is half the log odds."""
        return cls._from_groups(
            spark,
            [model],
            [2 * weight for weight in model.treeWeights],
            sums_log_odds=True,
        )

    @classmethod
    def _from_groups(
        cls,
        spark: SparkSession,
        models: Sequence[MLlibTreeModel],
        tree_weights: list[float],
        sums_log_odds: bool,
    ) -> Self:
        export_tasks = (
            partial(_export_nodes, spark, model, i * model.getNumTrees)
            for i, model in enumerate(models)
        )
        weighted_value = col("value") * get(lit(tree_weights), "tree")
        return cls(
            n_features=models[0].numFeatures,
            n_iterations=len(tree_weights),
            n_nodes=sum(model.totalNumNodes for model in models),
            sums_log_odds=sums_log_odds,
            nodes=union_all(run_parallel(spark, *export_tasks)).withColumn(
                "value", weighted_value
            ),
        )

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return self.n_iterations

    def first_trees(self, n_trees: int) -> Self:
        """Return the boosted model truncated to its first ``n_trees`` trees."""
        nodes = self.nodes.filter(col("tree") < n_trees)
        return replace(self, n_iterations=n_trees, n_nodes=nodes.count(), nodes=nodes)

    @cached_property
    def importances(self) -> list[float]:
        """Normalized impurity decrease per feature, all 0 if there are no splits. A forest's trees have equal weight."""
        normalized_decrease = try_divide(
            "decrease", F.sum("decrease").over(Window.partitionBy("tree"))
        )
        decreases = (
            self.nodes
            if self.sums_log_odds
            else self.nodes.withColumn("decrease", normalized_decrease)
        )
        totals = np.zeros(self.n_features)
        for feature, decrease in (
            decreases.groupBy("feature").sum("decrease").dropna().collect()
        ):
            totals[feature] = decrease
        return (totals / (totals.sum() or 1.0)).tolist()

    @cached_property
    def trees(self) -> Broadcast[list[Tree]]:
        """The trees as arrays, broadcast once to each executor."""
        return self.nodes.sparkSession.sparkContext.broadcast(self._as_arrays())

    @cached_property
    def ranked(self) -> Broadcast[RankedTrees]:
        """The rank-encoded trees for fast scoring, broadcast once to each executor."""
        return self.nodes.sparkSession.sparkContext.broadcast(
            RankedTrees.of(self._as_arrays(), self.n_features)
        )

    def _as_arrays(self) -> list[Tree]:
        if self.n_nodes > MAX_NODES:
            raise DataError(
                f"{self.n_nodes} tree nodes are too many to broadcast; grow fewer or shallower trees"
            )
        table = (
            self.nodes.drop("decrease")
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        children = np.column_stack([columns["at_most"], columns["above"]])
        tree_boundaries = np.flatnonzero(columns["node"] == 0)[1:]
        arrays = columns["feature"], columns["threshold"], children, columns["value"]
        return list(
            zip(*(np.split(array, tree_boundaries) for array in arrays), strict=True)
        )

    def probability(self, features: Column) -> Column:
        ranked_trees = self.ranked

        @arrow_udf("double")
        def predict_raw(batch: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(
                    ranked_trees.value.trees, ranked_trees.value.ranks(batch)
                )
            )

        return (
            sigmoid(predict_raw(features))
            if self.sums_log_odds
            else least(predict_raw(features), lit(1.0))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_table(self.nodes, f"{model_dir}/nodes")
        metadata = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "nodes"
        }
        files.write_json(spark, f"{model_dir}/fitted.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        metadata = files.read_json(spark, f"{model_dir}/fitted.json")
        return cls(**metadata, nodes=spark.read.parquet(f"{model_dir}/nodes"))
