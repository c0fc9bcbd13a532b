"""Random forest and gradient-boosted trees, both grown level-wise from histograms over the full training set."""

import logging
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark import RDD

from wheelsdown.functions.draws import SEED
from wheelsdown.models.bagging import deepen, plant
from wheelsdown.models.batches import persisted
from wheelsdown.models.blocks import Binning
from wheelsdown.models.boosting import Booster, Rounds
from wheelsdown.models.ensemble import TreeEnsemble
from wheelsdown.models.stopping import HoldoutWatch, StoppingCurve, unscored
from wheelsdown.models.training import TrainingSet
from wheelsdown.runtime import run_parallel

log = logging.getLogger(__name__)

# Every task sends one histogram per tree node, and that overhead would dominate with smaller shards.
FLIGHTS_PER_SHARD = 30_000
NODES_PER_PASS = 2_000_000
# A boosting pass handles only one tree per fit, so tasks need more flights to amortize their startup cost.
FLIGHTS_PER_BOOSTING_SHARD = 200_000
# Number of fits that share passes. While one group waits for its splits, the cores build histograms for another.
FITS_PER_TEAM = 3


@dataclass(frozen=True)
class RandomForestLearner:
    """Class-balanced random forest that considers sqrt(n_features) candidate features at each split.

    The trees regress on the 0/1 label, whose variance is half its Gini impurity, so they choose the same splits as
    classification trees. Each tree uses its own bootstrap sample of the full training set.
    """

    n_trees: int = 200
    max_depth: int = 15
    min_leaf: int = 20
    seed: int = SEED
    max_groups: int = 8
    """Maximum number of tree groups to grow sequentially when a level has too many nodes for one pass."""
    flights_per_shard: int = FLIGHTS_PER_SHARD

    @property
    def max_iterations(self) -> int:
        return self.n_trees

    def fit(self, train: TrainingSet) -> TreeEnsemble:
        df = train.stored().rows
        weights = train.class_weights(train.n_flights / 2)
        binning = Binning.fit(df, train.n_flights, self.seed)
        trees = {
            tree_id: plant(tree_id, len(binning.n_bins), self.seed)
            for tree_id in range(self.n_trees)
        }
        with binning.blocks(
            df, train.n_flights, self.flights_per_shard, self.seed
        ) as blocks:
            for _ in range(self.max_depth):
                active_ids = [
                    tree_id
                    for tree_id, (tree, _) in trees.items()
                    if len(tree.open_nodes)
                ]
                n_open_nodes = sum(len(tree.open_nodes) for tree, _ in trees.values())
                n_groups = min(
                    self.max_groups,
                    len(active_ids),
                    math.ceil(n_open_nodes / NODES_PER_PASS),
                )
                for group_index in range(n_groups):
                    group = {
                        tree_id: trees[tree_id]
                        for tree_id in active_ids[group_index::n_groups]
                    }
                    trees |= deepen(
                        group, blocks, binning, weights, self.min_leaf, self.seed
                    )
        nodes = [
            replace(tree, value=tree.value / self.n_trees).nodes(binning)
            for tree, _ in trees.values()
        ]
        return TreeEnsemble.from_nodes(
            df.sparkSession, nodes, train.n_features, sums_log_odds=False
        )


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with delayed flights upweighted and early stopping on a holdout of the training set.

    Training stops ``patience`` rounds after the best holdout AUC, without growing any further trees, and the model is
    truncated to the best round. Shrinkage is not applied to the first tree.
    """

    max_rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 8
    min_leaf: int = 50
    row_share: float = 0.8
    feature_share: float = 0.8
    patience: int = 50
    seed: int = SEED
    flights_per_shard: int = FLIGHTS_PER_BOOSTING_SHARD

    @property
    def max_iterations(self) -> int:
        return self.max_rounds

    @property
    def layout(self) -> tuple[int, int]:
        """The settings that determine the holdout, bins and blocks. Fits with the same layout can share passes."""
        return self.seed, self.flights_per_shard

    def fit(self, train: TrainingSet) -> TreeEnsemble:
        return self.fit_with_curve(train)[0]

    def fit_with_curve(self, train: TrainingSet) -> tuple[TreeEnsemble, StoppingCurve]:
        """Return the best model and its early-stopping curve. Training is skipped if all flights are in the holdout."""
        model, curve, _ = fit_boosting_group([self], train)[self]
        return model, curve


class BoostingResult(NamedTuple):
    """The best model, its early-stopping curve and the wall-clock seconds until it was ready."""

    model: TreeEnsemble
    curve: StoppingCurve
    seconds: float


def fit_boosting_group(
    learners: Sequence[GradientBoostingLearner], train: TrainingSet
) -> dict[GradientBoostingLearner, BoostingResult]:
    """Fit learners with the same ``layout`` on shared blocks. Each model and curve matches that of a standalone fit."""
    spark, ((seed, flights_per_shard),) = train.rows.sparkSession, {
        learner.layout for learner in learners
    }
    start_time = time.perf_counter()
    if train.n_holdout == train.n_flights:
        model = TreeEnsemble.undecided(spark, train.n_features)
        return {
            learner: BoostingResult(
                model,
                StoppingCurve.of([0.5], learner.patience),
                time.perf_counter() - start_time,
            )
            for learner in learners
        }
    df = train.with_holdout(seed).rows
    n_fit = train.n_flights - train.n_holdout
    binning = Binning.fit(df.filter("NOT is_holdout"), n_fit, seed)
    flights_per_shard = math.ceil(flights_per_shard / min(len(learners), FITS_PER_TEAM))
    # Group by depth, since each round takes one pass per level of the group's deepest tree.
    groups = batched(
        sorted(learners, key=lambda learner: learner.max_depth), FITS_PER_TEAM
    )
    with (
        binning.blocks(
            df.filter("NOT is_holdout"), n_fit, flights_per_shard, seed
        ) as blocks,
        binning.blocks(
            df.filter("is_holdout"), train.n_holdout, FLIGHTS_PER_SHARD, seed
        ) as holdout_blocks,
        persisted(holdout_blocks.map(partial(unscored, binning))) as holdout,
    ):

        def fit_timed(
            group: Sequence[GradientBoostingLearner],
        ) -> dict[GradientBoostingLearner, BoostingResult]:
            fits = _boost_in_shared_passes(group, train, binning, blocks, holdout)
            return {
                learner: BoostingResult(model, curve, time.perf_counter() - start_time)
                for learner, model, curve in fits
            }

        results_by_group = run_parallel(
            spark, *(partial(fit_timed, group) for group in groups)
        )
    return {
        learner: result
        for group_results in results_by_group
        for learner, result in group_results.items()
    }


def _boost_in_shared_passes(
    learners: Sequence[GradientBoostingLearner],
    train: TrainingSet,
    binning: Binning,
    blocks: RDD,
    holdout: RDD,
) -> Iterator[tuple[GradientBoostingLearner, TreeEnsemble, StoppingCurve]]:
    """Fit the learners in shared passes over the data, yielding each result as soon as it finishes."""
    spark = train.rows.sparkSession
    weights = train.class_weights(train.n_on_time)
    boosters = {
        fit_id: Booster(
            binning,
            weights,
            cfg.learning_rate,
            cfg.max_depth,
            cfg.min_leaf,
            cfg.row_share,
            cfg.feature_share,
            cfg.seed,
        )
        for fit_id, cfg in enumerate(learners)
    }
    trees = [[] for _ in learners]
    earliest_stop_rounds = [
        min(1 + learner.patience, learner.max_rounds) for learner in learners
    ]
    with closing(Rounds(blocks, binning)) as rounds, ExitStack() as stack:
        evaluators = [
            stack.enter_context(closing(HoldoutWatch(holdout))) for _ in learners
        ]
        while boosters:
            for fit_id, tree in rounds.grow(boosters).items():
                trees[fit_id].append(tree)
                if rounds.n_rounds < earliest_stop_rounds[fit_id]:
                    continue
                learner = learners[fit_id]
                curve = StoppingCurve.of(
                    evaluators[fit_id].aucs(rounds.steps[fit_id]), learner.patience
                )
                earliest_stop_rounds[fit_id] = min(
                    curve.kept_round + learner.patience, learner.max_rounds
                )
                if rounds.n_rounds >= earliest_stop_rounds[fit_id]:
                    del boosters[fit_id]
                    log.info(
                        "boosting kept %d of at most %d rounds: %s",
                        curve.kept_round,
                        learner.max_rounds,
                        learner,
                    )
                    nodes = [
                        retained_tree.nodes(binning)
                        for retained_tree in trees[fit_id][: curve.kept_round]
                    ]
                    yield learner, TreeEnsemble.from_nodes(
                        spark, nodes, train.n_features, sums_log_odds=True
                    ), curve
