"""Tests that rank-encoding feature values does not change ensemble scores."""

import numpy as np
import pyarrow as pa
import pytest

from tests.random_trees import random_tree
from wheelsdown.models.ensemble import RankedTrees, sum_leaf_values


@pytest.mark.parametrize(("n_trees", "n_bytes"), [(2, 1), (12, 2)])
def test_compact_ranks_reach_same_leaves_as_raw_values(n_trees, n_bytes):
    rng = np.random.default_rng(1)
    trees = [random_tree(rng, n_features=4) for _ in range(n_trees)]
    values = [*trees[0][1][:31], *rng.normal(size=50), np.nan, np.inf, -np.inf]
    flights = rng.choice(values, (2000, 5))
    ranked = RankedTrees.of(trees, n_features=5)
    ranks = ranked.ranks(pa.array(list(flights)))
    assert ranks.itemsize == n_bytes
    assert (
        sum_leaf_values(ranked.trees, ranks).tolist()
        == sum_leaf_values(trees, flights).tolist()
    )
