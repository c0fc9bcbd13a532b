"""Tests for computing a flight's feature attributions in a single traversal of each tree."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.random_trees import random_tree
from wheelsdown.models import attribution
from wheelsdown.models.ensemble import RankedTrees


def test_explain_tree_also_scores_flights_and_backgrounds():
    rng = np.random.default_rng(1)
    tree, (flights, backgrounds) = random_tree(
        rng, n_features=70, depth=13
    ), rng.normal(size=(2, 60, 70))
    backgrounds[0] = flights[0]
    contributions, scores, base_values = attribution._explain_tree(
        tree, flights, backgrounds
    )
    assert scores.tolist() == [
        brute_force.predict_tree(tree, flight) for flight in flights
    ]
    assert base_values.tolist() == [
        brute_force.predict_tree(tree, background) for background in backgrounds
    ]
    assert np.allclose(contributions.sum(axis=1), scores - base_values)


@pytest.mark.parametrize(
    ("depth", "n_features", "kind"),
    [(0, 1, "u1"), (15, 300, "u2"), (40, 3, "u1"), (70, 70, "O")],
)
def test_feature_masks_use_one_bit_per_feature_on_path(depth, n_features, kind):
    nodes = np.arange(2 * depth + 1)
    children = np.where(
        ((nodes % 2 == 0) & (nodes < 2 * depth))[:, None],
        nodes[:, None] + [1, 2],
        nodes[:, None],
    )
    skewed_tree = (
        nodes // 2 % n_features,
        np.full(len(nodes), 0.5),
        children,
        1.0 * (nodes == 2 * depth),
    )
    assert attribution._compute_feature_masks(skewed_tree).dtype == kind
    (contributions,) = attribution.compute_tree_contributions(
        skewed_tree, np.ones((1, n_features)), np.zeros((1, n_features))
    )
    assert contributions == pytest.approx(
        [1 / min(depth, n_features) if i < depth else 0 for i in range(n_features)]
    )


def test_batched_groups_match_per_group_results():
    rng = np.random.default_rng(2)
    ranked = RankedTrees.of(
        [random_tree(rng, n_features=6) for _ in range(3)], n_features=6
    )
    feature_masks = [attribution._compute_feature_masks(tree) for tree in ranked.trees]

    def make_group(group_id, size):
        ranks = [
            row.tobytes()
            for row in ranked.ranks(pa.array(list(rng.normal(size=(size, 6)))))
        ]
        return pa.table(
            {
                "flight_id": range(size),
                "draw": rng.random(size),
                "group": [group_id] * size,
                "ranks": ranks,
            }
        )

    background_pool, *groups = make_group(0, 30), make_group(1, 9), make_group(5, 14)
    per_group_results = [
        attribution._explain_batch(ranked, feature_masks, 2, group, background_pool)
        for group in groups
    ]
    batched_result = attribution._explain_batch(
        ranked, feature_masks, 2, pa.concat_tables(groups), background_pool
    )
    for column, *parts in zip(batched_result, *per_group_results, strict=True):
        assert np.array_equal(column, np.concatenate(parts))
