"""Tests that bitset routing and per-row traversal assign flights to the same tree nodes."""

import numpy as np
import pytest

from wheelsdown.models import growth


@pytest.mark.parametrize(
    ("n_flights", "depth", "n_own_steps"),
    [(5, 0, 0), (5, 3, 3), (3001, 5, 3), (130_003, 8, 0), (130_003, 11, 3)],
)
def test_large_blocks_skip_per_row_traversal_for_top_levels(
    monkeypatch, n_flights, depth, n_own_steps
):
    rng = np.random.default_rng(1)
    tree = growth.TreeBuilder.root()
    for level in range(depth):
        is_split = (rng.random(len(tree.open_nodes)) < 0.8) | (level < 2)
        zeros = np.zeros(is_split.sum())
        children = np.ones(2 * is_split.sum())
        tree = tree.with_level(
            (
                np.zeros(len(is_split)),
                is_split,
                zeros,
                zeros,
                zeros,
                children,
                children > 0,
            )
        )
    byte_index, threshold = rng.integers(
        0, [[4], [7]], (2, len(tree.left)), dtype=np.uint8
    )
    shift = rng.choice(np.array([0, 3], np.uint8), len(tree.left))
    mask = (7 << shift) * tree.is_split
    threshold = threshold << shift
    codes = rng.integers(0, 64, (4, n_flights), dtype=np.uint8)
    row_indices = np.arange(0, n_flights, 2)
    expected = np.zeros_like(row_indices)
    for _ in range(depth):
        expected = tree.left[expected] + (
            codes[byte_index[expected], row_indices] & mask[expected]
            > threshold[expected]
        )

    step_counts = set()
    original_descend = growth.descend
    monkeypatch.setattr(
        growth,
        "descend",
        lambda *args: step_counts.add(args[1]) or original_descend(*args),
    )
    routed = growth.BlockRouter(codes).route(
        (byte_index, mask, threshold, tree.left), depth, row_indices
    )
    assert np.array_equal(np.hstack(list(routed)), [row_indices, expected])
    assert step_counts == {n_own_steps}
