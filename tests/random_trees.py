"""Generate random decision trees that split on the same features repeatedly and have leaves at varying depths."""

import numpy as np


def random_tree(rng, n_features, depth=7):
    n_nodes = 2 ** (depth + 1) - 1
    nodes = np.arange(n_nodes)[:, None]
    is_split = (nodes < n_nodes // 2) & ((nodes < 3) | (rng.random(nodes.shape) < 0.85))
    children = np.where(is_split, 2 * nodes + [1, 2], nodes)
    return (
        rng.integers(0, n_features, n_nodes),
        rng.normal(0, 0.5, n_nodes),
        children,
        rng.random(n_nodes),
    )
