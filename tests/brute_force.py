"""Brute-force reference implementations used to validate the distributed algorithms."""

import numpy as np


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of (positive, negative) pairs where the positive scores higher. Ties count as half."""
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def f1(labels: np.ndarray, scores: np.ndarray, threshold: float) -> float:
    predictions = scores >= threshold
    return float(
        2 * (predictions & (labels == 1)).sum() / (predictions.sum() + labels.sum())
    )


def youden_threshold(labels: np.ndarray, scores: np.ndarray) -> float:
    delayed = scores[labels == 1]
    on_time = scores[labels == 0]
    j, best = max(
        ((delayed >= t).sum() * len(on_time) - (on_time >= t).sum() * len(delayed), t)
        for t in scores
    )
    return float(best) if j > 0 else 0.5


def isotonic_fit(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Return the distinct scores and their fitted values, using the max-min formula over all intervals."""
    knots = np.unique(scores)
    rate = {
        (a, b): labels[(scores >= a) & (scores <= b)].mean()
        for a in knots
        for b in knots[knots >= a]
    }
    return knots, [
        max(min(rate[a, b] for b in knots[knots >= x]) for a in knots[knots <= x])
        for x in knots
    ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def logistic_fit(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1,
    l2: float = 0,
) -> np.ndarray:
    """Minimize the L2-regularized weighted log loss and return the coefficients followed by the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag([l2] * (design.shape[1] - 1) + [0])
    params = np.zeros(design.shape[1])
    for _ in range(200):
        p = sigmoid(design @ params)
        hessian = (design.T * weights * p * (1 - p)) @ design + penalty
        params -= 0.3 * np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty @ params
        )
    return params


def predict_tree(tree: tuple, feature_vector: np.ndarray) -> float:
    feature, threshold, children, value = tree
    node = 0
    while children[node, 0] != node:
        node = (
            children[node, 0]
            if feature_vector[feature[node]] <= threshold[node]
            else children[node, 1]
        )
    return value[node]
