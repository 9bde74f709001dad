"""Gradient-boosted trees on small integer features, with probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Feature values beyond the last bin are clipped to it.
HISTOGRAM_BINS = 48
L2_PENALTY = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Tree(NamedTuple):
    """A complete binary tree, stored by level. Rows go right if a feature exceeds its threshold."""

    splits: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.intp)
        for split in self.splits:
            nodes = _route_to_children(rows, nodes, *split)
        return self.leaves[nodes]


def predict_margins(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Return the uncalibrated log-odds of each row."""
    clipped = np.minimum(rows, HISTOGRAM_BINS - 1)
    return sum((tree.predict(clipped) for tree in trees), np.zeros(len(rows)))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees sequentially, each as a Newton step on the current ensemble's logistic loss."""
    rows = np.minimum(rows, HISTOGRAM_BINS - 1)
    trees, logits = [], np.zeros(len(rows))
    for _ in range(num_trees):
        predicted = sigmoid(logits)
        trees.append(
            _fit_tree(
                rows,
                labels - predicted,
                predicted * (1 - predicted),
                depth,
                learning_rate,
            )
        )
        logits += trees[-1].predict(rows)
    return trees


def platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack((logits, np.ones(len(logits))))
    # The second derivative of the logistic loss is at most 1/4, so every step reduces the loss.
    update_matrix = np.linalg.pinv(design.T @ design / 4) @ design.T
    coefficients = np.array([1.0, 0.0])
    while (
        np.abs(step := update_matrix @ (targets - sigmoid(design @ coefficients))).max()
        > 1e-5
    ):
        coefficients += step
    return coefficients


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``precision``, or 1 if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])


def _fit_tree(
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    nodes, splits = np.zeros(len(rows), np.intp), []
    for level in range(depth):
        bin_indices = [nodes * HISTOGRAM_BINS + column for column in rows.T]
        # Cumulative histograms, indexed by feature, node and threshold.
        residual_sum, hessian_sum = (
            np.array(
                [
                    np.bincount(indices, values, HISTOGRAM_BINS << level)
                    for indices in bin_indices
                ]
            )
            .reshape(len(bin_indices), -1, HISTOGRAM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual_sum = residual_sum[..., -1:] - residual_sum
        right_hessian_sum = hessian_sum[..., -1:] - hessian_sum
        gains = residual_sum**2 / (
            hessian_sum + L2_PENALTY
        ) + right_residual_sum**2 / (right_hessian_sum + L2_PENALTY)
        splits.append(np.divmod(np.hstack(gains).argmax(axis=1), HISTOGRAM_BINS))
        nodes = _route_to_children(rows, nodes, *splits[-1])
    residual_sum, hessian_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return Tree(splits, learning_rate * residual_sum / (hessian_sum + L2_PENALTY))
