"""Gradient-boosted trees trained on a bounded dataset and evaluated locally within each task.

Scoring candidates while scanning the texts avoids a shuffle to join them back to their documents.
"""

from dataclasses import dataclass

import numpy as np

from emberlake.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree stored as per-level split features and thresholds, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.intp)
        for split_features, thresholds in self.levels:
            nodes = 2 * nodes + (
                features[rows, split_features[nodes]] > thresholds[nodes]
            )
        return self.values[nodes]


def predict_probabilities(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return sigmoid(
        sum((tree.margins(features) for tree in trees), np.zeros(len(features)))
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 6,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees that minimise logistic loss, using Newton steps and histogram-based splits."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in features.T])
    bins = np.stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)],
        axis=1,
    )
    flat_bins = bins + np.arange(len(bin_edges)) * _BINS
    rows = np.arange(len(features))
    trees, margins = [], np.zeros(len(features))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        grad_stats = labels - probs, probs * (1 - probs)
        repeated_stats = [np.repeat(stat, len(bin_edges)) for stat in grad_stats]
        levels, nodes = [], np.zeros(len(features), np.intp)
        for level in range(depth):
            hist_indices = (flat_bins + nodes[:, None] * bin_edges.size).ravel()
            histograms = (
                np.bincount(hist_indices, stat, bin_edges.size << level)
                for stat in repeated_stats
            )
            split_features, split_bins = _find_best_splits(
                *(hist.reshape(-1, *bin_edges.shape) for hist in histograms)
            )
            levels.append((split_features, bin_edges[split_features, split_bins]))
            nodes = 2 * nodes + (bins[rows, split_features[nodes]] > split_bins[nodes])
        residuals, hessians = (
            np.bincount(nodes, stat, 1 << depth) for stat in grad_stats
        )
        trees.append(Tree(levels, learning_rate * residuals / (hessians + _L2_PENALTY)))
        margins += trees[-1].values[nodes]
    return trees


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: quantiles, or distinct values if cardinality is low."""
    edges = np.unique(column)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(column, np.linspace(0, 1, _BINS - 1), method="lower")
        )
    return np.pad(edges.astype(float), (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin from (node, feature, bin) histograms."""
    left_sum = residuals.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    right_sum = left_sum[:, :, -1:] - left_sum
    right_hess = left_hess[:, :, -1:] - left_hess
    gains = left_sum**2 / (left_hess + _L2_PENALTY) + right_sum**2 / (
        right_hess + _L2_PENALTY
    )
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), _BINS)
