"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per row, with the children of node i at 2i + 1 and 2i + 2.

    A sample goes to the right child if its feature value exceeds the threshold. A node that does not
    split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(samples))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, options: BoostingOptions
) -> Forest:
    """Fit a forest by minimizing logistic loss with Newton steps. With no training data, it predicts 0.5."""
    n_trees = options.n_trees if len(labels) else 0
    n_leaves = 1 << options.depth
    features = np.zeros((n_trees, n_leaves - 1), np.int64)
    thresholds = np.zeros((n_trees, n_leaves - 1))
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    forest = Forest(features, thresholds, np.zeros((n_trees, n_leaves)), prior)
    if not n_trees:
        return forest

    edges = np.array([_bin_edges(column, options.n_bins) for column in samples.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(labels), prior)
    rows = np.arange(len(labels))
    for tree in range(n_trees):
        predictions = _sigmoid(margins)
        gradients = predictions - labels
        hessians = predictions * (1 - predictions)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 1 << np.arange(options.depth):
            feature, last_left_bin = _best_splits(
                bins, nodes, n_nodes, gradients, hessians, options
            )
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, last_left_bin
            ]
            nodes = 2 * nodes + (bins[feature[nodes], rows] > last_left_bin[nodes])
        newton_steps = -np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + options.l2
        )
        forest.leaves[tree] = options.learning_rate * newton_steps
        margins += forest.leaves[tree, nodes]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next larger value. The last is infinite."""
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    distinct = np.append(np.unique(column), np.inf)
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and bin for each node in a level, using the last bin if no split has a gain."""
    n_bins = options.n_bins
    flat_bins = nodes * n_bins + bins

    def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(column, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for column in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    (left_grad, right_grad), (left_hess, right_hess) = compute_split_sums(
        gradients
    ), compute_split_sums(hessians)
    scores = left_grad**2 / (left_hess + options.l2) + right_grad**2 / (
        right_hess + options.l2
    )
    is_valid_split = np.minimum(left_hess, right_hess) >= options.min_leaf_weight
    gains = np.where(is_valid_split, scores - scores[:, :, -1:], 0).reshape(n_nodes, -1)
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, last_left_bin, n_bins - 1)
