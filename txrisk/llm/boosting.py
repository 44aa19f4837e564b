"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays for vectorized inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txrisk.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2.

    A sample goes to the right child if its value for the split feature exceeds the threshold. Nodes with no
    useful split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base_log_odds: float

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, traversing all trees together one level at a time."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base_log_odds + self.leaves[trees, nodes - n_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> FlatTrees:
    """Fit trees by Newton boosting on logistic loss. Falls back to the smoothed prior if either class is missing."""
    n_positive = int(labels.sum())
    n_trees = settings.n_trees if 0 < n_positive < len(labels) else 0
    n_splits = 2**settings.depth - 1
    model = FlatTrees(
        features=np.zeros((n_trees, n_splits), np.int64),
        thresholds=np.zeros((n_trees, n_splits)),
        leaves=np.zeros((n_trees, n_splits + 1)),
        base_log_odds=float(np.log((n_positive + 1) / (len(labels) - n_positive + 1))),
    )
    if n_trees == 0:
        return model
    edges = np.stack([_bin_edges(values, settings.n_bins) for values in samples.T])
    bins = np.stack(
        [
            np.searchsorted(upper, values)
            for upper, values in zip(edges, samples.T, strict=True)
        ]
    )
    log_odds = np.full(len(labels), model.base_log_odds)
    for tree in range(n_trees):
        probabilities = sigmoid(log_odds)
        gradient, hessian = labels - probabilities, probabilities * (1 - probabilities)
        node_ids = np.zeros(len(labels), np.int64)
        for level in range(settings.depth):
            feature, last_left_bin = _best_splits(
                bins, node_ids, 2**level, gradient, hessian, settings
            )
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, nodes], model.thresholds[tree, nodes] = (
                feature,
                edges[feature, last_left_bin],
            )
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], np.arange(len(labels))]
                > last_left_bin[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, values, n_splits + 1)
            for values in (gradient, hessian)
        )
        model.leaves[tree] = (
            settings.learning_rate * grad_sum / (hess_sum + settings.l2_penalty)
        )
        log_odds += model.leaves[tree, node_ids]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: half quantiles, half evenly spaced so that gaps between classes also get edges."""
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins // 2, endpoint=False))
    uniform_edges = np.linspace(values.min(), values.max(), n_bins - n_bins // 2 + 1)[
        1:-1
    ]
    return np.sort(np.concatenate([quantiles, uniform_edges, [np.inf]]))


def _best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-child bin for each node in a level. Bin `n_bins - 1` means no split."""
    n_bins = settings.n_bins
    histogram_indices = node_ids * n_bins + bins

    def compute_child_sums(values: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.stack(
            [
                np.bincount(indices, values, n_nodes * n_bins)
                for indices in histogram_indices
            ]
        )
        left = histograms.reshape(-1, n_nodes, n_bins).swapaxes(0, 1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    grad_sums = compute_child_sums(gradient)
    hess_sums = compute_child_sums(hessian)
    counts = compute_child_sums(None)
    split_score = sum(
        grad**2 / (hess + settings.l2_penalty)
        for grad, hess in zip(grad_sums, hess_sums, strict=True)
    )
    gain = np.where(
        np.minimum(*counts) >= settings.min_leaf_rows,
        split_score - split_score[:, :, -1:],
        0,
    )
    feature = gain.max(axis=2).argmax(axis=1)
    gain = gain[np.arange(n_nodes), feature]
    # Empty bins produce splits with equal gain; break ties with the middle one to maximize the margin.
    cumulative_ties = (gain == gain.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bin = (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)
    return feature, np.where(gain.max(axis=1) > 0, middle_bin, n_bins - 1)
