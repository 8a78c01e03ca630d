"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_weight: float = 0.05
    feature_share: float = 0.4


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one complete binary tree per array row.

    Node i routes values above its threshold to child 2i + 2 and all others to child 2i + 1.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict P(class 1), traversing all trees for all samples one level at a time."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node_ids = np.zeros((len(samples), num_trees), dtype=np.intp)
        for _ in range(num_internal.bit_length()):
            go_right = (
                samples[row, self.features[tree, node_ids]]
                > self.thresholds[tree, node_ids]
            )
            node_ids = 2 * node_ids + 1 + go_right
        return _sigmoid(
            self.base + self.leaves[tree, node_ids - num_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Minimise logistic loss with Newton boosting. If no label is 0, the model always predicts 1."""
    num_internal = 2**config.depth - 1
    features = np.zeros((config.trees, num_internal), dtype=np.intp)
    thresholds = np.full((config.trees, num_internal), np.inf)
    leaves = np.zeros((config.trees, num_internal + 1))
    if labels.all():
        return Forest(np.inf, features, thresholds, leaves)

    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)]).astype(
        np.uint8
    )
    base_margin = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    margins = np.full(len(samples), base_margin)
    rng = np.random.default_rng(0)
    for tree in range(config.trees):
        feature_subset = rng.permutation(len(bins))[
            : int(np.ceil(config.feature_share * len(bins)))
        ]
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        node_ids = np.zeros(len(samples), dtype=np.intp)
        for num_nodes in 2 ** np.arange(config.depth):
            subset_idx, split_bin = _find_best_splits(
                bins[feature_subset], node_ids, num_nodes, gradients, hessians, config
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            feature = feature_subset[subset_idx]
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], np.arange(len(samples))] > split_bin[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, values, num_internal + 1)
            for values in (gradients, hessians)
        )
        leaves[tree] = -config.learning_rate * grad_sum / (hess_sum + config.l2)
        margins += leaves[tree, node_ids]
    return Forest(base_margin, features, thresholds, leaves)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles and the widest gaps, midway between adjacent values."""
    unique_values, counts = np.unique(values.astype(np.float64), return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), _NUM_BINS - 32)
    )
    gap_indices = np.argsort(np.diff(unique_values))[-31:]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(unique_values) - 1], gap_indices
    )
    edges = np.full(_NUM_BINS, np.inf)
    edges[: len(lower_indices)] = (
        unique_values[lower_indices] + unique_values[lower_indices + 1]
    ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the highest bin routed to its left child.

    If no split has positive gain, the last bin is returned so that all samples go left.
    """
    flat_indices = node_ids * _NUM_BINS + bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for idx in flat_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_gain(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2)

    left = cumulative_histograms(gradients), cumulative_histograms(hessians)
    parent = [left_sum[:, :, -1:] for left_sum in left]
    right = [total - left_sum for total, left_sum in zip(parent, left)]
    is_valid = np.minimum(left[1], right[1]) >= config.min_leaf_weight
    gains = np.where(
        is_valid, leaf_gain(*left) + leaf_gain(*right) - leaf_gain(*parent), 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
