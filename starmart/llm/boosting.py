"""Gradient-boosted trees for small classifiers trained on a bounded sample.

The trees are oblivious: all nodes at a level share the same feature and threshold, so scoring a batch takes
one comparison per level. Feature matrices have shape ``(n_features, n_samples)``.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. ``prior`` is the log odds of the training labels, and each array has one row per tree."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        margin = np.full(matrix.shape[1], self.prior)
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(matrix.shape[1], np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (matrix[feature] > threshold)
            margin += leaf_values.take(leaf_ids)
        return margin


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 2.0,
) -> BoostedTrees:
    """Fit boosted trees by minimising logistic loss with Newton steps. With no samples, the model predicts 0.5.

    Each level subsamples a third of the features so that the model does not rely on a single feature.
    """
    if not 1 <= depth <= 8:
        raise ValueError("depth must be between 1 and 8")
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    trees = trees if len(labels) else 0
    model = BoostedTrees(
        prior,
        np.zeros((trees, depth), int),
        np.zeros((trees, depth), matrix.dtype),
        np.zeros((trees, 2**depth)),
    )
    if not trees:
        return model
    bin_edges = [_compute_bin_thresholds(values) for values in matrix]
    bins = np.stack(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(bin_edges, matrix)
        ]
    )
    margin = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probability = sigmoid(margin)
        residual, hessian = labels - probability, probability * (1 - probability)
        leaf_ids = np.zeros(len(labels), np.intp)
        for level in range(depth):
            sampled_features = rng.choice(len(bins), -(-len(bins) // 3), replace=False)
            hist_offsets = leaf_ids * _BINS
            gains = np.stack(
                [
                    _compute_split_gains(
                        hist_offsets + bins[i], 2**level, residual, hessian, l2_reg
                    )
                    for i in sampled_features
                ]
            )
            best_index, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            feature = sampled_features[best_index]
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature][split_bin],
            )
            leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
        residual_sum = np.bincount(leaf_ids, residual, 2**depth)
        hessian_sum = np.bincount(leaf_ids, hessian, 2**depth)
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + l2_reg)
        margin += model.leaves[tree][leaf_ids]
    return model


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ascending thresholds midway between adjacent distinct values: half at quantiles, half evenly spaced."""
    distinct = np.unique(values)
    fractions = np.arange(_BINS // 2) / (_BINS // 2)
    candidates = np.sort(
        [
            *np.quantile(values, fractions[1:]),
            *(distinct[0] + fractions * np.ptp(distinct)),
        ]
    )
    lower_indices = np.maximum(np.searchsorted(distinct, candidates, "right") - 1, 0)
    return (
        distinct[lower_indices]
        + distinct[np.minimum(lower_indices + 1, len(distinct) - 1)]
    ) / 2


def _compute_split_gains(
    hist_indices: np.ndarray,
    num_leaves: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Compute one feature's split gain per threshold, summed over the current leaves, from a (leaf, bin) histogram."""
    residual_sum, hessian_sum = (
        np.bincount(hist_indices, weights, num_leaves * _BINS)
        .reshape(num_leaves, -1)
        .cumsum(1)
        for weights in (residual, hessian)
    )
    gains = residual_sum**2 / (hessian_sum + l2_reg) + (
        residual_sum[:, -1:] - residual_sum
    ) ** 2 / (hessian_sum[:, -1:] - hessian_sum + l2_reg)
    return gains.sum(0)[:-1]
