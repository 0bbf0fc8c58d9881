"""Gradient-boosted oblivious trees for binary classification. Each level shares one split, so scoring is fast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slotlens.llm.ordinal import sigmoid

_NUM_BINS = 32
_ROWS_PER_TREE = 6000
_L2_REGULARIZATION = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble with one split `feature` and `threshold` per tree and level. Split results are the leaf index bits."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each example. `features` has shape (n_features, n_examples)."""
        scores = np.zeros(features.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.feature, self.threshold, self.leaves
        ):
            scores += leaf_values.take(
                _compute_leaf_indices(features, split_features, thresholds)
            )
        return scores


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
    seed: int,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss.

    Splits are chosen on a sample weighted toward rows with large residuals. Leaf values are computed from all rows.
    """
    rng = np.random.default_rng(seed)
    bin_thresholds = np.array([_compute_bin_thresholds(values) for values in features])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_thresholds, features)], np.uint8
    ).T.copy()
    trees, scores = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(scores)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.clip(
            np.abs(residuals) * _ROWS_PER_TREE / np.abs(residuals).sum(),
            0.1 * _ROWS_PER_TREE / len(residuals),
            1,
        )
        sampled_rows = np.flatnonzero(rng.random(len(residuals)) < sample_probs)
        sampled_features = rng.permutation(len(features))[: (len(features) + 1) // 2]
        weighted_stats = (
            values[sampled_rows] / sample_probs[sampled_rows]
            for values in (residuals, hessians)
        )
        split_cols, split_bins = _find_best_splits(
            bins[np.ix_(sampled_rows, sampled_features)], *weighted_stats, depth
        )
        splits = (
            sampled_features[split_cols],
            bin_thresholds[sampled_features[split_cols], split_bins],
        )
        leaf_idx = _compute_leaf_indices(features, *splits)
        leaf_values = (
            learning_rate
            * np.bincount(leaf_idx, residuals, 1 << depth)
            / (np.bincount(leaf_idx, hessians, 1 << depth) + _L2_REGULARIZATION)
        )
        scores += leaf_values.take(leaf_idx)
        trees.append((*splits, leaf_values))
    return BoostedTrees(*(np.array(field) for field in zip(*trees)))


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return thresholds midway between each quantile and the next distinct value. The minimum always gets one."""
    sorted_values = np.sort(values)
    quantiles = sorted_values[
        np.arange(_NUM_BINS - 1) * len(sorted_values) // (_NUM_BINS - 1)
    ]
    return (
        quantiles
        + sorted_values.take(
            np.searchsorted(sorted_values, quantiles, "right"), mode="clip"
        )
    ) / 2


def _compute_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in zip(split_features, thresholds):
        leaf_idx += leaf_idx + (features[feature] > threshold)
    return leaf_idx


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """For each level, greedily choose the column and bin that maximize the split gain summed over all nodes."""
    num_features = bins.shape[1]
    offset_bins = bins + _NUM_BINS * np.arange(num_features)
    node_idx = np.zeros(len(bins), np.int64)
    splits = []
    repeated_stats = [
        np.repeat(values, num_features) for values in (residuals, hessians)
    ]
    for level in range(depth):
        histogram_idx = (
            offset_bins + node_idx[:, None] * num_features * _NUM_BINS
        ).ravel()
        histograms = (
            np.bincount(histogram_idx, values, num_features * _NUM_BINS << level)
            for values in repeated_stats
        )
        g, h = (
            histogram.reshape(-1, num_features, _NUM_BINS).cumsum(axis=2)
            for histogram in histograms
        )
        gain = g**2 / (h + _L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_REGULARIZATION
        )
        split_col, split_bin = divmod(gain.sum(axis=0).argmax(), _NUM_BINS)
        node_idx = 2 * node_idx + (bins[:, split_col] > split_bin)
        splits.append((split_col, split_bin))
    return np.array(splits).T
