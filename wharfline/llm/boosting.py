"""Gradient-boosted trees for binary classification, stored as NumPy arrays for use in tasks."""

from typing import NamedTuple, Self

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.5,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss. ``inputs`` has one row per feature."""
        bin_edges = np.quantile(
            inputs, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=1, method="lower"
        ).T
        bin_edges[:, 0] = inputs.min(axis=1)
        bins = np.array(
            [edges.searchsorted(row) for edges, row in zip(bin_edges, inputs)], np.uint8
        )
        margins, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-margins))
            gradients, hessians = labels - probs, probs * (1 - probs)
            features, split_bins, leaf_ids = _grow_tree(
                bins, gradients, hessians, depth
            )
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, stat, 2**depth) for stat in (gradients, hessians)
            )
            leaf_values = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
            margins += leaf_values[leaf_ids]
            fitted_trees.append(
                (features, bin_edges[features, split_bins], leaf_values)
            )
        return cls(*map(np.array, zip(*fitted_trees)))

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample (column) in ``inputs``."""
        num_samples = inputs.shape[1]
        num_splits = self.features.shape[1]
        flat_inputs = inputs.ravel()
        sample_ids = np.arange(num_samples)
        margins = np.zeros(num_samples)
        for offsets, thresholds, leaves in zip(
            self.features * num_samples, self.thresholds, self.leaves
        ):
            node = np.zeros(num_samples, dtype=int)
            for _ in range(num_splits.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (flat_inputs[offsets[node] + sample_ids] > thresholds[node])
                )
            margins += leaves[node - num_splits]
        return margins


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each split's feature and last left bin, and each sample's leaf."""
    sample_ids = np.arange(bins.shape[1])
    node, splits = np.zeros_like(sample_ids), []
    for level in range(depth):
        node_offsets, hist_size = node * _NUM_BINS, 2**level * _NUM_BINS
        histograms = np.empty((2, len(bins), hist_size))
        for feature, feature_bins in enumerate(bins):
            indices = node_offsets + feature_bins
            histograms[:, feature] = [
                np.bincount(indices, stat, hist_size) for stat in (gradients, hessians)
            ]
        left = histograms.reshape(2, len(bins), -1, _NUM_BINS).cumsum(axis=3)
        right = left[..., -1:] - left
        gains = sum(
            grad_sum**2 / (hess_sum + _L2_PENALTY)
            for grad_sum, hess_sum in (left, right)
        )
        best_splits = gains.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1)
        features, split_bins = divmod(best_splits, _NUM_BINS)
        splits.append((features, split_bins))
        node = 2 * node + (bins[features[node], sample_ids] > split_bins[node])
    return *map(np.concatenate, zip(*splits)), node
