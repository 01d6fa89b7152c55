"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a given depth share the same split. The split outcomes form the
bits of the leaf index, so a whole batch can be scored with a few vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 24
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious tree ensemble. At depth ``d``, tree ``t`` tests if feature ``features[t, d]`` exceeds ``limits[t, d]``."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Minimize the logistic loss with Newton steps, using each feature's quantiles as split candidates."""
        bin_edges = np.quantile(
            feature_matrix, np.arange(_NUM_BINS) / _NUM_BINS, axis=0, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, feature_matrix.T)
            ]
        )
        margins = np.zeros(len(feature_matrix))
        splits = []
        leaf_values = []
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            gradient, hessian, leaf_ids = (
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.zeros(len(feature_matrix), np.int64),
            )
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    bins, leaf_ids, 1 << level, gradient, hessian
                )
                leaf_ids |= (bins[feature] > split_bin) << level
                splits.append((feature, split_bin))
            gradient_sum, hessian_sum = (
                np.bincount(leaf_ids, values, 1 << depth)
                for values in (gradient, hessian)
            )
            leaf_values.append(
                learning_rate * gradient_sum / (hessian_sum + _LEAF_L2_PENALTY)
            )
            margins += leaf_values[-1][leaf_ids]
        feature, split_bin = np.reshape(splits, (num_trees, depth, 2)).transpose(
            2, 0, 1
        )
        return cls(feature, bin_edges[feature, split_bin], np.array(leaf_values))

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        bit_weights = 1 << np.arange(self.features.shape[1])
        trees = zip(self.features, self.limits, self.leaves)
        return sum(
            leaf_values[(feature_matrix[:, features] > thresholds) @ bit_weights]
            for features, thresholds, leaf_values in trees
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(coefficients @ design_matrix)
        hessian = (
            design_matrix * probabilities * (1 - probabilities)
        ) @ design_matrix.T + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix @ (targets - probabilities)
        )
    return float(coefficients[0]), float(coefficients[1])


def _find_best_split(
    bins: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple:
    histogram_indices = leaf_ids * (_NUM_BINS + 1) + bins
    histogram_size = num_leaves * (_NUM_BINS + 1)
    gradient_cumsum, hessian_cumsum = (
        np.reshape(
            [
                np.bincount(indices, values, histogram_size)
                for indices in histogram_indices
            ],
            (len(bins), num_leaves, -1),
        ).cumsum(axis=2)
        for values in (gradient, hessian)
    )
    left_score = gradient_cumsum**2 / (hessian_cumsum + _LEAF_L2_PENALTY)
    right_score = (gradient_cumsum[..., -1:] - gradient_cumsum) ** 2 / (
        hessian_cumsum[..., -1:] - hessian_cumsum + _LEAF_L2_PENALTY
    )
    gain = (left_score + right_score).sum(axis=1)[:, :-1]
    return np.unravel_index(gain.argmax(), gain.shape)
