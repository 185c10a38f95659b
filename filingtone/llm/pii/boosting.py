"""Histogram-based gradient-boosted trees (Friedman, 2001) and margin calibration with Platt scaling (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _best_splits(
    bin_indices: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
):
    """Return the highest-gain split for each node in a level, as the feature index and the left child's last bin."""
    n_features = bin_indices.shape[1]
    histogram_indices = (nodes[:, None] * n_features * _N_BINS + bin_indices).ravel()
    residual_cumsum, hessian_cumsum = (
        np.bincount(
            histogram_indices,
            np.repeat(values, n_features),
            n_nodes * n_features * _N_BINS,
        )
        .reshape(n_nodes, n_features, _N_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = residual_cumsum**2 / (hessian_cumsum + _L2_PENALTY)
    gains += (residual_cumsum[..., -1:] - residual_cumsum) ** 2 / (
        hessian_cumsum[..., -1:] - hessian_cumsum + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, stored one per array row with internal nodes in level order."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 5
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking one Newton step on the current ensemble's logistic loss."""
        bin_edges = np.array(
            [
                np.quantile(np.unique(column), np.arange(1, _N_BINS + 1) / _N_BINS)
                for column in samples.T
            ]
        )
        bin_indices = np.column_stack(
            [
                i * _N_BINS + np.searchsorted(bin_edges[i], column)
                for i, column in enumerate(samples.T)
            ]
        )
        margins, trees = np.zeros(len(samples)), []
        for _ in range(n_trees):
            residuals, hessians = labels - sigmoid(margins), sigmoid(margins) * sigmoid(
                -margins
            )
            nodes, features, thresholds = np.zeros(len(samples), int), [], []
            for level in range(depth):
                feature, split_bin = _best_splits(
                    bin_indices, nodes, 1 << level, residuals, hessians
                )
                features.append(feature)
                thresholds.append(bin_edges[feature, split_bin])
                nodes = 2 * nodes + (
                    samples[np.arange(len(samples)), feature[nodes]]
                    > thresholds[-1][nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaf_values = _LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
            margins += leaf_values[nodes]
            trees.append(
                (np.concatenate(features), np.concatenate(thresholds), leaf_values)
            )
        return cls(*map(np.array, zip(*trees, strict=True)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's raw margin by summing its leaf values across all trees."""
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to log odds. Label smoothing keeps them finite."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return coefficients


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``precision`` on held-out data, or infinity if none does."""
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf
