"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Training stops early once no split's gain exceeds ``min_gain``."""

    max_trees: int = 120
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_child_weight: float = 0.2
    min_gain: float = 0.5


class Forest(NamedTuple):
    """Complete binary trees of equal depth, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child when its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Traversal is level-wise, vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.leaves[trees, nodes - n_internal].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def bin_edges(samples: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins: midpoints between values, padded with infinity."""
    edges = np.full((samples.shape[1], n_bins), np.inf)
    for feature, column in enumerate(samples.T.astype(float)):
        values, counts = np.unique(column, return_counts=True)
        bins = (np.cumsum(counts) - counts / 2) * n_bins // max(len(column), 1)
        bin_ends = np.flatnonzero(np.diff(bins if len(values) > n_bins else values))
        edges[feature, : len(bin_ends)] = (values[bin_ends] + values[bin_ends + 1]) / 2
    return edges


def _histograms(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    grad_hess: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Build gradient and Hessian histograms, indexed by node, feature and bin."""
    indices = (flat_bins + nodes[:, None] * shape[1] * shape[2]).ravel()
    sums = [
        np.bincount(indices, np.repeat(weights, shape[1]), np.prod(shape))
        for weights in grad_hess
    ]
    return np.reshape(sums, (2, *shape))


def _best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child.

    Ties go to the first split. If no gain exceeds ``min_gain``, all samples go left.
    """

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    gains = (
        structure_score(left) + structure_score(total - left) - structure_score(total)
    ) / 2
    gains[np.minimum(left[1], (total - left)[1]) < params.min_child_weight] = 0
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.n_bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, bins, params.n_bins - 1
    )


def _grow_tree(
    binned: np.ndarray, edges: np.ndarray, grad_hess: np.ndarray, params: BoostingParams
) -> tuple[Forest, np.ndarray]:
    """Grow one tree and return it with each sample's leaf index.

    Right children use histogram subtraction: the parent's histogram minus the left sibling's.
    """
    flat_bins = binned + np.arange(len(edges)) * params.n_bins
    nodes, features, thresholds = np.zeros(len(binned), np.intp), [], []
    histograms = _histograms(flat_bins, nodes, grad_hess, (1, *edges.shape))
    for level in range(params.depth):
        feature, split_bin = _best_splits(histograms, params)
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        goes_left = binned[np.arange(len(binned)), feature[nodes]] <= split_bin[nodes]
        if level + 1 < params.depth:
            left = _histograms(
                flat_bins[goes_left],
                nodes[goes_left],
                grad_hess[:, goes_left],
                histograms.shape[1:],
            )
            histograms = np.stack([left, histograms - left], axis=2).reshape(
                2, -1, *edges.shape
            )
        nodes = 2 * nodes + ~goes_left
    gradients, hessians = (
        np.bincount(nodes, weights, 1 << params.depth) for weights in grad_hess
    )
    leaves = -params.learning_rate * gradients / (hessians + params.l2)
    return Forest(np.concatenate(features), np.concatenate(thresholds), leaves), nodes


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit trees to binary labels with logistic loss. The first tree is constant: the smoothed prior log-odds."""
    n_internal = (1 << params.depth) - 1
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    trees = [
        Forest(
            np.zeros(n_internal, np.intp),
            np.full(n_internal, np.inf),
            np.full(n_internal + 1, prior),
        )
    ]
    edges = bin_edges(samples, params.n_bins)
    margins = np.full(len(samples), prior)
    binned = np.column_stack(list(map(np.searchsorted, edges, samples.T)))
    for _ in range(params.max_trees):
        probs = _sigmoid(margins)
        tree, leaf_idx = _grow_tree(
            binned, edges, np.array([probs - labels, probs * (1 - probs)]), params
        )
        if np.isinf(tree.thresholds[0]):
            break
        trees.append(tree)
        margins += tree.leaves[leaf_idx]
    return Forest(*map(np.array, zip(*trees, strict=True)))
