"""Histogram gradient boosting on a bounded sample, producing portable array-based trees.

Trees are complete and stored in level order, so node ``i`` has children ``2i + 1`` and
``2i + 2``. A forest is therefore three arrays, which can be evaluated with NumPy for all rows and
trees at once or compiled to a single SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 256
_MIN_GAIN = 1e-6


@dataclass(frozen=True, eq=False)
class Forest:
    """Tree ensemble stored as arrays indexed by tree and node.

    A row goes right if its ``feature`` value exceeds the ``threshold``. A node that does not
    split has an infinite threshold. Leaf values are added to the ``base`` log odds.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of an ``(n_rows, n_features)`` matrix."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(self.base + self.leaf[tree, node - n_internal].sum(axis=1))

    def probability_sql(self, features: Sequence[str]) -> str:
        """Build SQL for the probability of label 1, given one SQL expression per feature."""
        n_trees, n_internal = self.feature.shape

        def subtree_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return f"{self.leaf[tree, node - n_internal]:.17g}D"
            left = subtree_sql(tree, 2 * node + 1)
            threshold = self.threshold[tree, node]
            if np.isinf(threshold):
                return left
            condition = f"{features[self.feature[tree, node]]} > {threshold:.17g}D"
            return f"IF({condition}, {subtree_sql(tree, 2 * node + 2)}, {left})"

        leaves = ", ".join(subtree_sql(tree, 0) for tree in range(n_trees))
        log_odds = f"aggregate(array({leaves}), {self.base:.17g}D, (so_far, leaf) -> so_far + leaf)"
        return f"1 / (1 + exp(-{log_odds}))"


@dataclass(frozen=True)
class BoostingParams:
    """Parameters for second-order boosting with logistic loss and 256 quantile bins per feature."""

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 labels. With no training rows, it always predicts 0.5."""
        bin_edges = [_compute_bin_edges(column) for column in features.T]
        bins = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, features.T)])
        thresholds = np.array(
            [np.append(edges, [np.inf] * (_BINS - len(edges))) for edges in bin_edges]
        )
        base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        log_odds, trees = np.full(len(labels), base), []
        for _ in range(self.n_trees):
            probability = _sigmoid(log_odds)
            gradient = probability - labels
            hessian = probability * (1 - probability)
            feature, split_bin, leaf_values, leaf_idx = self._grow(
                bins, gradient, hessian
            )
            log_odds += leaf_values[leaf_idx]
            trees.append((feature, thresholds[feature, split_bin], leaf_values))
        return Forest(base, *map(np.array, zip(*trees)))

    def _grow(
        self, bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow a tree; return its split features, split bins, leaf values and each row's leaf.

        A node's split bin is the last bin assigned to its left child.
        """
        split_features, split_bins = [], []
        row, node = np.arange(len(gradient)), np.zeros(len(gradient), np.intp)
        for level in range(self.depth):
            histogram_idx = node * _BINS + bins
            histograms = (
                np.array(
                    [np.bincount(idx, values, _BINS << level) for idx in histogram_idx]
                )
                .reshape(len(bins), -1, _BINS)
                .swapaxes(0, 1)
                for values in (gradient, hessian)
            )
            feature, split_bin = self._best_splits(*histograms)
            node = 2 * node + (bins[feature[node], row] > split_bin[node])
            split_features.append(feature)
            split_bins.append(split_bin)
        grad_sum, hess_sum = (
            np.bincount(node, values, 1 << self.depth) for values in (gradient, hessian)
        )
        leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.l2_penalty)
        return (
            np.concatenate(split_features),
            np.concatenate(split_bins),
            leaf_values,
            node,
        )

    def _best_splits(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split feature and bin from ``(node, feature, bin)`` histograms.

        A split bin of ``_BINS - 1`` means the node is not split.
        """
        left_grad = gradient.cumsum(axis=2)
        left_hess = hessian.cumsum(axis=2)
        total_grad = left_grad[..., -1:]
        total_hess = left_hess[..., -1:]
        gains = (
            left_grad**2 / (left_hess + self.l2_penalty)
            + (total_grad - left_grad) ** 2 / (total_hess - left_hess + self.l2_penalty)
            - total_grad**2 / (total_hess + self.l2_penalty)
        )
        gains *= np.minimum(left_hess, total_hess - left_hess) >= self.min_child_weight
        gains = gains.reshape(len(gains), -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
        return feature, np.where(gains.max(axis=1) > _MIN_GAIN, split_bin, _BINS - 1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return at most 255 bin edges, each the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
    return midpoints[
        np.unique(np.minimum(np.searchsorted(distinct, quantiles), len(midpoints) - 1))
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
