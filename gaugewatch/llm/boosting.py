"""Gradient-boosted trees with monotonic constraints, stored as flat arrays for vectorised batch prediction."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gaugewatch.llm.arrays import sigmoid

_BINS = 64
_L2 = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees. A row goes to ``left`` if its ``feature`` is at most ``threshold``, else to ``left + 1``.

    A leaf's ``left`` points to itself and its threshold is infinite, so every tree can be traversed for ``depth`` steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    bias: float
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Feature values must be finite."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return bin thresholds midway between adjacent values, chosen at quantiles and in the widest gaps."""
    values = np.sort(column)
    gaps = np.flatnonzero(np.diff(values) > 0)
    if len(gaps) >= _BINS:
        quantile_indices = np.searchsorted(
            gaps, np.linspace(0, gaps[-1], _BINS - _BINS // 4 - 1)
        )
        gaps = np.union1d(
            gaps[quantile_indices],
            gaps[np.argsort(np.diff(values)[gaps])[-_BINS // 4 :]],
        )
    return (values[gaps] + values[gaps + 1]) / 2


def _find_best_split(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> tuple[int, int, float] | None:
    """Return the feature, last left bin and child value midpoint of the highest-gain split within the constraints."""
    n_features = bins.shape[1]
    flat_bins = (bins + _BINS * np.arange(n_features)).ravel()
    row_stats = (np.ones(len(bins)), gradients, hessians)
    histograms = np.array(
        [
            np.bincount(flat_bins, np.repeat(values, n_features), _BINS * n_features)
            for values in row_stats
        ]
    )
    left = histograms.reshape(3, n_features, _BINS).cumsum(axis=2)
    total = left[:, :, -1:]

    def compute_value_and_loss(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-stats[1] / (stats[2] + _L2), *bounds)
        return value, stats[1] * value + (stats[2] + _L2) * value**2 / 2

    (left_value, left_loss), (right_value, right_loss) = compute_value_and_loss(
        left
    ), compute_value_and_loss(total - left)
    is_valid = (np.minimum(left[0], total[0] - left[0]) >= _MIN_LEAF_ROWS) & (
        constraints[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(
        is_valid, compute_value_and_loss(total)[1] - left_loss - right_loss, 0
    )
    feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, best_bin] <= 1e-6:
        return None
    # Among thresholds that produce the same split, pick the middle one to leave the widest gap on both sides.
    tied_bins = np.flatnonzero(left[0, feature] == left[0, feature, best_bin])
    return (
        int(feature),
        int(tied_bins[len(tied_bins) // 2]),
        (left_value[feature, best_bin] + right_value[feature, best_bin]) / 2,
    )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit boosted trees on logistic loss. A feature's constraint is 1 for non-decreasing or -1 for non-increasing.

    A split on a constrained feature bounds the leaves of both subtrees by the midpoint of the child values, so the
    constraint holds for all inputs, not just the training data. With no training data, every prediction is 0.5.
    """
    bin_edges = [_bin_thresholds(column) for column in features.T]
    constraints = np.asarray(monotonic_constraints)
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), bias)
    nodes = []
    roots = []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        roots.append(len(nodes))
        queue = [(np.arange(len(labels)), 0, (-np.inf, np.inf))]
        for row_indices, depth, (lower, upper) in queue:
            node_data = bins[row_indices], gradients[row_indices], hessians[row_indices]
            if depth < max_depth and (
                split := _find_best_split(*node_data, constraints, (lower, upper))
            ):
                feature, split_bin, midpoint = split
                nodes.append(
                    (
                        feature,
                        bin_edges[feature][split_bin],
                        roots[-1] + len(queue),
                        0.0,
                    )
                )
                lower_range = (lower, midpoint)
                upper_range = (midpoint, upper)
                full_range = (lower, upper)
                child_bounds = {
                    1: (lower_range, upper_range),
                    -1: (upper_range, lower_range),
                    0: (full_range, full_range),
                }[constraints[feature]]
                left_mask = bins[row_indices, feature] <= split_bin
                queue += [
                    (row_indices[left_mask], depth + 1, child_bounds[0]),
                    (row_indices[~left_mask], depth + 1, child_bounds[1]),
                ]
            else:
                leaf_value = learning_rate * np.clip(
                    -node_data[1].sum() / (node_data[2].sum() + _L2), lower, upper
                )
                nodes.append((0, np.inf, len(nodes), leaf_value))
                margins[row_indices] += leaf_value
    return Forest(np.array(roots), *map(np.array, zip(*nodes)), bias, max_depth)
