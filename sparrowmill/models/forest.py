"""Random forest regression on bootstrap samples of a single series.

Spark ML's random forest fits one model per job, whereas each key here needs its own model. All trees are grown
together, level by level, so fitting takes a few hundred array operations rather than one step per node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Feature values within this tolerance are treated as equal.
MIN_GAP = 1e-9


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth across all trees. A node's children are ``child`` and ``child + 1``; -1 marks a leaf."""

    mean: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    def descend(
        self, nodes: np.ndarray, features: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        goes_right = features[rows, self.feature[nodes]] > self.threshold[nodes]
        return np.where(self.child[nodes] < 0, -1, self.child[nodes] + goes_right)


@dataclass(frozen=True)
class RandomForest:
    """A fitted random forest. ``gains`` holds each feature's total reduction in squared error across all trees."""

    levels: list[TreeLevel]
    gains: np.ndarray

    @property
    def trees(self) -> int:
        return len(self.levels[0].mean)

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes, rows = np.divmod(np.arange(self.trees * len(features)), len(features))
        sums = np.zeros(len(features))
        for level in self.levels:
            children = level.descend(nodes, features, rows)
            sums += np.bincount(rows, level.mean[nodes] * (children < 0), len(features))
            nodes = children[children >= 0]
            rows = rows[children >= 0]
        return sums / self.trees


def fit_forest(
    features: np.ndarray, target: np.ndarray, num_trees: int, seed: int
) -> RandomForest:
    """Grow regression trees to full depth on bootstrap samples, considering all features at every split."""
    rng = np.random.default_rng(seed)
    num_samples, num_features = features.shape
    bootstrap_counts = rng.multinomial(
        num_samples, np.full(num_samples, 1 / num_samples), num_trees
    )
    nodes, rows = np.nonzero(bootstrap_counts)
    weights = bootstrap_counts[nodes, rows].astype(float)
    shifted_target = (target - target[0])[rows]
    feature_values = np.ascontiguousarray(features[rows].T)
    min_gain = 1e-14 * shifted_target.var()

    # For each feature, the active sample indices sorted by node and then by feature value.
    order = _stable_sort_by_node(np.argsort(feature_values, axis=1), nodes)
    levels, gains = [], np.zeros(num_features)
    while order.shape[1]:
        active = order[0]
        node_weights = np.bincount(nodes[active], weights[active])
        mean = (
            np.bincount(nodes[active], (weights * shifted_target)[active])
            / node_weights
        )
        samples = (
            _take_along_rows(feature_values, order),
            weights.take(order),
            (weights * (shifted_target - mean[nodes])).take(order),
        )
        gain, feature, threshold = _find_best_splits(
            nodes[active], node_weights, *samples, rng
        )
        is_split = gain > min_gain
        gains += np.bincount(feature[is_split], gain[is_split], num_features)
        levels.append(
            TreeLevel(
                mean + target[0],
                feature,
                threshold,
                np.where(is_split, 2 * is_split.cumsum() - 2, -1),
            )
        )
        stays_active = is_split[nodes[active]]
        nodes[active] = levels[-1].descend(nodes[active], features, rows[active])
        order = _stable_sort_by_node(order.compress(stays_active, axis=1), nodes)
    return RandomForest(levels, gains)


def _take_along_rows(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Select ``columns`` from each row, like ``take_along_axis`` but at a third of the cost."""
    return matrix.take(columns + np.arange(len(matrix))[:, None] * matrix.shape[1])


def _stable_sort_by_node(order: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Stable-sort sample indices by node. Narrow integer dtypes enable a linear-time sort."""
    sort_keys = nodes.astype(np.min_scalar_type(max(nodes.max(), 0))).take(order)
    return _take_along_rows(order, np.argsort(sort_keys, axis=1, kind="stable"))


def _find_best_splits(
    nodes: np.ndarray,
    node_weights: np.ndarray,
    feature_values: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gain, feature and threshold of each node's best split. Ties between features are broken randomly."""
    weight_offset = (node_weights.cumsum() - node_weights)[nodes]
    total_weight = node_weights[nodes]
    jitter = 1 + 1e-9 * rng.random((len(feature_values), len(node_weights)))
    top_gain = np.zeros(len(nodes))
    top_feature = np.zeros(len(nodes), int)
    for feature in range(len(feature_values)):
        left_weight = weights[feature].cumsum() - weight_offset
        gain = (
            residuals[feature].cumsum() ** 2
            / np.maximum(left_weight * (total_weight - left_weight), 1)
            * jitter[feature].take(nodes)
        )
        gain[:-1] *= np.diff(feature_values[feature]) > MIN_GAP
        top_feature = np.maximum(top_feature, feature * (gain > top_gain))
        top_gain = np.maximum(top_gain, gain)
    # A node cannot be split after its last sample.
    top_gain *= total_weight * (np.diff(nodes, append=-1) == 0)
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    split_gain = np.maximum.reduceat(top_gain, starts)
    split_index = np.maximum.reduceat(
        np.arange(len(nodes)) * (top_gain == split_gain[nodes]), starts
    )
    split_feature = top_feature[split_index]
    next_index = np.minimum(split_index + 1, len(nodes) - 1)
    return (
        split_gain,
        split_feature,
        (
            feature_values[split_feature, split_index]
            + feature_values[split_feature, next_index]
        )
        / 2,
    )
