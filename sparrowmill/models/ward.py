"""Agglomerative clustering with Ward linkage for a few hundred weighted points."""

from __future__ import annotations

import numpy as np


def ward_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Repeatedly merge the two clusters that least increase the squared error, and return the final centroids."""
    means = points.astype(float)
    sizes = weights.astype(float)
    is_active = np.ones(len(means), bool)

    def compute_merge_costs(cluster: int) -> np.ndarray:
        costs = (
            sizes
            * sizes[cluster]
            / (sizes + sizes[cluster])
            * ((means - means[cluster]) ** 2).sum(axis=1)
        )
        costs[cluster] = np.inf
        return np.where(is_active, costs, np.inf)

    cost_matrix = np.array(
        [compute_merge_costs(cluster) for cluster in range(len(means))]
    )
    for _ in range(len(means) - num_clusters):
        target, source = pair = list(
            np.unravel_index(cost_matrix.argmin(), cost_matrix.shape)
        )
        means[target] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[target] += sizes[source]
        is_active[source] = False
        cost_matrix[source, :] = cost_matrix[:, source] = np.inf
        cost_matrix[target, :] = cost_matrix[:, target] = compute_merge_costs(target)
    return means[is_active]
