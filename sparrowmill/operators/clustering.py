"""Ward-style clustering of low-dimensional points in a few passes over the data.

Ward's method compares all pairs of points. To avoid that, Spark first aggregates the points into grid cells,
the few hundred weighted cells are agglomerated, and the resulting centroids are refined by k-means iterations
over all points. There is no sampling or randomness, so the clusters don't depend on the file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    explode,
    expr,
    floor,
    lit,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from sparrowmill.functions.arrays import double_array, double_literal
from sparrowmill.models.ward import ward_centres
from sparrowmill.operators.grouping import lookup_group_constants
from sparrowmill.sources.scratch import checkpoint

MAX_CELLS = 600
GRID_LEVELS = 16
REFINEMENT_ITERATIONS = 3
# Coordinates are compared at this precision to mask floating-point differences caused by summation order.
DECIMALS = 10
VARIANCE_TOLERANCE = (10.0**-DECIMALS / 2) ** 2


def cluster_points(
    df: DataFrame, coordinate_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster_id``, the ``cluster_size`` and each row's ``distance`` to its centroid.

    No cluster is empty, and there are fewer than ``num_clusters`` only if there are fewer distinct points.
    """
    axes = [f"_axis_{i}" for i in range(len(coordinate_cols))]
    points = checkpoint(
        df.withColumns(
            {axis: F.round(name, DECIMALS) for axis, name in zip(axes, coordinate_cols)}
        )
    )
    cells = _summarise_groups(points, axes, _finest_grid_cell(points, axes))
    if cells:
        centroids = ward_centres(
            _group_means(cells), np.array([cell.size for cell in cells]), num_clusters
        )
        assignment, clusters = _refine_centroids(points, axes, centroids, num_clusters)
    else:
        assignment, clusters = lit(0), []

    labelled_df = points.withColumn("_label", assignment)
    stats = {(row.label,): {"id": i, **row.asDict()} for i, row in enumerate(clusters)}
    cluster = lookup_group_constants(
        labelled_df,
        ["_label"],
        stats,
        "struct<id: int, size: bigint, mean: array<double>>",
    )
    squared_distance = _squared_distance(
        axes, [f"_cluster.mean[{i}]" for i in range(len(axes))]
    )
    return labelled_df.withColumn("_cluster", cluster).select(
        *df.columns,
        col("_cluster.id").alias("cluster_id"),
        col("_cluster.size").alias("cluster_size"),
        sqrt(squared_distance).alias("distance"),
    )


def _finest_grid_cell(points: DataFrame, axes: Sequence[str]) -> Column:
    """Return each point's cell ID in the finest candidate grid with at most MAX_CELLS occupied cells."""
    spans = points.agg(*[F.max(axis) - F.min(axis) for axis in axes]).first()
    max_span = round(max(span or 0.0 for span in spans), DECIMALS) or 1.0

    def get_cell_id(width: Column | float) -> Column:
        return xxhash64(*[floor(col(axis) / width) for axis in axes])

    # A theta sketch is exact up to several thousand distinct cells and uses bounded memory beyond that.
    counts_df = (
        points.withColumn(
            "_width",
            explode(
                double_array(max_span / 1.5**level for level in range(GRID_LEVELS))
            ),
        )
        .groupBy("_width")
        .agg(theta_sketch_estimate(theta_sketch_agg(get_cell_id(col("_width")))))
    )
    return get_cell_id(
        min(
            (width for width, count in counts_df.collect() if count <= MAX_CELLS),
            default=max_span,
        )
    )


def _refine_centroids(
    points: DataFrame, axes: Sequence[str], centroids: np.ndarray, num_clusters: int
) -> tuple[Column, list[Row]]:
    """Run k-means iterations, splitting the cluster with the largest squared error while there are too few."""
    for iteration in range(1, REFINEMENT_ITERATIONS + 2 * num_clusters):
        distances = array(
            *[
                _squared_distance(axes, list(map(double_literal, centroid)))
                for centroid in centroids
            ]
        )
        assignment = array_position(distances, array_min(distances))
        clusters = _summarise_groups(points, axes, assignment)
        centroids = _group_means(clusters)
        worst_cluster = max(
            clusters, key=lambda cluster: cluster.size * cluster.variance
        )
        if (
            len(clusters) < num_clusters
            and worst_cluster.size * worst_cluster.variance > VARIANCE_TOLERANCE
        ):
            bounds_df = points.where(assignment == worst_cluster.label).agg(
                F.min(array(*axes)), F.max(array(*axes))
            )
            centroids = np.vstack(
                [
                    np.delete(centroids, clusters.index(worst_cluster), axis=0),
                    *bounds_df.first(),
                ]
            )
        elif iteration >= REFINEMENT_ITERATIONS:
            break
    return assignment, clusters


def _summarise_groups(
    points: DataFrame, axes: Sequence[str], label: Column
) -> list[Row]:
    """Collect the size, mean and variance of each grid cell or cluster, sorted by mean."""
    stats_df = points.groupBy(label.alias("label")).agg(
        F.count("*").alias("size"),
        array(*map(avg, axes)).alias("mean"),
        expr(" + ".join(f"var_pop({axis})" for axis in axes)).alias("variance"),
    )
    return sorted(
        stats_df.collect(), key=lambda group: np.round(group.mean, DECIMALS).tolist()
    )


def _group_means(groups: list[Row]) -> np.ndarray:
    return np.array([group.mean for group in groups]).round(DECIMALS + 2)


def _squared_distance(axes: Sequence[str], centroid: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"pow({axis} - {coordinate}, 2)" for axis, coordinate in zip(axes, centroid)
        )
    )
