"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from sparrowmill.operators.joins import lookup_join
from sparrowmill.sources.scratch import checkpoint


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to a smaller one, given an edge list of two id columns.

    A component is identified by its smallest node. In each iteration, a node takes its smallest neighbour as its
    parent, moves its other edges to that parent and pointer-jumps to its grandparent, so paths shrink geometrically.
    No step collects all edges of a node or all nodes of a component in one place.
    """
    edges = _canonicalize_edges(raw_edges, *raw_edges.columns)
    while True:
        parents = checkpoint(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        joined = lookup_join(edges, parents, ["node"])
        joined = lookup_join(
            joined, parents.toDF("neighbour", "beyond"), ["neighbour"], "left"
        )
        is_parent_edge = col("neighbour") == col("parent")
        if joined.where(~is_parent_edge | col("beyond").isNotNull()).count() == 0:
            return parents.toDF("node", "component")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _canonicalize_edges(joined, new_src, coalesce("beyond", "neighbour"))


def with_component_id(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` from the output of ``connected_components``, defaulting to the row's own id."""
    labelled = lookup_join(
        df, components.toDF(id_column, "component_id"), [id_column], "left"
    )
    return labelled.withColumn("component_id", coalesce("component_id", id_column))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute components of nodes ``0 .. num_nodes - 1`` within a task, so it need not emit its local edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _canonicalize_edges(
    raw_edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    edges = raw_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    return checkpoint(edges.where("node != neighbour").distinct())
