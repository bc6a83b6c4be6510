"""Cluster near-duplicate embeddings using a product-quantised index and exact cosine verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to one inverted list and queries the lists
it probes. The comparisons for a list are split into tiles of bounded size, so a skewed list is spread over many tasks.
Pairs are never materialised as rows: a tile emits each vector's link count and the minimum id in its local component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sparrowmill.llm.batches import iter_groups, pack_rows, unpack_rows
from sparrowmill.llm.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from sparrowmill.llm.quantiser import Quantiser, l2_normalise, normalise_and_pad
from sparrowmill.llm.ragged import RaggedArray
from sparrowmill.operators.joins import lookup_join
from sparrowmill.session import get_task_count
from sparrowmill.sources.scratch import checkpoint, checkpoint_to_parquet
from sparrowmill.sources.tables import create_literal_df

SEARCH_RESULT_SCHEMA = "serial long, vec_id long, reaches long, links long"
ROUNDING_TOLERANCE = 1e-4
VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the inverted index, which is trained on at most ``sample_rows`` vectors.

    All vectors are indexed, about ``list_rows`` per list. The number of probes is tuned to reach ``recall`` on trial
    pairs exactly at the threshold; closer pairs have higher recall. A tile holds about ``block_rows`` indexed vectors
    and as many query vectors.
    """

    sample_rows: int = 32_768
    list_rows: int = 256
    recall: float = 0.99
    block_rows: int = 2048


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster (vec_id, embedding) rows and return vec_id, n_links, component_id and kept for each.

    Two rows are linked if the index finds the pair and their double-precision cosine similarity is at least
    ``threshold``. Identical vectors, including duplicate rows, are always linked. ``n_links`` is the row's link count,
    ``component_id`` is the minimum id in its connected component, and ``kept`` marks the row with that id.

    Vectors of different dimensions are never linked. Null, empty and zero vectors have no links, nor do vectors with
    a null or non-finite element. A row with a null id has no links and is kept. Rows with the same id belong to the
    same component. Empty input returns no rows; other columns are ignored.
    """
    digest = struct(
        xxhash64("embedding").alias("low"), xxhash64(lit(1), "embedding").alias("high")
    )
    hashed = vectors.select(
        "vec_id", "embedding", when(_is_valid_embedding(), digest).alias("digest")
    )
    groups = hashed.where(isnotnull("digest")).groupBy("digest")
    deduped = groups.agg(F.min("vec_id"), first("embedding"), F.count("*")).toDF(
        "digest", *hashed.columns[:2], "rows"
    )
    distinct = checkpoint_to_parquet(
        deduped.withColumn("serial", monotonically_increasing_id()), "vectors"
    )

    dim_counts = (
        distinct.groupBy(size("embedding")).count().where("count > 1").collect()
    )
    matches_by_dim = [
        _search_similar_vectors(
            distinct.where(size("embedding") == dim).drop("digest"),
            count,
            threshold,
            settings,
        )
        for dim, count in dim_counts
    ]
    matches = checkpoint(
        reduce(
            DataFrame.union,
            matches_by_dim,
            create_literal_df(vectors.sparkSession, [], SEARCH_RESULT_SCHEMA),
        )
    )
    link_counts = distinct.join(
        matches.groupBy("serial").agg(F.sum("links").alias("links")), "serial", "left"
    ).select(
        "digest",
        col("vec_id").alias("original"),
        (zeroifnull("links") + col("rows") - 1).alias("n_links"),
    )
    linked = checkpoint(
        lookup_join(
            hashed.drop("embedding"), checkpoint(link_counts), ["digest"], "left"
        ).drop("digest")
    )
    components = connected_components(
        linked.select("vec_id", "original").union(matches.select("vec_id", "reaches"))
    )
    return with_component_id(linked, components, "vec_id").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        isnotnull("vec_id") & all_finite & exists("embedding", lambda value: value != 0)
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _search_similar_vectors(
    vectors: DataFrame, count: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Index ``count`` distinct vectors of the same dimension and return the per-tile search results."""
    sample_key = xxhash64("embedding")
    sampled = vectors.where(
        pmod(sample_key, lit(count)) < 2 * settings.sample_rows
    ).orderBy(sample_key)
    sample = normalise_and_pad(
        _to_matrix(
            sampled.select("embedding")
            .limit(settings.sample_rows)
            .toArrow()["embedding"]
        )
    )
    quantiser = Quantiser.fit(
        sample, math.ceil(count / settings.list_rows), threshold, settings.recall
    )
    schema = f"{vectors.schema.toDDL()}, lists array<long>, codes binary, error float"
    indexed = checkpoint_to_parquet(
        vectors.mapInArrow(partial(_index_vectors, quantiser), schema), "vector-index"
    )
    tiled = _assign_tiles(indexed, settings.block_rows).repartition(
        get_task_count(vectors.sparkSession), "tile"
    )
    return tiled.sortWithinPartitions("tile").mapInArrow(
        partial(_search_tiles, quantiser, threshold), SEARCH_RESULT_SCHEMA
    )


def _index_vectors(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), VECTOR_BATCH_SIZE):
            rows = batch[start : start + VECTOR_BATCH_SIZE]
            vectors = normalise_and_pad(_to_matrix(rows["embedding"]))
            list_ids = quantiser.nearest_lists(vectors)
            codes, errors = quantiser.encode(
                vectors - quantiser.centres(list_ids[:, 0])
            )
            probes = RaggedArray.of_sizes(
                list_ids.ravel(), np.full(len(list_ids), list_ids.shape[1])
            ).to_arrow()
            yield pa.record_batch(
                [*rows.columns, probes, pack_rows(codes), errors],
                [*rows.column_names, "lists", "codes", "error"],
            )


def _assign_tiles(indexed: DataFrame, block_rows: int) -> DataFrame:
    """Split each list's indexed and query vectors into blocks, with one tile per (indexed, query) block pair."""
    probes = indexed.select("*", posexplode("lists").alias("probe", "list"))
    block_counts = probes.groupBy("list").agg(
        ceil(count_if(col("probe") == 0) / block_rows).alias("filed_blocks"),
        ceil(F.count("*") / block_rows).alias("visitor_blocks"),
    )
    skewed_lists = checkpoint(
        block_counts.where("visitor_blocks > 1 AND filed_blocks > 0")
    )
    with_counts = lookup_join(probes, skewed_lists, ["list"], "left").fillna(
        1, ["filed_blocks", "visitor_blocks"]
    )
    roles = when(col("probe") == 0, lit([False, True])).otherwise(lit([False]))
    is_indexed = col("is_filed")

    def select_by_role(if_indexed: Column | str, if_query: Column | str) -> Column:
        return call_function("if", is_indexed, if_indexed, if_query)

    block_id = pmod(
        xxhash64("serial"), select_by_role("filed_blocks", "visitor_blocks")
    )
    other_block_ids = sequence(
        lit(0).cast("long"), select_by_role("visitor_blocks", "filed_blocks") - 1
    )
    replicated = with_counts.withColumn("is_filed", explode(roles)).withColumn(
        "other", explode(other_block_ids)
    )
    tile_id = xxhash64(
        "list", select_by_role(block_id, "other"), select_by_role("other", block_id)
    )
    index_cols = [
        when(is_indexed, col(name)).alias(name) for name in ("lists", "codes", "error")
    ]
    common_cols = ["list", "is_filed", "serial", "vec_id", "rows", "embedding"]
    return replicated.select(
        tile_id.alias("tile"), *common_cols, col("lists")[0].alias("home"), *index_cols
    )


def _search_tiles(
    quantiser: Quantiser, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        tile = tile.sort_by("is_filed")
        num_queries = len(tile) - pc.sum(tile["is_filed"]).as_py()
        if 0 < num_queries < len(tile):
            left, right = _candidates(
                quantiser, threshold, tile[num_queries:], tile[:num_queries]
            )
            is_match = (
                _cosine_similarities(
                    l2_normalise(_to_matrix(tile["embedding"])),
                    left + num_queries,
                    right,
                )
                >= threshold
            )
            yield _summarise_tile_edges(
                tile, left[is_match] + num_queries, right[is_match]
            )


def _candidates(
    quantiser: Quantiser, threshold: float, indexed: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of (indexed, query) pairs that could match, based on their quantised distance.

    The stored quantisation error bounds the distance error, so this filter has no false negatives. If two vectors
    probe each other's lists, the pair is emitted only when the query has the lower serial.
    """
    residuals = normalise_and_pad(_to_matrix(queries["embedding"])) - quantiser.centres(
        indexed["list"][0].as_py()
    )
    distances = quantiser.squared_distances(
        residuals, unpack_rows(indexed["codes"], np.uint8)
    )
    radius = math.sqrt(2 - 2 * threshold) + indexed["error"].to_numpy()
    left, right = np.nonzero(
        distances <= np.square(radius)[:, None] + ROUNDING_TOLERANCE
    )
    query_list_ids = queries["home"].to_numpy()[right]
    is_mutual = np.zeros(len(left), bool)
    for probed_list_ids in _to_matrix(indexed["lists"]).T:
        is_mutual |= probed_list_ids[left] == query_list_ids
    should_emit = ~is_mutual | (
        queries["serial"].to_numpy()[right] < indexed["serial"].to_numpy()[left]
    )
    return left[should_emit], right[should_emit]


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    for start in range(0, len(left), VECTOR_BATCH_SIZE):
        pairs = slice(start, start + VECTOR_BATCH_SIZE)
        similarities[pairs] = np.vecdot(vectors[left[pairs]], vectors[right[pairs]])
    return similarities


def _summarise_tile_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each matched vector's count of linked rows and the minimum id in its tile-local component."""
    ids, nodes = np.unique(tile["vec_id"].to_numpy(), return_inverse=True)
    row_counts = tile["rows"].to_numpy()
    link_counts = np.bincount(left, row_counts[right], len(tile)) + np.bincount(
        right, row_counts[left], len(tile)
    )
    component_ids = ids[
        local_connected_components(len(ids), nodes[left], nodes[right])[nodes]
    ]
    columns = {
        "serial": tile["serial"].to_numpy(),
        "vec_id": ids[nodes],
        "reaches": component_ids,
    }
    return pa.record_batch({**columns, "links": link_counts.astype(np.int64)}).filter(
        link_counts > 0
    )
