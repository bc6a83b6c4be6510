"""Skip-gram word embeddings, with the model stored as a distributed table.

Spark's own Word2Vec reads the whole corpus on every pass and holds the whole model on one machine. However,
the objective depends only on word co-occurrence counts, so this module aggregates the corpus once into
weighted pairs and trains on those.

The pairs are partitioned by word and by context into a grid of tiles, which also reduces skew from very
frequent words. Each vector is replicated to the tiles that use it and trained there for several passes, then
its replicas are averaged. The pairs are never reshuffled, and no vector is collected or broadcast, so the
vocabulary size is unbounded. The grid depends only on the data and the settings, not on the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from sparrowmill.models.matrices import to_list_array, to_matrix
from sparrowmill.models.skip_gram import EmbeddingBlock, train_tile
from sparrowmill.operators.joins import lookup_join
from sparrowmill.session import run_concurrently
from sparrowmill.sources.scratch import checkpoint

# Every word has two vectors: one as a centre word and one as a context word.
ROLES = ("centre", "context")
COPY = "tile int, role string, id bigint, vector array<float>"
MIN_TILE_PAIRS, MAX_TILE_PAIRS = 20_000, 400_000
INITIAL_SPREAD = 0.08


@dataclass(frozen=True)
class SkipGramSettings:
    """Skip-gram hyperparameters. The step size starts at ``first_step`` and decays linearly with each pass."""

    dimensions: int = 100
    window: int = 5
    min_count: int = 3
    negatives: int = 20
    passes: int = 50
    passes_per_merge: int = 10
    first_step: float = 0.3
    min_tiles: int = 8
    seed: int = 42


def word_counts(sentences: DataFrame) -> DataFrame:
    words = sentences.select(explode("words").alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def cooccurrence_weights(sentences: DataFrame, window: int) -> DataFrame:
    """Return the co-occurrence ``weight`` of each pair of hashed centre and context words.

    Weights fall from ``window`` for adjacent words to 1 at the edge of the window, in proportion to the
    expected counts when a window size is sampled for each word.
    """
    offset = col("offset")
    return (
        sentences.select(transform("words", lambda word: xxhash64(word)).alias("ids"))
        .select("ids", posexplode("ids").alias("place", "centre"))
        .withColumn(
            "offset", explode(array_remove(sequence(lit(-window), lit(window)), 0))
        )
        .withColumn("context", get("ids", col("place") + offset))
        .dropna(subset="context")
        .groupBy(*ROLES)
        .agg(F.sum(window + 1 - F.abs(offset)).alias("weight"))
    )


def train_embeddings(
    sentences: DataFrame, settings: SkipGramSettings = SkipGramSettings()
) -> DataFrame:
    """Train on materialised ``words`` arrays and return (word, occurrences, embedding) for words meeting ``min_count``."""
    frequent_words = word_counts(sentences).where(
        col("occurrences") >= settings.min_count
    )
    vocabulary, pairs = run_concurrently(
        sentences.sparkSession,
        lambda: checkpoint(frequent_words.withColumn("id", xxhash64("word"))),
        lambda: checkpoint(cooccurrence_weights(sentences, settings.window)),
    )
    for role in ROLES:
        pairs = lookup_join(pairs, vocabulary.select(col("id").alias(role)), [role])
    grid_rows, grid_cols = _grid_shape(pairs.count(), settings.min_tiles)

    def get_tile_id(centre_col: str, context_col: str) -> Column:
        return (
            pmod(centre_col, lit(grid_rows)) * grid_cols
            + pmod(context_col, lit(grid_cols))
        ).cast("int")

    # Unlike a checkpoint, a cache preserves partitioning. Lost partitions are recomputed from the checkpoint.
    tiled_df = pairs.withColumn("tile", get_tile_id(*ROLES)).repartitionById(
        grid_rows * grid_cols, "tile"
    )
    pairs = tiled_df.sortWithinPartitions("tile", *ROLES).persist(
        StorageLevel.DISK_ONLY
    )
    pairs.count()
    tile_assignments = pairs.unpivot("tile", ROLES, "role", "id").distinct()
    copies = (
        vocabulary.select(explode(lit(list(ROLES))).alias("role"), "id")
        .withColumn("vector", _random_vector(settings))
        .join(tile_assignments, ["role", "id"], "left")
        .withColumn("tile", coalesce("tile", get_tile_id("id", "id")))
    )
    for start in range(0, settings.passes, settings.passes_per_merge):
        passes = range(start, min(start + settings.passes_per_merge, settings.passes))
        copies = checkpoint(
            _average_replicas(
                _train(pairs, copies, grid_rows * grid_cols, passes, settings),
                grid_rows * grid_cols,
            )
        )
    pairs.unpersist()
    centre_vectors = copies.where(col("is_first") & (col("role") == "centre"))
    return vocabulary.join(centre_vectors, "id").select(
        "word", "occurrences", col("vector").alias("embedding")
    )


def _grid_shape(pairs: int, min_tiles: int) -> tuple[int, int]:
    """Return a near-square grid shape whose tiles each fit in a task, with at least ``min_tiles`` given enough pairs."""
    num_tiles = max(
        math.ceil(pairs / MAX_TILE_PAIRS), min(min_tiles, pairs // MIN_TILE_PAIRS), 1
    )
    grid_rows = math.isqrt(num_tiles)
    return grid_rows, math.ceil(num_tiles / grid_rows)


def _random_vector(settings: SkipGramSettings) -> Column:
    def init_element(index: Column) -> Column:
        return (
            xxhash64(lit(settings.seed), "role", "id", index) * (INITIAL_SPREAD / 2**63)
        ).cast("float")

    return transform(sequence(lit(1), lit(settings.dimensions)), init_element)


def _train(
    pairs: DataFrame,
    copies: DataFrame,
    tiles: int,
    passes: range,
    settings: SkipGramSettings,
) -> DataFrame:
    """Train every tile and return each vector replica with its ``mass``, the total weight of its pairs in the tile."""
    step_sizes = [
        settings.first_step * (1 - pass_index / settings.passes)
        for pass_index in passes
    ]

    def train_group(key, tile_pairs, tile_copies):
        role_tables = [
            tile_copies.filter(pc.field("role") == role).sort_by("id") for role in ROLES
        ]
        indices = [
            pc.index_in(tile_pairs[role], table["id"])
            for role, table in zip(ROLES, role_tables)
        ]
        centre, context, weight = (
            column.to_numpy() for column in (*indices, tile_pairs["weight"])
        )
        centres, contexts = (
            to_matrix(table["vector"], np.float32) for table in role_tables
        )
        blocks = EmbeddingBlock(centres, centre, context, weight), EmbeddingBlock(
            contexts, context, centre, weight
        )
        rng = np.random.default_rng([settings.seed, passes.start, key[0].as_py()])
        train_tile(*blocks, settings.negatives, step_sizes, rng)
        trained = _with_vectors(
            pa.concat_tables(role_tables),
            np.vstack([block.vectors for block in blocks]),
        )
        return trained.append_column(
            "mass", [np.concatenate([block.mass for block in blocks]) + 1e-9]
        )

    copies_by_tile = (
        copies.select("tile", "role", "id", "vector")
        .repartitionById(tiles, "tile")
        .groupBy("tile")
    )
    return (
        pairs.groupBy("tile")
        .cogroup(copies_by_tile)
        .applyInArrow(train_group, f"{COPY}, mass double")
    )


def _average_replicas(copies: DataFrame, num_buckets: int) -> DataFrame:
    """Set each vector's replicas to their ``mass``-weighted mean and flag one as ``is_first``. Buckets are tile-sized."""

    def average_bucket(rows):
        rows = rows.sort_by([("id", "ascending"), ("tile", "ascending")])
        _, group_starts, group_ids = np.unique(
            rows["id"], return_index=True, return_inverse=True
        )
        mass = rows["mass"].to_numpy()
        weights = (mass / np.bincount(group_ids, mass)[group_ids]).astype(np.float32)
        means = np.add.reduceat(
            to_matrix(rows["vector"], np.float32) * weights[:, None], group_starts
        )
        averaged = _with_vectors(
            rows.select(["tile", "role", "id", "vector"]), means[group_ids]
        )
        return averaged.append_column(
            "is_first", [group_starts[group_ids] == np.arange(len(rows))]
        )

    return (
        copies.withColumn("bucket", pmod(F.hash("id"), lit(num_buckets)))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket", "role")
        .applyInArrow(average_bucket, f"{COPY}, is_first boolean")
    )


def _with_vectors(rows: pa.Table, vectors: np.ndarray) -> pa.Table:
    return rows.drop_columns("vector").append_column("vector", to_list_array(vectors))
