"""Nearest-neighbour search by cosine similarity over dense, non-zero vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    when,
)

from sparrowmill.models.matrices import to_list_array, to_matrix, normalise_rows
from sparrowmill.models.similarity import dense_scorer, top_entries
from sparrowmill.operators.neighbours import TRIAL_QUERIES, Ranking, find_neighbours
from sparrowmill.operators.ordering import top_n_per_group
from sparrowmill.operators.sampling import sample_rows
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import create_literal_df

DECIMALS = 12
BLOCK_ELEMENTS = 1 << 21
MAX_PIVOT_BYTES = 512 << 20
ROW_BATCH_SIZE = 256
DIRECTIONS = ("most", "least")


def find_most_and_least_similar(
    vectors: DataFrame, query_words: Sequence[str], k: int, decimals: int = 9
) -> DataFrame:
    """Return the exact ``k`` most and least similar other words in a (word, vector) table for a few query words.

    A query word without a vector gets one row of rank 0 per direction. The table is scanned twice and
    only each task's top candidates are shuffled.
    """
    query_vectors = dict(
        vectors.where(col("word").isin(*query_words)).select("word", "vector").collect()
    )
    schema = "query_word string, direction string, rank int, word string, cosine double"
    missing_rows = product(
        [word for word in query_words if word not in query_vectors],
        DIRECTIONS,
        [0],
        [None],
        [None],
    )
    missing_df = create_literal_df(vectors.sparkSession, missing_rows, schema)
    if not query_vectors:
        return missing_df
    query_matrix = normalise_rows(np.array(list(query_vectors.values())))

    def compute_cosines(batch):
        return to_list_array(normalise_rows(to_matrix(batch)) @ query_matrix.T)

    query_cosines = arrays_zip(
        lit(list(query_vectors)), arrow_udf(compute_cosines, "array<double>")("vector")
    )
    cosines_df = (
        vectors.select("word", inline(query_cosines).alias("query_word", "cosine"))
        .where(col("word") != col("query_word"))
        .withColumn("direction", explode(lit(list(DIRECTIONS))))
    )
    sort_key = F.round("cosine", decimals) * when(
        col("direction") == "most", -1
    ).otherwise(1)
    return missing_df.unionByName(
        top_n_per_group(cosines_df, ["query_word", "direction"], [sort_key, "word"], k)
    )


def approximate_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Find each vector's approximate nearest neighbours, with exact cosines; see ``find_neighbours`` for the schema.

    Randomly sampled pivots partition the space into cells, and each vector probes the cells of its nearest
    pivots. The number of probes is calibrated to reach the target ``recall`` against the exact neighbours of
    a few hundred sample queries. Regardless of that number, each vector is stored once as a query and
    once as a candidate, in blocks of ``tile_rows`` vectors (about 16 MB by default).
    """

    def find_matches(df: DataFrame, ranking: Ranking) -> DataFrame:
        num_vectors, dimensions = df.agg(count("*"), F.max(size("vector"))).first()
        df = df.withColumn("size", lit(1))
        num_cells = min(2 * math.isqrt(num_vectors), num_vectors)
        if not num_cells:
            return ranking.within_tiles(df.withColumn("tile", lit(0)))
        if 8 * num_cells * dimensions > MAX_PIVOT_BYTES:
            raise ValueError(
                f"{num_vectors} vectors need {num_cells} pivots, too many to send to every task"
            )
        sample_df = sample_rows(df, "item", num_cells + TRIAL_QUERIES, seed=0)
        sample = normalise_rows(
            to_matrix(sample_df.select("vector").toArrow()["vector"])
        ).astype(np.float32)
        pivots = df.sparkSession.sparkContext.broadcast(sample[-num_cells:])
        num_probes = _estimate_num_probes(
            df, pivots, sample[:TRIAL_QUERIES], ranking.count, recall
        )
        assigned_df = checkpoint(_with_cells(df, pivots, num_probes))
        return ranking.within_cells(
            assigned_df,
            tile_rows or math.ceil(BLOCK_ELEMENTS / (dimensions + num_probes)),
        )

    return find_neighbours(
        vectors, Ranking(dense_scorer, k + 1, DECIMALS), find_matches
    )


def _estimate_num_probes(
    df: DataFrame, pivots: Broadcast, queries: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall`` by finding the sample queries' exact neighbours in one scan."""

    def find_batch_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_rank = np.argsort(np.argsort(-queries @ pivots.value.T))
        for batch in batches:
            unit_vectors = normalise_rows(to_matrix(batch["vector"]))
            cosines = queries @ unit_vectors.T
            query, row = top_entries(
                cosines, k, np.full(len(queries), -np.inf), DECIMALS
            )
            cell = _nearest_pivots(unit_vectors[row], pivots.value, 1)[:, 0]
            yield pa.record_batch(
                {
                    "trial": query,
                    "cosine": cosines[query, row],
                    "away": cell_rank[query, cell],
                }
            )

    candidates_df = df.select("vector").mapInArrow(
        find_batch_candidates, "trial bigint, cosine double, away bigint"
    )
    neighbours_df = top_n_per_group(
        candidates_df, ["trial"], [desc("cosine"), "away"], k
    )
    return 1 + int(
        np.quantile(
            [row.away for row in neighbours_df.collect()], recall, method="higher"
        )
    )


def _nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest pivots, with the nearest first and the rest unordered."""
    batches = np.split(
        unit_vectors.astype(np.float32),
        range(ROW_BATCH_SIZE, len(unit_vectors), ROW_BATCH_SIZE),
    )
    return np.vstack(
        [
            np.argpartition(-batch @ pivots.T, (0, k - 1))[:, :k].copy()
            for batch in batches
        ]
    )


def _with_cells(df: DataFrame, pivots: Broadcast, num_probes: int) -> DataFrame:
    def find_nearest_cells(vectors):
        return to_list_array(
            _nearest_pivots(
                normalise_rows(to_matrix(vectors)), pivots.value, num_probes
            )
        )

    return df.withColumn(
        "cells", arrow_udf(find_nearest_cells, "array<bigint>")("vector")
    )
