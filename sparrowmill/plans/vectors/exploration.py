"""Similarity search and 2D projection for pre-trained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

from sparrowmill.operators.components import principal_components
from sparrowmill.operators.dense_search import (
    DECIMALS,
    approximate_neighbours,
    find_most_and_least_similar,
)
from sparrowmill.operators.neighbours import neighbour_rows
from sparrowmill.plans.vectors.loading import parse_vectors
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import read_for_parsing

NUM_NEIGHBOURS = 10
# The words whose neighbours are reported.
QUERY_WORDS = ("computer", "car", "god", "baseball", "president", "vigüela")


def _load_nonzero_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load (word, vector) rows, dropping zero vectors because their cosine similarity is undefined."""
    vectors = parse_vectors(read_for_parsing(spark, data_dir, "vector_lines"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return checkpoint(
        vectors.where(is_nonzero).select("word", col("embedding").alias("vector"))
    )


def project_words_2d(vectors: DataFrame) -> DataFrame:
    """Project a materialized (word, vector) DataFrame onto its first two principal components."""
    return principal_components(vectors, col("vector"), ["x", "y"]).select(
        "word", "x", "y"
    )


def word_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least similar words for each query word, using exact search."""
    return find_most_and_least_similar(
        _load_nonzero_vectors(spark, data_dir), QUERY_WORDS, NUM_NEIGHBOURS
    )


def word_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for every word, avoiding an all-pairs comparison."""
    neighbours = neighbour_rows(
        approximate_neighbours(_load_nonzero_vectors(spark, data_dir), NUM_NEIGHBOURS)
    )
    cosine = F.round("similarity", DECIMALS).alias("cosine")
    return neighbours.select(
        "word", "rank", col("match.word").alias("neighbour"), cosine
    )


def word_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all nonzero word vectors to 2D for visualization."""
    return project_words_2d(_load_nonzero_vectors(spark, data_dir))
