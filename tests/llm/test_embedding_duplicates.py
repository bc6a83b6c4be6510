import math

import numpy as np
import pytest

from sparrowmill.llm import sql
from sparrowmill.llm.embedding_duplicates import (
    IndexSettings,
    cluster_duplicate_embeddings,
)
from sparrowmill.llm.quantiser import Quantiser, l2_normalise, normalise_and_pad
from sparrowmill.llm.queries import near_duplicate_embeddings
from sparrowmill.sources.tables import create_literal_df
from tests.llm.corpus import reference_connected_components, add_colliding_columns
from tests.support import assert_matches_sql, assert_rows_equal, to_pandas


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<float>")


def make_near_duplicate_vectors(n_pairs, cluster_size):
    """Generate pairs with cosine similarities on both sides of 0.95, plus a dense cluster around one vector."""
    rng = np.random.default_rng(0)
    bases = rng.normal(size=(n_pairs, 64))
    perturbed = [
        bases + 0.3 * rng.normal(size=bases.shape),
        bases[0] + 0.2 * rng.normal(size=(cluster_size, 64)),
    ]
    return rng.permutation(np.vstack([3 * bases, *perturbed])).astype(np.float32)


def reference_adjacency_matrix(vectors):
    return (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_recall_against_brute_force_near_threshold(spark):
    vectors = make_near_duplicate_vectors(2000, 0)
    clusters = cluster_duplicate_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        0.95,
        IndexSettings(1500, 16),
    )
    degrees = to_pandas(clusters).sort_values("vec_id").n_links.to_numpy()
    exact_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= exact_degrees).all() and 1000 < exact_degrees.sum() < 4000
    assert degrees.sum() >= 0.97 * exact_degrees.sum()


def test_counts_each_edge_once_when_dense_cluster_spans_blocks(spark):
    vectors = make_near_duplicate_vectors(100, 150)
    adjacency = reference_adjacency_matrix(vectors)
    settings = IndexSettings(list_rows=40, recall=1.0, block_rows=32)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    clusters = cluster_duplicate_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), 0.95, settings
    )
    assert_rows_equal(
        clusters,
        [
            (node, int(adjacency[node].sum()), root, node == root)
            for node, root in roots.items()
        ],
    )


def test_approximate_distances_are_within_quantisation_error():
    vectors = normalise_and_pad(make_near_duplicate_vectors(500, 0))
    quantiser = Quantiser.fit(vectors, lists=1, threshold=0.95, recall=0.9)
    residuals = vectors - quantiser.centres(0)
    codes, errors = quantiser.encode(residuals)
    approximate = np.sqrt(
        np.maximum(quantiser.squared_distances(residuals[:50], codes), 0)
    )
    exact = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert (
        codes.shape == (1000, 16)
        and (np.abs(approximate - exact) <= errors[:, None] + 1e-4).all()
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (21, [3e38, 1e37]),
        (22, [1.0, 0.0]),
        (22, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (23, [0.0, 1.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [1e-40, 0.0, 0.0]),
        (40, [1.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
        (None, 0, None, True),
    ]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        *[(vec_id, 0, vec_id, True) for vec_id in [23, 40, *range(12)]],
    ]
    assert_rows_equal(
        cluster_duplicate_embeddings(
            add_colliding_columns(make_embeddings_df(spark, rows))
        ),
        expected,
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        near_duplicate_embeddings(spark, small_dir),
        small_dir,
        sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5])]])
def test_too_few_vectors_to_index(spark, rows):
    assert_rows_equal(
        cluster_duplicate_embeddings(make_embeddings_df(spark, rows)),
        [(vec_id, 0, vec_id, True) for vec_id, _ in rows],
    )
