"""Test the word vector queries against NumPy reference implementations."""

import numpy as np
import pytest

from sparrowmill.operators.dense_search import approximate_neighbours
from sparrowmill.plans.vectors.exploration import word_map_2d, word_neighbours_approx
from sparrowmill.plans.vectors.sql import WORD_VECTORS_LOAD
from tests.brute_force import principal_coordinates
from tests.support import assert_rows_equal, to_sorted_rows, fetch_sql_rows


def load_nonzero_vectors(data_dir):
    return {
        word: vector
        for word, _, vector in fetch_sql_rows(data_dir, WORD_VECTORS_LOAD)
        if any(vector)
    }


def compute_recall_at_10(rows, vectors):
    index = {word: i for i, word in enumerate(vectors)}
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T - 3 * np.eye(len(matrix))
    top_10_cutoffs = np.sort(cosines)[:, -10]
    assert len({(word, neighbour) for word, _, neighbour, _ in rows}) == len(rows)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row[0], -round(row[3], 12), row[2])
    )
    assert all(
        abs(cosine - cosines[index[word], index[neighbour]]) < 1e-9
        for word, _, neighbour, cosine in rows
    )
    return sum(
        cosine >= top_10_cutoffs[index[word]] - 1e-9 for word, _, _, cosine in rows
    ) / (10 * len(vectors))


def test_approximate_neighbour_recall_with_edge_case_vectors(spark, mixed_dir):
    assert (
        compute_recall_at_10(
            to_sorted_rows(word_neighbours_approx(spark, mixed_dir)),
            load_nonzero_vectors(mixed_dir),
        )
        >= 0.8
    )


def test_word_map_2d_matches_numpy_pca(spark, mixed_dir):
    vectors = load_nonzero_vectors(mixed_dir)
    points = principal_coordinates(np.array(list(vectors.values())), 2)
    assert_rows_equal(
        word_map_2d(spark, mixed_dir),
        [(word, *point) for word, point in zip(vectors, points)],
    )
