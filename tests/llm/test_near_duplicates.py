from itertools import combinations

import numpy as np
import pytest

from sparrowmill.llm import hyperminhash, sql
from sparrowmill.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sparrowmill.llm.queries import near_duplicate_documents
from sparrowmill.llm.ragged import RaggedArray
from sparrowmill.llm.shingle_tiles import SimilaritySettings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_connected_components,
    documents,
    apply_random_edits,
    make_random_words,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows_equal


def build_sketches(hashes):
    return hyperminhash.sketch(
        RaggedArray.of_sizes(hashes.ravel(), [hashes.shape[1]] * len(hashes)).distinct()
    )


def reference_duplicate_clusters(texts, width):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if 0 < 80 * len(left | right) <= 100 * len(left & right)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


def make_edge_case_texts():
    base_text = make_random_text(100, "hub")
    shared_prefix = make_random_text(60, "passage")
    chain_words = make_random_words(200, "chain")
    boundary_words = make_random_words(11, 0)
    return [
        *[
            apply_random_edits(base_text, 3 + number % 5, number)
            for number in range(70)
        ],
        base_text,
        *[
            f"{shared_prefix} {make_random_text(6 + number % 12, number)}"
            for number in range(60)
        ],
        *[
            " ".join(chain_words[start : start + 100])
            for start in (50, 0, 90, 20, 70, 10, 40, 80, 30, 60)
        ],
        *[
            " ".join(words)
            for words in (
                boundary_words[:-1],
                boundary_words[1:],
                boundary_words[2:] + ["else"],
            )
        ],
        *[
            "Same  TEXT\nhere",
            "same text here",
            "one",
            "ONE",
            "É",
            "é",
            "",
            "",
            None,
            " ",
        ]
        * 2,
    ]


@pytest.mark.parametrize("size", [10, 200, 5000])
def test_sets_at_threshold_share_lsh_band_and_have_accurate_jaccard_estimates(size):
    hashes = np.random.default_rng(size).integers(
        1 << 64, size=(500, size), dtype=np.uint64
    )
    left = build_sketches(hashes[:, size // 10 :])
    right = build_sketches(hashes[:, : -size // 10])
    matches, filled = hyperminhash.count_matches(left, right)
    assert (matches / filled).mean() == pytest.approx(0.8, abs=0.01)
    assert ((matches + 1) / filled).min() > SimilaritySettings().lowest_estimate
    assert (
        (hyperminhash.band_keys(left) == hyperminhash.band_keys(right))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("size", [300, 3000])
def test_expected_collisions_predicts_matches_between_disjoint_sets(size):
    registers = build_sketches(
        np.random.default_rng(size).integers(1 << 64, size=(400, size), dtype=np.uint64)
    )
    left, right = np.triu_indices(len(registers), 1)
    matches, _ = hyperminhash.count_matches(registers[left], registers[right])
    assert hyperminhash.expected_collisions(np.array([size]), np.array([size]))[
        0
    ] == pytest.approx(matches.mean(), rel=0.1)


@pytest.mark.parametrize("width, block_rows", [(2, 1024), (2, 4), (5, 16)])
def test_clusters_match_brute_force_for_any_tile_size(spark, width, block_rows):
    texts = make_edge_case_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, make_document_rows(texts)),
        SimilaritySettings(width),
        block_rows,
    )
    assert_rows_equal(
        clusters_df.drop("digest"), reference_duplicate_clusters(texts, width)
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_case_rows(spark):
    long_near_duplicate = (
        9100,
        apply_random_edits(EDGE_CASE_ROWS[4][1], 100, 0),
        "en",
        "web",
        0,
    )
    null_id_duplicate = (None, EDGE_CASE_ROWS[7][1], "en", "web", 0)
    docs = add_colliding_columns(
        documents(spark, [*EDGE_CASE_ROWS, long_near_duplicate, null_id_duplicate])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select(docs.columns[:5]), {*EDGE_CASE_ROWS, null_id_duplicate}
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, medium_dir),
        medium_dir,
        sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
