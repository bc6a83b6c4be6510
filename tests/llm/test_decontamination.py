import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparrowmill.llm import simhash
from sparrowmill.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlaps,
)
from sparrowmill.llm.queries import benchmark_contamination
from sparrowmill.llm.tables import SCHEMAS
from sparrowmill.llm.words import tokenize_alphanumeric
from sparrowmill.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_words,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
)
from tests.support import assert_rows_equal, read_table_rows

PROMPT = make_random_text(20, "prompt")
BENCHMARK_ITEMS = [
    make_random_text(length, length) for length in (5, 16, 38, 59, 400)
] + [f"{PROMPT} {make_random_text(5, -n)}" for n in range(1, 9)]


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["benchmark"])


def shingles_of(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("widths", [[5, 127], [9, 300]])
def test_packed_simhash_fingerprints_match_reference(monkeypatch, widths):
    monkeypatch.setattr(simhash, "WINDOWS_AT_ONCE", 200)
    words = tokenize_alphanumeric(pa.array([make_random_text(500, 0) + " again" * 400]))
    signs = (2 * np.unpackbits(words.values.view(np.uint8)).astype(int) - 1).reshape(
        -1, 64
    )
    signs *= (words.lengths > 3)[:, None]
    for width, actual in simhash.window_fingerprints(words, widths).items():
        expected = [
            np.packbits(signs[i : i + width].sum(axis=0) > 0).view(np.uint64)[0]
            for i in range(901 - width)
        ]
        assert actual.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 12, replace=False))
        for i in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for pairs in simhash.HammingIndex.of(fingerprints, radius).search(queries)
        for pair in zip(*pairs)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500])
def test_overlaps_and_similarities_match_brute_force(spark, part_bytes):
    passages = [
        *BENCHMARK_ITEMS[:6],
        BENCHMARK_ITEMS[2].upper().replace(" ", ",\n"),
        apply_random_edits(BENCHMARK_ITEMS[3], 1, 0),
        apply_random_edits(BENCHMARK_ITEMS[4], 5, 0),
        f"{BENCHMARK_ITEMS[1]} {make_random_text(9000, 1)} {BENCHMARK_ITEMS[3]}",
        " ".join(BENCHMARK_ITEMS[3].split()[4:]),
        " ".join(BENCHMARK_ITEMS[3].split()[:25]),
        " ".join(reversed(BENCHMARK_ITEMS[2].split())),
        PROMPT,
    ]
    texts = [
        BENCHMARK_ITEMS[2],
        *[
            f"{make_random_text(50, ('a', n))} {text} {make_random_text(50, ('b', n))}"
            for n, text in enumerate(passages)
        ],
    ]
    texts += [
        " ".join(BENCHMARK_ITEMS[2].split()[:19]),
        " ".join(BENCHMARK_ITEMS[2].split()[19:]),
    ]
    item_freq = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in shingles_of(item)
    )
    expected = []
    for doc_id, doc_shingles in enumerate(map(shingles_of, texts)):
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            weights = {
                shingle: math.log1p(len(BENCHMARK_ITEMS) / item_freq[shingle])
                for shingle in shingles_of(item)
            }
            if (
                similarity := sum(weights.get(shingle, 0) for shingle in doc_shingles)
                / sum(weights.values())
            ) >= 0.8:
                expected.append((doc_id, item_id, similarity))
    docs = documents(spark, make_document_rows(texts)).coalesce(1)
    benchmark = make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    overlaps = find_overlaps(docs, benchmark, OverlapSettings(part_bytes=part_bytes))
    assert_rows_equal(overlaps.select("doc_id", "item_id", "similarity"), expected)
    assert {doc_id for doc_id, *_ in expected} == set(range(12))
    assert_rows_equal(
        overlaps.where("doc_id IN (0, 3)").select("doc_id", "first_word"),
        [(0, 0), (3, 50)],
    )


def test_recall_with_word_substitutions_insertions_and_deletions(spark):
    rng = random.Random(0)
    items = [make_random_text(15 + i % 45, ("item", i)) for i in range(200)]
    texts, expected = [], set()
    for doc_id in range(2000):
        item_id = doc_id % len(items)
        words = items[item_id].split()
        item_shingles = shingles_of(items[item_id])
        for word in make_random_words(rng.randint(1, 3), ("edit", doc_id)):
            pos, (n_deleted, inserted) = rng.randrange(len(words)), rng.choice(
                [(1, [word]), (0, [word]), (1, [])]
            )
            words[pos : pos + n_deleted] = inserted
        texts.append(
            " ".join(
                [
                    make_random_text(30, ("a", doc_id)),
                    *words,
                    make_random_text(30, ("b", doc_id)),
                ]
            )
        )
        if 5 * len(item_shingles & shingles_of(texts[-1])) >= 4 * len(item_shingles):
            expected.add((doc_id, item_id))
    overlaps = find_overlaps(
        documents(spark, make_document_rows(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    actual = set(map(tuple, overlaps.select("doc_id", "item_id").collect()))
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 1000


def test_finds_all_items_after_span_insertion_substitution_or_truncation(spark):
    # The items and their corrupted copies are synthetic.
    items = [make_random_text(15 + i % 45, ("item", i)) for i in range(200)]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        words = item.split()
        item_shingles = shingles_of(item)
        n_words = len(words)
        for pos, n_deleted, n_inserted in [
            (n_words // 2, 0, n_words // 4),
            (n_words // 2, n_words // 8, n_words // 8),
            (-n_words // 7, 99, 0),
        ]:
            edited_words = [
                *words[:pos],
                *make_random_words(n_inserted, ("run", item_id)),
                *words[pos + n_deleted :],
            ]
            texts.append(
                " ".join(
                    [
                        make_random_text(30, ("a", len(texts))),
                        *edited_words,
                        make_random_text(30, ("b", len(texts))),
                    ]
                )
            )
            if 5 * (n_shared := len(item_shingles & shingles_of(texts[-1]))) >= 4 * len(
                item_shingles
            ):
                expected.append(
                    (len(texts) - 1, item_id, n_shared / len(item_shingles), 30)
                )
    overlaps = find_overlaps(
        documents(spark, make_document_rows(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert_rows_equal(
        overlaps.select("doc_id", "item_id", "similarity", "first_word"), expected
    )
    assert len(expected) > 500


def test_short_items_require_exact_token_sequence(spark):
    # These questions and texts are synthetic.
    items = [
        "Name the red planet",
        "blue whale",
        "Quokka",
        "哪个行星最大，为什么？",
        "?!",
    ]
    texts = [
        "So: NAME the red planet! Name the red planet",
        "name the red dwarf, the red planet",
        "quokkas are blue",
    ]
    texts += ["whale blue", "a quokka, a blue whale", "问：哪个行星最大，为什么？"]
    overlaps = find_overlaps(
        documents(spark, make_document_rows(texts)).coalesce(1),
        make_benchmark_df(spark, enumerate(items)),
    )
    expected = [(0, 0, 1.0, 1), (4, 1, 1.0, 3), (4, 2, 1.0, 1), (5, 3, 1.0, 1)]
    assert_rows_equal(
        overlaps.select("doc_id", "item_id", "similarity", "first_word"), expected
    )


def test_keeps_edge_case_rows_unless_contaminated(spark):
    benchmark = make_benchmark_df(
        spark,
        [
            (None, BENCHMARK_ITEMS[1]),
            (1, BENCHMARK_ITEMS[2]),
            (1, BENCHMARK_ITEMS[2]),
            (2, None),
            (3, ""),
            (4, "Solo"),
        ],
    )
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[1], None, None, None),
        *[(9009, BENCHMARK_ITEMS[2], "en", "web", 0)] * 2,
    ]
    docs = add_colliding_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    clean_docs = drop_contaminated(docs, add_colliding_columns(benchmark))
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select(docs.columns[:5]),
        [row for row in EDGE_CASE_ROWS if row[1] != "Solo"],
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == docs.count()
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    item_shingles = [
        shingles_of(text) for _, text in read_table_rows(medium_dir, "benchmark")
    ]
    shingles_by_doc = {
        doc_id: shingles_of(text)
        for doc_id, text, *_ in read_table_rows(medium_dir, "documents")
    }
    expected = {
        doc_id: any(len(item & doc) >= 0.8 * len(item) for item in item_shingles)
        for doc_id, doc in shingles_by_doc.items()
    }
    assert_rows_equal(
        benchmark_contamination(spark, medium_dir).select("doc_id", "contaminated"),
        expected.items(),
    )
    assert any(expected.values())
