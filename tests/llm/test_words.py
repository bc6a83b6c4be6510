import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparrowmill.llm.batches import iter_groups, chunk_by_bytes
from sparrowmill.llm.components import connected_components, local_connected_components
from sparrowmill.llm.words import (
    tokenize_whitespace,
    tokenize_alphanumeric,
    build_shingles,
)
from sparrowmill.sources.tables import create_literal_df
from tests.llm.corpus import reference_connected_components, words_of
from tests.support import assert_rows_equal

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé \t\n\x00\x1c\u00a0😀", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = build_shingles(tokenize_whitespace(pa.array(texts, pa.string())), width)
    pairs = set()
    for index, words in enumerate(map(words_of, texts)):
        shingles = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs.update(zip(shingles, hashes[index].tolist(), strict=True))
        assert hashes.distinct().sizes[index] == len(set(shingles))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * offset + "b" + "a" * (40 - offset) for offset in range(41)] + [
        "a" * length for length in range(1, 42)
    ]
    assert len(set(tokenize_whitespace(pa.array([" ".join(words)])).values)) == len(
        words
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    tokens = tokenize_alphanumeric(
        pa.array(["«Élan», VITAL!\u00a042", "élan vital 42"])
    )
    assert tokens[0].tolist() == tokens[1].tolist()


def test_chunk_by_bytes_covers_all_texts():
    texts = pa.array(["abc", None, "x" * 50, "", "de"])
    assert [texts[chunk].to_pylist() for chunk in chunk_by_bytes(texts, 8)] == [
        ["abc", None, "x" * 50],
        ["", "de"],
    ]


def test_iter_groups_merges_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [2, 2], [2, 3, 4])
    ]
    assert [group["key"].to_pylist() for group in iter_groups(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2],
        [3],
        [4],
    ]


def test_connected_components_handles_shuffled_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (45, 45),
        (46, 47),
        (47, 46),
    ]
    expected = reference_connected_components(range(100), edges)
    components_df = connected_components(
        create_literal_df(spark, [*edges, (None, 48)], "one long, other long")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
    assert local_connected_components(100, *np.array(edges).T).tolist() == list(
        expected.values()
    )
