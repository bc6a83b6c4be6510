"""Test the book jobs against pure Python reference implementations."""

import math
import re
from collections import Counter
from decimal import Decimal
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pytest

from sparrowmill.operators import embeddings
from sparrowmill.operators.embeddings import SkipGramSettings, train_embeddings
from sparrowmill.plans.books import count_models, words
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.tables import create_literal_df, read_table
from tests.brute_force import CharacterModel, extract_page_paragraphs
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    to_sorted_rows,
    read_table_rows,
    create_table_df,
)


class ReferenceBookCorpus:
    """Pure Python reference corpus built from the HTML books."""

    def __init__(self, data_dir):
        files = read_table_rows(data_dir, "book_files")
        self.paragraphs = {
            file_id: extract_page_paragraphs(content)
            for file_id, _, file_format, content in files
            if file_format == "html"
        }
        self.whole = {
            file_id: "".join(f"{text} " for text in paragraphs).lower()
            for file_id, paragraphs in self.paragraphs.items()
        }
        split_offsets = {
            file_id: max(len(text) - 100 * math.ceil(len(text) / 1000), 0)
            for file_id, text in self.whole.items()
        }
        self.training = {
            file_id: text[: split_offsets[file_id]]
            for file_id, text in self.whole.items()
        }
        self.validation = {
            file_id: text[split_offsets[file_id] :]
            for file_id, text in self.whole.items()
        }
        self.counts = Counter("".join(self.whole.values()))
        self.symbols = "".join(sorted(self.counts))

    def ids(self, text, min_length=0):
        return [0] * (min_length - len(text)) + [
            self.symbols.find(symbol) + 1 for symbol in text
        ]

    def model(self, context_length):
        return CharacterModel(self.training.values(), self.symbols, context_length)


@pytest.fixture(scope="module")
def shelf(mixed_dir):
    return ReferenceBookCorpus(mixed_dir)


def test_perplexity_and_saved_model_reuse(
    spark, mixed_dir, shelf, out_dir, monkeypatch
):
    scores = []
    for model in map(shelf.model, (1, 2, 3, 4)):
        log_probs = [
            value
            for text in shelf.validation.values()
            for value in model.log_probabilities(text)
        ]
        scores.append((model.context, len(log_probs), math.exp(-fmean(log_probs))))
    expected = [
        (*score, score == min(scores, key=lambda row: row[2])) for score in scores
    ]
    books_df = read_table(spark, mixed_dir, "book_files")
    assert_rows_equal(count_models.run_count_models(books_df, out_dir), expected)

    monkeypatch.setattr(
        count_models, "ngram_counts", Mock(side_effect=LookupError("fitted again"))
    )
    assert_rows_equal(
        count_models.run_count_models(books_df.repartition(5), out_dir), expected
    )
    with pytest.raises(LookupError):
        count_models.run_count_models(books_df.where("file_id > 0"), out_dir)


def test_greedy_and_beam_search(spark, mixed_dir, shelf):
    model = shelf.model(4)
    expected = [
        (file_id, strategy, *model.beam_search(text, beam_width, steps))
        for file_id, text in shelf.training.items()
        for strategy, beam_width, steps in (("greedy", 1, 30), ("beam", 5, 100))
        if len(text) >= 4
    ]
    assert_rows_equal(count_models.char_text_generation(spark, mixed_dir), expected)


def test_sampled_generation_scores_match_reference_log_probabilities(
    spark, mixed_dir, shelf
):
    actual = to_sorted_rows(count_models.char_sampled_generation(spark, mixed_dir))
    model = shelf.model(4)
    assert len(actual) == 3 * sum(len(text) >= 4 for text in shelf.training.values())
    for file_id, _, continuation, score in actual:
        assert len(continuation) == 100
        assert score == pytest.approx(
            sum(model.log_probabilities(shelf.training[file_id][-4:] + continuation))
        )
    low_temp_score, mid_temp_score, high_temp_score = (
        fmean(row[3] for row in actual if row[1] == Decimal(temperature))
        for temperature in ("0.1", "1", "2")
    )
    assert low_temp_score > mid_temp_score > high_temp_score


def read_token_chunks(data_dir):
    for file_id, _, file_format, content in read_table_rows(data_dir, "book_files"):
        tokens = [
            token.lower()
            for token in re.findall(r"[^\W_]+", content or "")
            if token.isalpha() and file_format == "txt"
        ]
        yield from (
            (file_id, offset // 100, tokens[offset : offset + 100])
            for offset in range(0, len(tokens), 100)
        )


def count_cooccurrences(chunks):
    """Count co-occurrences of distinct words at most five tokens apart."""
    pairs = (
        pair
        for _, _, chunk in chunks
        for offset in range(1, 6)
        for pair in zip(chunk, chunk[offset:])
    )
    return Counter(tuple(sorted(pair)) for pair in pairs if pair[0] != pair[1])


def test_word_chunks(spark, mixed_dir):
    assert_rows_equal(
        words.book_word_chunks(spark, mixed_dir), read_token_chunks(mixed_dir)
    )


def compute_similarity_margin(rows, chunks):
    """Return the mean cosine similarity of associated word pairs minus the mean over all pairs."""
    counts = Counter(word for _, _, chunk in chunks for word in chunk)
    assert {word: count for word, count, _ in rows} == {
        word: count for word, count in counts.items() if count >= 3
    }
    vectors = np.array([vector for _, _, vector in rows])
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )
    vectors -= vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = {row[0]: vector for row, vector in zip(rows, vectors)}
    total_tokens = counts.total()
    associated_similarities = [
        unit_vectors[a] @ unit_vectors[b]
        for (a, b), count in count_cooccurrences(chunks).items()
        if a in unit_vectors
        and b in unit_vectors
        and count >= 5
        and count > 20 * counts[a] * counts[b] / total_tokens
    ]
    return fmean(associated_similarities) - (
        (vectors.sum(axis=0) ** 2).sum() - len(rows)
    ) / (len(rows) * (len(rows) - 1))


def test_associated_words_have_similar_embeddings(spark, small_dir):
    assert (
        compute_similarity_margin(
            to_sorted_rows(words.book_word_embeddings(spark, small_dir)),
            list(read_token_chunks(small_dir)),
        )
        >= 0.1
    )


def test_embedding_job_reads_files_and_saves_corpus_counts(spark, tmp_path, out_dir):
    (tmp_path / "verso.txt").write_text(
        "Ñandú y luna 7\r\n" * 40 + "raro", encoding="utf-8"
    )
    words.run_word_embeddings(
        spark, str(tmp_path), out_dir, SkipGramSettings(dimensions=4, passes=1)
    )
    assert OutputFolder(spark, out_dir).load("corpus_counts") == {
        "tokens": 121,
        "chunks": 2,
        "vocabulary": 3,
    }


def test_embeddings_learn_when_pairs_span_multiple_tiles(spark, mixed_dir, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_TILE_PAIRS", 300)
    chunks = [*read_token_chunks(mixed_dir), *[(0, 0, ["alone"])] * 3, (0, 0, [])]
    sentences_df = create_literal_df(
        spark, [(chunk,) for _, _, chunk in chunks], "words array<string>"
    )
    assert (
        compute_similarity_margin(
            to_sorted_rows(train_embeddings(sentences_df)), chunks
        )
        >= 0.1
    )


@pytest.mark.parametrize(
    "sentences",
    [[], [["only", "once"]], [["alone"]] * 3],
    ids=["empty", "rare", "isolated"],
)
def test_embeddings_without_training_pairs(spark, sentences):
    embeddings_df = train_embeddings(
        create_literal_df(spark, zip(sentences), "words array<string>"),
        SkipGramSettings(passes=1),
    )
    assert [(word, any(vector)) for word, _, vector in embeddings_df.collect()] == [
        ("alone", True)
    ] * (len(sentences) // 3)


def mean_cooccurrence_by_direction(rows, chunks):
    """Return, per direction, the mean fraction of a ranked word's occurrences within five tokens of its query word."""
    counts, cooccurrences = Counter(), Counter()
    for _, _, chunk in chunks:
        for index, word in enumerate(chunk):
            counts[word] += 1
            cooccurrences.update(
                (context_word, word)
                for context_word in set(chunk[max(index - 5, 0) : index + 6])
            )
    rates = [
        (row_direction, cooccurrences[query, word] / counts[word])
        for query, row_direction, rank, word, _ in rows
        if rank
    ]
    return {
        direction: fmean(
            rate for row_direction, rate in rates if row_direction == direction
        )
        for direction in ("most", "least")
    }


def test_related_words_are_ranked_by_similarity_and_reflect_cooccurrence(
    spark, small_dir
):
    rows = to_sorted_rows(words.book_related_words(spark, small_dir))
    for query in words.QUERY_WORDS:
        for direction, sign in (("most", -1), ("least", 1)):
            ranks, ranked_words, similarities = zip(
                *sorted(row[2:] for row in rows if row[:2] == (query, direction))
            )
            if ranks != (0,):
                assert (
                    ranks == tuple(range(1, 11)) and len({*ranked_words, query}) == 11
                )
                assert (sign * np.diff(similarities) >= 0).all()
    cooccurrence_rates = mean_cooccurrence_by_direction(
        rows, read_token_chunks(small_dir)
    )
    assert cooccurrence_rates["most"] > cooccurrence_rates["least"]


def test_word_map_projects_every_vocabulary_word(spark, small_dir):
    coordinates = {
        word: point
        for word, *point in to_sorted_rows(words.book_word_map(spark, small_dir))
    }
    counts = Counter(
        word for _, _, chunk in read_token_chunks(small_dir) for word in chunk
    )
    assert set(coordinates) == {word for word, count in counts.items() if count >= 3}
    x, y = np.array(list(coordinates.values())).T
    assert (x.mean(), y.mean(), x @ y) == pytest.approx(
        (0, 0, 0), abs=1e-9
    ) and x.var() >= y.var() > 0


def test_training_pairs_are_not_reshuffled_per_merge(spark, monkeypatch):
    plans, original_train = [], embeddings._train

    def train_and_capture_plan(*args):
        plans.append(get_executed_plan(original_train(*args)))
        return original_train(*args)

    monkeypatch.setattr(embeddings, "_train", train_and_capture_plan)
    monkeypatch.setattr(embeddings, "MAX_TILE_PAIRS", 4)
    sentences_df = create_literal_df(
        spark, [(["sol", "luna", "mar"] * 3 + ["rare"],)], "words array<string>"
    )
    assert (
        train_embeddings(
            sentences_df, SkipGramSettings(passes=2, passes_per_merge=1)
        ).count()
        == 3
    )
    assert [
        plan.partition("InMemoryTableScan")[0].count("Exchange") for plan in plans
    ] == [0, 0]


def test_prompt_continuation_uses_saved_model(spark, out_dir):
    books_df = create_table_df(
        spark,
        "book_files",
        [(1, "made-up.html", "html", "<p>" + " ".join(["abcd"] * 120))],
    )
    prompts_df = create_table_df(
        spark, "pair_lines", enumerate(["xx ABCD", "", "ab?d"])
    )
    actual = to_sorted_rows(
        count_models.run_prompt_continuation(prompts_df, books_df, out_dir)
    )
    assert [row[1] for row in actual] == [" abcd" * 6, " " * 30, " " * 30]
    assert actual[0][2] == pytest.approx(
        6 * math.log(100.1 / 100.5) + 24 * math.log(99.1 / 99.5)
    )
    assert actual[1][2] == actual[2][2] == pytest.approx(30 * math.log(1 / 5))
    assert all(len(row[3]) == 200 and set(row[3]) <= set("abcd ") for row in actual)
    assert (
        to_sorted_rows(
            count_models.run_prompt_continuation(
                prompts_df.repartition(2), None, out_dir
            )
        )
        == actual
    )
