import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sparrowmill.llm import gru, language_model
from sparrowmill.llm.language_model import LanguageModelSettings, score_documents
from sparrowmill.llm.queries import document_likelihoods
from sparrowmill.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    make_random_words,
    make_document_rows,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_rows_equal, read_table_rows

UNIGRAM_SCORE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def reference_unigram_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*words_of(text), None]) for doc_id, text, *_ in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), base_score


@pytest.fixture
def network():
    frequencies = 1 / np.arange(1, 13)
    initial_network = gru.GRUNetwork.from_shares(
        frequencies / frequencies.sum(), units=3, classes=4, seed=0
    )
    return replace(
        initial_network,
        weights=np.random.default_rng(1).normal(0, 0.7, len(initial_network.weights)),
    )


def reference_log_likelihood(network, symbols):
    layers, state, total = network.layers(network.weights), np.zeros(network.units), 0.0
    for previous, symbol in zip([gru.END, *symbols], symbols):
        input_proj = np.split(
            layers.inward @ np.append(layers.embedding[previous], 1), 3
        )
        hidden_proj = np.split(layers.recurrent @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_scores, symbol_scores = (
            np.exp(layer @ np.append(state, 1))
            for layer in (layers.classes, layers.symbols)
        )
        by_class = zip(
            class_scores / class_scores.sum(),
            np.split(symbol_scores, network.class_bounds[1:-1]),
        )
        total += math.log(
            np.concatenate(
                [class_prob * scores / scores.sum() for class_prob, scores in by_class]
            )[symbol]
        )
    return total


@pytest.mark.parametrize("at_once", [1, 7, 8192])
def test_hidden_state_carries_across_windows_of_any_size(network, monkeypatch, at_once):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", at_once)
    sequences = [
        [*random.Random(length).choices(range(1, 12), k=length), gru.END]
        for length in (5, 0, 60, 5, 17)
    ]
    actual = network.log_likelihoods(
        RaggedArray.of_sizes(np.concatenate(sequences), list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(network):
    sequences = [[3, 11, 0], [7, 1, 0], [5, 2, 9, 9, 4, 0]]
    targets = np.concatenate(sequences).reshape(2, 6).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((3, 2))
    )

    def compute_loss(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return (
            -sum(
                reference_log_likelihood(perturbed, sequence) for sequence in sequences
            )
            / targets.size
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_query_matches_unigram_reference_and_beats_baseline_on_held_out_docs(
    spark, medium_dir
):
    scores = document_likelihoods(spark, medium_dir).toArrow()
    rows = read_table_rows(medium_dir, "documents")
    assert_rows_equal(
        scores.select(UNIGRAM_SCORE_COLUMNS),
        reference_unigram_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
        ),
    )
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.8
    assert held_out.score.sum() > 0.98 * held_out.base_score.sum()


def test_scoring_handles_edge_cases_joined_counts_and_repartitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "SUMMED_AT_ONCE", 2)
    cycle = make_random_words(12, "cycle")
    shuffled_text = " ".join(random.Random(0).sample(cycle * 10, 120))
    rows = [
        *make_document_rows([shuffled_text, *[" ".join(cycle * 10)] * 300]),
        *EDGE_CASE_ROWS,
    ]
    settings = LanguageModelSettings(listed_tokens=1000, phases=2)
    docs = add_colliding_columns(documents(spark, rows))
    scores = score_documents(docs, col("doc_id").isin(0, 1, 9007), settings).toArrow()
    assert_rows_equal(
        scores.select(UNIGRAM_SCORE_COLUMNS),
        reference_unigram_scores(rows, lambda doc_id: doc_id in (0, 1, 9007)),
    )
    scores_by_id = {row["doc_id"]: row for row in scores.to_pylist()}
    assert scores_by_id[1]["perplexity"] < 2 and scores_by_id[0]["perplexity"] > 12
    repartitioned_scores = score_documents(
        docs.repartition(7), col("doc_id").isin(0, 1, 9007), settings
    )
    assert_rows_equal(
        repartitioned_scores.select("doc_id", "score"),
        zip(scores["doc_id"].to_pylist(), scores["score"].to_pylist()),
        1e-2,
    )


def test_empty_training_set(spark):
    settings = LanguageModelSettings(phases=1)
    assert score_documents(documents(spark, []), lit(False), settings).count() == 0
    [row] = collect_dicts(
        score_documents(
            documents(spark, make_document_rows(["a b"])), lit(True), settings
        )
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, pytest.approx(0))
    assert math.isfinite(row["score"])
