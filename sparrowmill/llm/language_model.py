"""Score full documents with a recurrent language model trained on the corpus itself.

Spark counts every token. The most frequent words become the network's symbols. All other words map to ``RARE``, whose
probability is divided among them by their counts. The model can therefore score any text, and per-task memory stays
bounded while the token count table grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from sparrowmill.llm.batches import (
    apply_text_kernel,
    iter_groups,
    map_text_batches,
    pack_rows,
    chunk_by_bytes,
    to_struct_array,
    unpack_rows,
)
from sparrowmill.llm.gru import END, GRUNetwork
from sparrowmill.llm.ragged import RaggedArray, value_counts
from sparrowmill.llm.tables import document_digest
from sparrowmill.llm.words import tokenize_whitespace
from sparrowmill.session import get_task_count
from sparrowmill.sources.scratch import checkpoint_to_parquet

END_TOKEN = 0
RARE, FIRST_WORD = END + 1, END + 2
SMOOTHING = 0.1
HELD_OUT = -1
COUNTED_AT_ONCE_BYTES = 32 << 20
SUMMED_AT_ONCE = 16
ENCODED = "symbols binary, n_tokens long, n_rare long, word_logs double, rare_logs double, unlisted array<long>"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training hyperparameters. Training runs for one epoch.

    The epoch is split into ``phases``. In each phase, shards of about ``shard_tokens`` tokens run ``updates``
    optimiser steps from the same starting weights, and the resulting weights are averaged. Tasks keep the counts of
    at most ``listed_tokens`` tokens in memory; the rest are looked up with a join.
    """

    units: int = 16
    symbols: int = 4096
    classes: int = 32
    min_symbol_count: int = 10
    window: int = 16
    phases: int = 4
    updates: int = 128
    learning_rate: float = 0.02
    shard_tokens: int = 1 << 20
    min_shards: int = 4
    listed_tokens: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        if not FIRST_WORD <= self.symbols <= 1 << 16:
            raise ValueError("symbols must lie between 2 and 65,536")


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by frequent words in descending count order, plus training token totals."""

    tokens: pd.Index
    counts: np.ndarray
    network_words: int
    total: int
    distinct: int

    @property
    def mass(self) -> float:
        """The sum of the smoothed counts of all tokens, including one unseen word."""
        return self.total + SMOOTHING * (self.distinct + 1)

    @property
    def symbol_masses(self) -> np.ndarray:
        smoothed_counts = self.counts[: 1 + self.network_words] + SMOOTHING
        return np.insert(
            smoothed_counts, RARE, max(self.mass - smoothed_counts.sum(), SMOOTHING)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the documents (doc_id, text) that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. For each input row, returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under a
    smoothed unigram model), score (log10 probability under the trained model) and the trained model's perplexity.

    A null text is treated as empty, so it has only the end token. Texts are never truncated. Rows with a null or
    duplicate id are counted and scored normally, and a null ``held_out`` is treated as false. With no training rows,
    base_score is 0 and the network stays untrained. Empty input returns no rows; other columns are ignored.
    """
    texts = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    partial_counts = map_text_batches(
        _count_tokens,
        texts.where(~col("held_out")).select("text"),
        "token long, count long",
    )
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    vocabulary = _build_vocabulary(counts, settings)
    encoded = _encode_documents(texts, vocabulary, settings)
    network = _train_network(encoded, vocabulary, settings)

    def log10_likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(
            network.log_likelihoods(_unpack_symbols(symbols)) / math.log(10)
        )

    with_likelihoods = encoded.withColumn(
        "symbol_logs", arrow_udf(log10_likelihood, "double")("symbols")
    )
    scored = with_likelihoods.drop("symbols", "unlisted").join(
        _sum_rare_token_log_counts(encoded, counts), "row", "left"
    )
    rare_log_counts = col("rare_logs") + zeroifnull("unlisted_logs")
    score = (
        col("symbol_logs")
        + rare_log_counts
        - col("n_rare") * math.log10(vocabulary.symbol_masses[RARE])
    )
    return scored.select(
        "doc_id",
        (col("phase") == HELD_OUT).alias("held_out"),
        "n_tokens",
        (col("n_tokens") - zeroifnull("n_unseen")).alias("n_known"),
        lit(vocabulary.total).cast("long").alias("train_tokens"),
        (
            col("word_logs")
            + rare_log_counts
            - col("n_tokens") * math.log10(vocabulary.mass)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = tokenize_whitespace(texts)
    return RaggedArray.of_sizes(
        np.insert(words.values.view(np.int64), words.bounds[1:], END_TOKEN),
        words.sizes + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in chunk_by_bytes(batch["text"], COUNTED_AT_ONCE_BYTES):
            texts = batch["text"][batch_slice]
            tokens, counts = value_counts(
                np.concatenate(
                    [_tokenize(texts[chunk]).values for chunk in chunk_by_bytes(texts)]
                )
            )
            yield pa.record_batch({"token": tokens, "count": counts})


def _build_vocabulary(counts: DataFrame, settings: LanguageModelSettings) -> Vocabulary:
    """Collect the tokens whose relative frequency exceeds ``1 / listed_tokens``.

    Fewer than ``listed_tokens`` tokens can exceed that threshold, which bounds the vocabulary size.
    """
    total, distinct, end_count = counts.agg(
        zeroifnull(F.sum("count")),
        F.count("*"),
        zeroifnull(F.sum(when(col("token") == END_TOKEN, col("count")))),
    ).first()
    frequent = counts.where(
        (col("count") > total // settings.listed_tokens) & (col("token") != END_TOKEN)
    )
    words = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    word_counts = words["count"].to_numpy()
    num_eligible = int(np.count_nonzero(word_counts >= settings.min_symbol_count))
    return Vocabulary(
        tokens=pd.Index(np.insert(words["token"].to_numpy(), 0, END_TOKEN)),
        counts=np.insert(word_counts, 0, end_count),
        network_words=min(num_eligible, settings.symbols - FIRST_WORD),
        total=total,
        distinct=distinct,
    )


def _encode_documents(
    texts: DataFrame, vocabulary: Vocabulary, settings: LanguageModelSettings
) -> DataFrame:
    """Encode documents as symbols and checkpoint them, partitioned by training phase for partition pruning."""
    phase = when(col("held_out"), HELD_OUT).otherwise(
        pmod("digest", lit(settings.phases))
    )
    encoded = texts.withColumns(
        {
            "digest": document_digest(),
            "encoded": apply_text_kernel(
                partial(_encode_texts, vocabulary), "text", ENCODED
            ),
        }
    ).select(
        "doc_id",
        "digest",
        monotonically_increasing_id().alias("row"),
        "encoded.*",
        phase.alias("phase"),
    )
    return checkpoint_to_parquet(encoded, "symbols", ["phase"])


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode texts as symbols and sum the log10 smoothed counts of their in-vocabulary tokens.

    Out-of-vocabulary tokens are returned in ``unlisted`` so their counts can be joined later.
    """
    tokens = _tokenize(texts)
    indices = vocabulary.tokens.get_indexer(tokens.values)
    in_vocabulary = (indices >= 0) & (vocabulary.total > 0)
    is_rare = (indices < 0) | (indices > vocabulary.network_words)
    symbols = RaggedArray(
        np.where(is_rare, RARE, indices + (indices > 0)).astype(np.uint16),
        tokens.bounds,
    )
    log_counts = np.log10(vocabulary.counts[indices] + SMOOTHING) * in_vocabulary
    return to_struct_array(
        symbols=pa.array(
            [symbols[i].tobytes() for i in range(len(symbols))], pa.binary()
        ),
        n_tokens=tokens.sizes,
        n_rare=tokens.sums(is_rare.astype(np.int64)),
        word_logs=tokens.sums(log_counts * ~is_rare),
        rare_logs=tokens.sums(log_counts * is_rare),
        unlisted=tokens.where(~in_vocabulary).to_arrow(),
    )


def _unpack_symbols(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    packed = column.to_pylist()
    return RaggedArray.of_sizes(
        np.frombuffer(b"".join(packed), np.uint16), [len(text) // 2 for text in packed]
    )


def _sum_rare_token_log_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the log10 smoothed counts of each row's out-of-vocabulary tokens, and count its unseen tokens.

    Frequent tokens are resolved in memory beforehand, which keeps hot keys out of this join.
    """
    joined = encoded.select("row", explode("unlisted").alias("token")).join(
        counts, "token", "left"
    )
    return joined.groupBy("row").agg(
        F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("unlisted_logs"),
        count_if(isnull("count")).alias("n_unseen"),
    )


def _train_network(
    encoded: DataFrame, vocabulary: Vocabulary, settings: LanguageModelSettings
) -> GRUNetwork:
    """Train the network on shards in parallel, averaging the weights after each phase.

    Sharding depends only on the documents and settings, so cluster size does not affect the model.
    """
    masses = vocabulary.symbol_masses
    network = GRUNetwork.from_shares(
        masses / masses.sum(), settings.units, settings.classes, settings.seed
    )
    num_shards = max(
        settings.min_shards,
        math.ceil(vocabulary.total / settings.phases / settings.shard_tokens),
    )
    num_tasks = min(num_shards, get_task_count(encoded.sparkSession))
    shard_id = pmod(xxhash64("digest"), lit(num_shards)).cast("int").alias("shard")
    for phase in range(settings.phases):
        rate = settings.learning_rate * (1 - phase / settings.phases)
        sharded = encoded.where(col("phase") == phase).select(
            shard_id, "digest", "symbols"
        )
        ordered = sharded.repartitionById(num_tasks, "shard").sortWithinPartitions(
            "shard", "digest"
        )
        sums = _tree_sum_vectors(
            ordered.mapInArrow(
                partial(_train_shards, network, settings, rate), "vector binary"
            ),
            num_tasks,
        )
        if sums is not None:
            network = replace(
                network, weights=(sums[:-1] / sums[-1]).astype(np.float32)
            )
    return network


def _train_shards(
    network: GRUNetwork,
    settings: LanguageModelSettings,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on each shard and yield the token-weighted sum of the parameters, with the total token count appended."""
    sums = np.zeros(len(network.weights) + 1)
    for shard in iter_groups(batches, "shard"):
        symbols = _unpack_symbols(shard["symbols"]).values
        trained = network.trained(symbols, settings.window, settings.updates, rate)
        sums += len(symbols) * np.append(trained.weights.astype(np.float64), 1)
    if sums[-1]:
        yield pa.record_batch({"vector": pack_rows(sums[None])})


def _tree_sum_vectors(vectors: DataFrame, count: int) -> np.ndarray | None:
    """Sum about ``count`` packed vectors by tree aggregation, so each task and the driver receive only a few."""

    def sum_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "vector": pack_rows(
                    unpack_rows(group["vector"], np.float64).sum(axis=0, keepdims=True)
                )
            }
        )

    while count > SUMMED_AT_ONCE:
        count = math.ceil(count / SUMMED_AT_ONCE)
        grouped = vectors.withColumn(
            "group", pmod(xxhash64("vector"), lit(count))
        ).groupBy("group")
        vectors = grouped.applyInArrow(sum_group, "vector binary")
    partial_sums = vectors.toArrow()["vector"]
    return (
        unpack_rows(partial_sums, np.float64).sum(axis=0) if len(partial_sums) else None
    )
