"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    xxhash64,
    zeroifnull,
)

from sparrowmill.llm.tables import document_digest, replicate_documents
from sparrowmill.operators.joins import lookup_join
from sparrowmill.operators.ordering import with_row_number, running_totals
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import create_literal_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sum expected copy counts as decimals so the result is exact and independent of summation order.
DECIMAL_TYPE = "decimal(20,12)"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence cycled over the
    sources in code point order, nulls last. Each source is capped at ``max_repeats`` times its word count, and any
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many copies of each document (doc_id, text, source) to include in the mix.

    Within each source, documents are sorted by size and their expected copy counts are accumulated from one random
    offset. A document gets one copy per integer crossed by its interval of the running total, so each source deviates
    from its target by less than its largest document. Running totals are computed over sorted ranges, which spreads a
    large source over many tasks.

    Returns doc_id, digest, rows, source, size (words), source_size, target, copies and taken (words). A null text
    has size 0, null is treated as its own source, and a source with no words contributes nothing. Rows with the same
    id and text are deduplicated into one document, with ``rows`` as the row count and the minimum source as its
    source. Null ids are allowed. Ties in size are broken by digest, so the result is deterministic. Empty input
    returns no rows; other columns are ignored.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    hashed = docs.select(
        "doc_id", document_digest().alias("digest"), "source", word_count.alias("size")
    )
    deduped = hashed.groupBy("doc_id", "digest", "size").agg(
        F.min("source").alias("source"), count("*").alias("rows")
    )
    keyed = checkpoint(deduped.withColumn("source_key", _source_key()))
    sources = keyed.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    with_targets = lookup_join(
        keyed,
        _with_target_words(_with_weights(sources, settings.weights), settings),
        ["source_key"],
    )

    expected = zeroifnull(try_divide("target", "source_size")).cast(DECIMAL_TYPE)
    offset = (
        pmod(xxhash64("source_key", lit(settings.seed)), lit(1 << 30)) / (1 << 30)
    ).cast(DECIMAL_TYPE)
    cumulative = running_totals(
        with_targets,
        ["size", "digest", "doc_id"],
        {"reached": expected},
        by=["source_key"],
    )
    copies = (
        floor(col("reached") + offset) - floor(col("reached") + offset - expected)
    ).cast("long")
    output_cols = [
        "doc_id",
        "digest",
        "rows",
        "source",
        "size",
        "source_size",
        "target",
    ]
    return cumulative.select(
        *output_cols, copies.alias("copies"), (copies * col("size")).alias("taken")
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    return replicate_documents(
        docs,
        checkpoint(
            plan_mix(docs, settings).select("doc_id", "digest", "rows", "copies")
        ),
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, nulls last."""
    return coalesce(concat(lit("+"), "source"), lit("-"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weights_by_key = weights_df.select(_source_key().alias("source_key"), "weight")
        return checkpoint(
            sources.join(broadcast(weights_by_key), "source_key", "left").fillna(
                0.0, "weight"
            )
        )
    weight = lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return checkpoint(
        with_row_number(sources, ["source_key"], "place").select(
            *sources.columns, weight.alias("weight")
        )
    )


def _with_target_words(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate each source a target word count proportional to its weight, up to its cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. Treating each prefix of that order as capped gives a
    candidate level (words per unit of weight) for the remaining sources. The true level is the maximum candidate, so
    no iterative redistribution is needed.
    """
    budget = settings.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * settings.max_repeats
    weight = col("weight")
    cumulative = running_totals(
        sources.where(weight > 0),
        [cap / weight, "source_key"],
        {"caps": cap, "weights": weight},
    )
    candidate_levels = (budget - col("caps") + cap) / (
        col("weights_total") - col("weights") + weight
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.select(
        "source_key",
        "source_size",
        least(cap.cast("double"), weight * level).alias("target"),
    )
