"""Batch text generation from prompts with a character-level n-gram model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    first,
    instr,
    length,
    lit,
    right,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparrowmill.functions.arrays import argmax_label
from sparrowmill.models.beams import BeamStepper, BeamTable
from sparrowmill.operators.joins import fits_broadcast, skew_lookup_join
from sparrowmill.session import get_task_count
from sparrowmill.sources.scratch import checkpoint


def beam_search(
    searches: DataFrame, model: DataFrame, stepper: BeamStepper
) -> DataFrame:
    """Add the ``continuation`` and its ``log_probability`` to each row of ``searches``. Rows must be distinct.

    A search has a ``prompt`` (the model's context length is enough), a beam ``width`` and a number of
    ``steps``. With a null ``temperature`` it keeps the top candidates and returns the highest-scoring one;
    otherwise it samples them, reproducibly for its ``seed``, and returns the first sample. ``model`` is the
    output of ``ngram_counts``.

    If the model is small enough to broadcast, each search runs to completion in one task. A larger model stays
    distributed, and all searches advance together with one join per step. Both strategies give the same results.
    """
    symbol_index = instr(lit(stepper.symbols), col("symbol")) - 1
    followers = checkpoint(
        model.groupBy("context")
        .agg(collect_list(struct(symbol_index.alias("place"), "count")).alias("seen"))
        .select(
            "context",
            col("seen.place").alias("places"),
            col("seen.count").alias("counts"),
        )
    )
    states = searches.select(
        struct("*").alias("search"),
        "width",
        "steps",
        "temperature",
        "seed",
        array("prompt").alias("texts"),
        array(lit(0.0)).alias("scores"),
    ).repartition(get_task_count(searches.sparkSession), "search")
    run_searches = _run_in_tasks if fits_broadcast(followers) else _run_by_joins
    texts, scores = col("texts"), col("scores")
    best_index = argmax_label(sequence(lit(0), size(scores) - 1), scores)
    selected_index = when(col("temperature").isNull(), best_index).otherwise(0)
    return run_searches(states, followers, stepper).select(
        "search.*",
        substr(texts[selected_index], length("search.prompt") + 1).alias(
            "continuation"
        ),
        scores[selected_index].alias("log_probability"),
    )


def _run_in_tasks(
    states: DataFrame, followers: DataFrame, stepper: BeamStepper
) -> DataFrame:
    contexts, symbol_indices, counts = followers.toArrow().to_pydict().values()
    broadcast_model = states.sparkSession.sparkContext.broadcast(
        dict(zip(contexts, zip(symbol_indices, counts)))
    )

    def run_to_completion(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        get_beam_table = cache(lambda: BeamTable.of(stepper, broadcast_model.value))
        for searches in batches:
            if table := get_beam_table():
                table.finish(searches)
            else:
                for _ in range(max(search["steps"] for search in searches)):
                    stepper.step(searches, broadcast_model.value)
            yield searches

    return _map_states(states, run_to_completion, states.schema)


def _run_by_joins(
    states: DataFrame, followers: DataFrame, stepper: BeamStepper
) -> DataFrame:
    def advance_searches(rows: list[dict]) -> list[dict]:
        transitions = {
            entry["context"]: (entry["places"], entry["counts"])
            for row in rows
            for entry in row["known"]
        }
        searches = [row["state"] for row in rows]
        stepper.step(searches, transitions)
        return searches

    states = checkpoint(states)
    contexts = array_distinct(
        transform("texts", lambda text: right(text, lit(stepper.context_length)))
    )
    entry = when(col("places").isNotNull(), struct(*followers.columns))
    for _ in range(states.agg(F.max("steps")).first()[0] or 0):
        contexts_df = states.select(
            struct("*").alias("state"), explode(contexts).alias("context")
        )
        enriched_df = (
            skew_lookup_join(contexts_df, followers, ["context"], "left")
            .groupBy("state.search")
            .agg(first("state").alias("state"), collect_list(entry).alias("known"))
        )
        states = checkpoint(
            _map_states(enriched_df, partial(map, advance_searches), states.schema)
        )
    return states


def _map_states(
    df: DataFrame,
    update: Callable[[Iterator[list[dict]]], Iterator[list[dict]]],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def update_batches(batches):
        for searches in update(batch.to_pylist() for batch in batches):
            yield pa.RecordBatch.from_pylist(searches, arrow_schema)

    return df.mapInArrow(update_batches, schema)
