"""Column expressions for padding, chunking and counting arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Used directly in a lambda, it is evaluated per element."""
    return transform(array(value), func)[0]


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal with full precision."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles in a single call, regardless of its length."""
    return expr(f"array({', '.join(map(double_literal, values))})")


def zeros(length: int) -> Column:
    """Return a zero vector of 32-bit floats."""
    return array_repeat(lit(0).cast("float"), length)


def pad_left(ids: Column, length: int) -> Column:
    """Return the last ``length`` ids, left-padded with zeros if there are fewer."""
    return F.slice(concat(array_repeat(lit(0), length), ids), -max(length, 1), length)


def pad_right(ids: Column, length: int) -> Column:
    """Return the last ``length`` ids, right-padded with zeros if there are fewer."""
    start = greatest(F.size(ids) - length + 1, lit(1))
    return F.slice(concat(ids, array_repeat(lit(0), length)), start, length)


def steps(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, or null if ``stop`` is not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step)))


def chunks(items: Column, size: int) -> Column:
    """Split an array into chunks of ``size`` items, the last possibly shorter. Return null for an empty array."""
    return transform(
        steps(F.size(items), size), lambda start: F.slice(items, start + 1, size)
    )


def term_counts(terms: Column) -> Column:
    """Return a (term, count) struct for each distinct term, sorted by term."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(sorted_terms[end].alias("term"), length.alias("count"))

            return transform(run_ends, encode_run)

        ends = transform(
            sorted_terms,
            lambda term, i: when(term == get(sorted_terms, i + 1), -1).otherwise(i),
        )
        return bind_once(array_remove(ends, -1), encode_runs)

    return bind_once(sort_array(terms), run_length_encode)


def argmax_label(labels: Column, scores: Column, tolerance: float = 1e-9) -> Column:
    """Return the smallest label whose score is within ``tolerance`` of the maximum."""

    def select_label(bound_scores: Column) -> Column:
        def mask_labels(threshold: Column) -> Column:
            return zip_with(
                labels,
                bound_scores,
                lambda label, score: when(score >= threshold, label),
            )

        return array_min(bind_once(array_max(bound_scores) - tolerance, mask_labels))

    return bind_once(scores, select_label)
