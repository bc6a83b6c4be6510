"""Boolean flags, categorical encodings and ratios with well-defined handling of nulls and zeros."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit, try_divide, when


def is_true(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def total(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def first_match(cases: Mapping[object, Column], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def ordinal_encode(label: Column, levels: Sequence[str], start: int = 1) -> Column:
    """Encode a label as its position in ``levels``, counting from ``start``. Unknown labels become null."""
    return first_match(
        {code: label == level for code, level in enumerate(levels, start)}
    )


def one_hot_encode(label: Column, levels: Mapping[str, str]) -> dict[str, Column]:
    """Return one 0/1 indicator column per entry of ``levels``, which maps column names to labels."""
    return {name: label.eqNullSafe(level).cast("int") for name, level in levels.items()}


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return try_divide(
        F.sum(value.cast("double") * weight), F.sum(when(value.isNotNull(), weight))
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts. The optimizer constant-folds it, so it is parsed only once."""
    return from_json(lit(json.dumps(value)), data_type)
