"""Strict JSON parsing. Spark's built-in parsers accept trailing content and coerce strings to numbers."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value. Never returns null.

    Parsers stop after the first value, so the text is wrapped in an array with its own hash appended as a
    sentinel. The sentinel is parsed as the second of two elements only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number. Never returns null."""
    return value.isNotNull() & schema_of_variant(value).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )


def as_number(value: Column, data_type: str = "double") -> Column:
    """Cast a variant to ``data_type``, returning null if it is not a JSON number or is out of range."""
    return when(
        is_number(value) & (F.abs(value.try_cast("double")) < math.inf),
        value.try_cast(data_type),
    )


def as_string(value: Column) -> Column:
    """Cast a variant to a string, returning null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_decimal(value: Column, text: Column, path: str, data_type: str) -> Column:
    """Cast like ``as_number``, but round half up from the original decimal digits.

    Variants store numbers in scientific notation as doubles. Only those numbers are reparsed, from the
    dot-separated ``path`` in the JSON ``text`` that ``value`` came from.
    """
    fields = path.split(".")
    schema = reduce(
        lambda inner, field: f"struct<`{field}`:{inner}>", reversed(fields), data_type
    )
    reparsed = reduce(
        lambda parent, field: parent[field], fields, from_json(text, schema)
    )
    return when(schema_of_variant(value) == "DOUBLE", reparsed).otherwise(
        as_number(value, data_type)
    )
