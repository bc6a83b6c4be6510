"""Primary key validation and cleaning helpers shared by load jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from sparrowmill.functions.values import all_of


class KeyConstraintError(ValueError):
    """Raised when a key is null or duplicated."""


def validate_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``KeyConstraintError`` with an example violation unless ``key`` is non-null and unique."""
    is_not_null = all_of(col(column).isNotNull() for column in key)
    violation = (
        df.groupBy(*key).count().where((col("count") > 1) | ~is_not_null).first()
    )
    if violation is not None:
        raise KeyConstraintError(
            f"key ({', '.join(key)}) is null or repeated: {violation.asDict()}"
        )


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop columns that have exactly one distinct non-null value."""
    is_constant = df.agg(
        *[F.min(column) == F.max(column) for column in df.columns]
    ).first()
    return df.drop(
        *[column for column, constant in zip(df.columns, is_constant) if constant]
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which would
    parse the same text several times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expression)))
