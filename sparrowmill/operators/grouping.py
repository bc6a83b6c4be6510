"""Aggregation helpers for a few known groups that include empty groups and per-group constants without a join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import map_from_entries, struct, try_element_at

from sparrowmill.functions.values import nested_literal
from sparrowmill.sources.tables import create_literal_df

Group = tuple
Levels = Mapping[str, Iterable]


def group_by_all_levels(df: DataFrame, levels: Levels) -> GroupedData:
    """Group by the given columns so that every combination of their levels appears in the result.

    Each combination gets a placeholder row with nulls in all other columns, so count a column rather than ``*``.
    """
    schema = df.select(*levels).schema.simpleString()
    placeholder_df = create_literal_df(
        df.sparkSession, product(*levels.values()), schema
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True).groupBy(*levels)


def lookup_group_constants(
    df: DataFrame,
    group_cols: Sequence[str],
    constants: Mapping[Group, object],
    data_type: str,
) -> Column:
    """Look up each row's ``group_cols`` tuple in ``constants``, returning its list or dict, or null if absent."""
    if not group_cols:
        return nested_literal(constants.get(()), data_type)
    entries = [
        {"key": dict(zip(group_cols, group)), "value": value}
        for group, value in constants.items()
    ]
    entry_type = f"struct<key: {df.select(*group_cols).schema.simpleString()}, value: {data_type}>"
    return try_element_at(
        map_from_entries(nested_literal(entries, f"array<{entry_type}>")),
        struct(*group_cols),
    )
