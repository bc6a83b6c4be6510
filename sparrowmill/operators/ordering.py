"""Ranking, running totals and top-N selection for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sparrowmill.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total (``<name>``) and a group total (``<name>_total``) for each measure.

    Rows are grouped by ``by``, and ``order_by`` must be unique within each group. A plain window would
    process a whole group in one task. Instead, rows are range-partitioned, each partition is summed
    independently, and only the subtotals are accumulated across partitions. Range boundaries are sampled,
    so the partitioned data is checkpointed: recomputing it could produce different boundaries.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range",
            struct(
                struct(lit(0), *by).alias("group"), spark_partition_id().alias("number")
            ),
        )
    )
    group_window = Window.partitionBy("_range.group").orderBy("_range.number")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_range",
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in measures]
            ).alias("_before"),
            *[
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: zeroifnull(col("_before")[name])
        + zeroifnull(F.sum(measure).over(running_window))
        for name, measure in measures.items()
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(running_sums)
        .drop("_range", "_before")
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as ``name`` and the group size as ``<name>_total``."""
    return running_totals(df, order_by, {name: lit(1)}, by)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based rank.

    Spark also applies the limit before the shuffle, so each task shuffles only a few rows of a large group.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols`` with nulls treated as oldest.

    Partial aggregation reduces the rows within each task first, so hot keys add no extra cost.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols))
    return (
        df.groupBy(*key_cols)
        .agg(latest.alias("_latest"))
        .select(*key_cols, "_latest.*")
    )
