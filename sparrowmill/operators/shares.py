"""Pareto analysis and top-N items per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array, struct

from sparrowmill.functions.values import percent
from sparrowmill.operators.ordering import top_n_per_group, running_totals


def pareto_analysis(
    df: DataFrame, item_col: str, measure_col: str, cutoff_pct: int = 80
) -> DataFrame:
    """Rank items by descending ``measure_col``, breaking ties by ascending ``item_col``.

    Expects one row per item. Adds rank, pct, cumulative_pct and within_cutoff, which flags items whose
    cumulative percentage does not exceed ``cutoff_pct``. The comparison is exact for integer measures.
    """
    ranked_df = running_totals(
        df, [desc(measure_col), item_col], {"rank": lit(1), "reached": col(measure_col)}
    )
    running_total = col("reached")
    grand_total = col("reached_total")
    return ranked_df.select(
        *df.columns,
        "rank",
        percent(col(measure_col), grand_total).alias("pct"),
        percent(running_total, grand_total).alias("cumulative_pct"),
        (running_total * 100 <= grand_total * cutoff_pct).alias("within_cutoff"),
    )


def top_items_per_group(
    df: DataFrame, group_col: str, item_col: str, weight_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` ``items`` by total weight and their ``weights``. Ties sort by ascending item."""
    totals_df = df.groupBy(group_col, item_col).agg(F.sum(weight_col).alias(weight_col))
    return (
        top_n_per_group(totals_df, [group_col], [desc(weight_col), item_col], n)
        .groupBy(group_col)
        .agg(
            sort_array(collect_list(struct("rank", item_col, weight_col))).alias("top")
        )
        .select(
            group_col,
            col(f"top.{item_col}").alias("items"),
            col(f"top.{weight_col}").alias("weights"),
        )
    )
