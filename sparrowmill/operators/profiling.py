"""Data profiling: types, null counts, distinct counts, date ranges, value counts and histograms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from sparrowmill.functions.values import nested_literal, sum_or_zero
from sparrowmill.operators.grouping import group_by_all_levels
from sparrowmill.operators.ordering import with_row_number


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null counts and exact distinct count, using a single scan."""
    stat_exprs = [
        f"named_struct('column_name', '{column}', 'data_type', '{data_type}', 'row_count', count(*), "
        f"'non_null_count', count(`{column}`), 'null_count', count(*) - count(`{column}`), "
        f"'distinct_count', count(DISTINCT `{column}`))"
        for column, data_type in df.dtypes
    ]
    profile_df = df.agg(array(*map(expr, stat_exprs)).alias("columns")).select(
        inline("columns")
    )
    return profile_df.withColumn("is_constant", col("distinct_count") == 1)


def profile_date_columns(
    df: DataFrame, columns: Sequence[str], parse: Callable[[Column], Column]
) -> DataFrame:
    """Return the date range and the valid, invalid and null counts for each raw date column."""
    raw, day = col("raw"), col("day")
    # Date columns have low cardinality, so aggregate first and parse each distinct value once.
    counts_df = (
        df.unpivot([], list(columns), "column_name", "raw")
        .groupBy("column_name", "raw")
        .count()
    )
    conditions = {
        "valid": day.isNotNull(),
        "invalid": day.isNull() & raw.isNotNull(),
        "null": raw.isNull(),
    }
    return group_by_all_levels(
        counts_df.withColumn("day", parse(raw)), {"column_name": columns}
    ).agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        *[
            sum_or_zero(when(cond, col("count"))).alias(f"{status}_count")
            for status, cond in conditions.items()
        ],
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null ``column_value`` per group and numeric column, and rank by descending count."""
    group_cols = [*by, "column_name"]
    numeric_df = df.select(*by, *[col(column).cast("double") for column in columns])
    long_df = numeric_df.unpivot(
        list(by), list(columns), "column_name", "column_value"
    ).dropna(subset="column_value")
    counts_df = long_df.groupBy(*group_cols, "column_value").agg(
        count("*").alias(count_col)
    )
    ranked_df = with_row_number(
        counts_df, [desc(count_col), "column_value"], "rank", group_cols
    )
    return ranked_df.select(*counts_df.columns, col("rank").cast("int"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 100) -> DataFrame:
    """Count rows in equal-width bins between each column's minimum and maximum, including empty bins.

    The last bin includes the maximum. A constant column uses a range of width 1 centred on its value.
    """
    min_max_df = df.agg(
        *[
            array(F.min(column), F.max(column)).cast("array<double>")
            for column in columns
        ]
    )
    ranges = []
    for column, (low, high) in zip(columns, min_max_df.first()):
        if low is not None:
            low, high = (low, high) if low < high else (low - 0.5, high + 0.5)
            ranges.append({"column": column, "low": low, "width": high - low})

    def get_bin_index(column: str, low: float, width: float) -> Column:
        index = floor(try_divide((col(column) - low) * bins, lit(width)))
        return when(index >= bins, bins - 1).otherwise(index)

    indices = array(*[get_bin_index(**range_spec) for range_spec in ranges]).cast(
        "array<int>"
    )
    binned_df = df.select(
        posexplode_outer(indices).alias("place", "bin"), lit(True).alias("is_value")
    ).dropna()
    col_range = nested_literal(
        ranges, "array<struct<column: string, low: double, width: double>>"
    )[col("place")]
    return (
        group_by_all_levels(
            binned_df, {"place": range(len(ranges)), "bin": range(bins)}
        )
        .agg(count("is_value").alias("count"))
        .select(
            col_range["column"].alias("column_name"),
            "bin",
            (col_range["low"] + col("bin") * col_range["width"] / bins).alias(
                "lower_edge"
            ),
            (col_range["low"] + (col("bin") + 1) * col_range["width"] / bins).alias(
                "upper_edge"
            ),
            "count",
        )
    )
