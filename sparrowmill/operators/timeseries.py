"""Operators for many short time series, with at most one row per key and day.

A key has at most 365 rows a year regardless of table size, so there are no hot keys and each series
fits in one task. All operators partition by the key alone and share one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    skewness,
    struct,
    var_samp,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class DailySeries:
    """Key and date columns of a daily series. Lag and lead offsets are row-based and ignore date gaps."""

    key: str
    day: str

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(self.key)

    @property
    def in_order(self) -> WindowSpec:
        return self.whole.orderBy(self.day)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        return lag(value, offset).over(self.in_order)

    def following(self, value: Column | str, offset: int = 1) -> Column:
        return lead(value, offset).over(self.in_order)

    def rolling(self, value: Column, size: int, statistics: Sequence[str]) -> Column:
        """Return a struct of trailing-window statistics, or null if the window has fewer than ``size`` non-null values.

        Supports 'mean', sample 'variance' and bias-corrected sample 'skewness' (0 if all values are equal).
        """
        frame = self.in_order.rowsBetween(1 - size, 0)
        stat_fns = {
            "mean": lambda: avg(value).over(frame),
            "variance": lambda: var_samp(value).over(frame),
            "skewness": lambda: zeroifnull(skewness(value).over(frame))
            * math.sqrt(size * (size - 1))
            / (size - 2),
        }
        stats_struct = struct(*[stat_fns[name]().alias(name) for name in statistics])
        return when(count(value).over(frame) == size, stats_struct)

    def falling_runs(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row per maximal run of consecutive decreases in ``column``. Nulls end a run.

        ``opening`` and ``bottom`` are the run's first and last values; ``before`` and ``after`` are the
        values immediately preceding and following it.
        """
        flagged_df = df.select(
            self.key,
            self.day,
            column,
            self.previous(column).alias("before"),
            self.following(column).alias("after"),
        ).withColumn("fell", coalesce(col(column) < col("before"), lit(False)))
        return (
            flagged_df.withColumn("run", count_if(~col("fell")).over(self.in_order))
            .where("fell")
            .groupBy(self.key, "run")
            .agg(
                F.min(self.day).alias("start_date"),
                F.max(self.day).alias("end_date"),
                count("*").alias("length"),
                F.max("before").alias("before"),
                F.max(column).alias("opening"),
                F.min(column).alias("bottom"),
                max_by("after", self.day).alias("after"),
            )
            .drop("run")
        )

    def split_by_time(self, df: DataFrame, test_fraction: Fraction) -> DataFrame:
        """Add ``split`` ('test' for the last ceil(n * test_fraction) of a key's n rows) and ``train_rows``."""
        train_fraction = 1 - test_fraction
        train_count = floor(
            count("*").over(self.whole)
            * train_fraction.numerator
            / train_fraction.denominator
        )
        split = when(
            row_number().over(self.in_order) <= train_count, "train"
        ).otherwise("test")
        return df.withColumns({"split": split, "train_rows": train_count})

    def per_key(
        self,
        df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        also_by: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each (key, ``also_by``) group in date order and return the key and ``schema`` columns."""
        key, day = self.key, self.day

        def apply_to_group(table):
            result = func(table.sort_by(day))
            return result.add_column(0, key, pa.repeat(table[key][0], len(result)))

        return df.groupBy(key, *also_by).applyInArrow(
            apply_to_group, f"{key} {dict(df.dtypes)[key]}, {schema}"
        )
