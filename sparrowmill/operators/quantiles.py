"""Exact quartiles, summary statistics and outlier fences for numeric columns, computed using only scans.

Statistics can be computed for ``subsets``: named row filters that may overlap. All columns and subsets
share the same scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    stddev_samp,
    struct,
    when,
)

from sparrowmill.functions.values import all_of
from sparrowmill.operators.selection import Distribution

OUTLIER_FACTOR = 3.0

Subsets = Mapping[str, Column]
Statistics = dict[str, Column | float | None]


class Quartiles(NamedTuple):
    """Quartiles of a column. All fields are None if the column has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    def fences(self, factor: float) -> tuple[float, float] | tuple[None, None]:
        """Return the Tukey fences ``q1 - factor * IQR`` and ``q3 + factor * IQR``."""
        if self.q1 is None:
            return None, None
        margin = (self.q3 - self.q1) * factor
        return self.q1 - margin, self.q3 + margin


QUARTILE_PROBABILITIES = Quartiles(0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Fences:
    """Lower and upper outlier bounds per column. Columns with no values are omitted."""

    bounds: dict[str, tuple[float, float]]

    def admit(self, column: str) -> Column:
        """Return a predicate matching nulls and values within the fences, inclusive."""
        if column not in self.bounds:
            return lit(True)
        return col(column).isNull() | col(column).between(*self.bounds[column])


def quartiles(df: DataFrame, columns: Sequence[str]) -> list[Quartiles]:
    """Compute each column's exact quartiles, interpolating linearly between the two nearest values."""
    values = array(*columns).cast("array<double>")
    distribution = Distribution(
        df.select(posexplode_outer(values).alias("column", "value")), ["column"]
    )
    positions = {
        group: [(size - 1) * p for p in QUARTILE_PROBABILITIES]
        for group, size in distribution.sizes.items()
    }
    ranks = {
        group: [fn(pos) for pos in positions[group] for fn in (math.floor, math.ceil)]
        for group in positions
    }
    results = [Quartiles()] * len(columns)
    for group, nearest in distribution.values_at(ranks).items():
        intervals = zip(positions[group], nearest[::2], nearest[1::2])
        results[group[0]] = Quartiles(
            *[lower + (upper - lower) * (pos % 1) for pos, lower, upper in intervals]
        )
    return results


def sketched_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10000
) -> list[Quartiles]:
    """Compute approximate quartiles in a single scan, with a relative rank error of at most ``1 / accuracy``."""
    agg_exprs = [
        percentile_approx(
            col(column).cast("double"), list(QUARTILE_PROBABILITIES), accuracy
        )
        for column in columns
    ]
    return [Quartiles(*(estimates or ())) for estimates in df.agg(*agg_exprs).first()]


def exact_fences(
    df: DataFrame, columns: Sequence[str], factor: float = OUTLIER_FACTOR
) -> Fences:
    column_quartiles = zip(columns, quartiles(df, columns))
    return Fences(
        {
            column: qs.fences(factor)
            for column, qs in column_quartiles
            if qs.q1 is not None
        }
    )


def drop_outliers(
    df: DataFrame, columns: Sequence[str], factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Drop rows with any value outside its column's fences, which are pushed down to the scan as literals."""
    fences = exact_fences(df, columns, factor)
    return df.where(all_of(fences.admit(column) for column in columns))


def describe(
    df: DataFrame, columns: Sequence[str], subsets: Subsets | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles per subset and column."""

    def build_stats(value: Column, qs: Quartiles) -> Statistics:
        return {
            "value_count": count(value),
            "mean": avg(value),
            # Centre on the median to avoid losing precision when the values share a large offset.
            "std": stddev_samp(value - qs.median),
            "min_value": F.min(value),
            **qs._asdict(),
            "max_value": F.max(value),
        }

    return _build_stats_report(df, columns, subsets, build_stats)


def box_plot_stats(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Subsets | None = None,
    whisker: float = 1.5,
) -> DataFrame:
    """Compute the quartiles, whiskers (clipped to the data) and outlier count per subset and column."""

    def build_stats(value: Column, qs: Quartiles) -> Statistics:
        low, high = qs.fences(whisker)
        return {
            **qs._asdict(),
            "low_whisker": least(F.min(when(value >= low, value)), lit(qs.q1)),
            "high_whisker": greatest(F.max(when(value <= high, value)), lit(qs.q3)),
            "outliers": count_if(~value.between(low, high)),
        }

    return _build_stats_report(df, columns, subsets, build_stats)


def approximate_fences(
    df: DataFrame, columns: Sequence[str], factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Compute approximate quartiles and fences per column, with an exact count of values outside the fences."""

    def build_stats(value: Column, qs: Quartiles) -> Statistics:
        low, high = qs.fences(factor)
        bounds = {"q1": qs.q1, "q3": qs.q3, "low_fence": low, "high_fence": high}
        return {
            "value_count": count(value),
            **bounds,
            "outliers": count_if(~value.between(low, high)),
        }

    return _build_stats_report(df, columns, None, build_stats, sketched_quartiles)


def _build_stats_report(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Subsets | None,
    stats_fn: Callable[[Column, Quartiles], Statistics],
    quartiles_fn: Callable[[DataFrame, Sequence[str]], list[Quartiles]] = quartiles,
) -> DataFrame:
    """Build a report with ``subset`` (if subsets are given), ``column_name`` and the fields from ``stats_fn``."""
    conditions = subsets or {"all": lit(True)}
    pairs = list(product(conditions, columns))
    flagged_df = df.select(
        *columns,
        *[condition.alias(f"in_{subset}") for subset, condition in conditions.items()],
    )
    masked_df = flagged_df.selectExpr(
        *[
            f"if(`in_{subset}`, double(`{column}`), NULL) AS `{column} in {subset}`"
            for subset, column in pairs
        ]
    )
    rows = []
    for (subset, column), name, qs in zip(
        pairs, masked_df.columns, quartiles_fn(masked_df, masked_df.columns)
    ):
        fields = {
            "subset": lit(subset),
            "column_name": lit(column),
            **stats_fn(col(name), qs),
        }
        rows.append(
            struct(*[_as_column(value).alias(field) for field, value in fields.items()])
        )
    report_df = masked_df.agg(array(*rows).alias("rows")).select(inline("rows"))
    return report_df if subsets else report_df.drop("subset")


def _as_column(value: Column | float | None) -> Column:
    return value if isinstance(value, Column) else lit(value).cast("double")
