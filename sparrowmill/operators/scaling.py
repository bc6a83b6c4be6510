"""Feature scalers that are fitted in a single aggregation, saved as JSON and applied as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, struct


@dataclass(frozen=True)
class Scaler:
    """Maps each column x to (x - origin) / unit."""

    origins: dict[str, float]
    units: dict[str, float]

    def columns(self) -> dict[str, Column]:
        return {
            name: (col(name) - offset) / self.units[name]
            for name, offset in self.origins.items()
        }


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column to [0, 1]. Constant columns map to 0."""
    return _fit_scaler(df, columns, F.min, lambda value: F.max(value) - F.min(value))


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler giving mean 0 and population standard deviation 1. Constant columns are only centred."""
    return _fit_scaler(df, columns, avg, stddev_pop)


def _fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    offset_fn: Callable[[Column], Column],
    scale_fn: Callable[[Column], Column],
) -> Scaler:
    values = {name: col(name).cast("double") for name in columns}
    offsets, scales = df.agg(
        struct(*[offset_fn(value).alias(name) for name, value in values.items()]),
        struct(*[scale_fn(value).alias(name) for name, value in values.items()]),
    ).first()
    return Scaler(
        {name: offsets[name] or 0.0 for name in columns},
        {name: scales[name] or 1.0 for name in columns},
    )
