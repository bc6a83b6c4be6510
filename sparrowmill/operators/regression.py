"""Fit a separate regression model for each of many daily time series.

Spark's estimators fit one model per job. This module distributes the series and fits them in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from sparrowmill.models.forest import RandomForest, fit_forest
from sparrowmill.models.linear import LinearModel
from sparrowmill.models.matrices import column_matrix
from sparrowmill.operators.timeseries import DailySeries
from sparrowmill.session import get_task_count

# Target workload (training rows * trees) per sub-forest, or "grove". Long series use several sub-forests.
GROVE_SAMPLES = 40_000

LinearFit = Callable[[np.ndarray, np.ndarray], LinearModel]


@dataclass(frozen=True)
class SeriesRegression:
    """Per-series regression of ``target`` on ``inputs``, fitted on rows where ``split`` is 'train'.

    Forecasts are one step ahead: each uses the row's observed inputs, never an earlier forecast.
    """

    series: DailySeries
    inputs: Sequence[str]
    target: str

    def linear_forecasts(
        self, rows: DataFrame, fit_fns: Mapping[str, LinearFit]
    ) -> DataFrame:
        """Return the key, day, split and target of every row, plus one forecast column per named model."""

        def forecast(table: pa.Table) -> pa.Table:
            train = self._train_arrays(table)
            features = column_matrix(table, self.inputs)
            return self._labelled(
                table,
                {
                    name: fit_fn(*train).predict(features)
                    for name, fit_fn in fit_fns.items()
                },
            )

        return self.series.per_key(self._needed(rows), forecast, self._schema(*fit_fns))

    def coefficients(self, rows: DataFrame, fit_fn: LinearFit) -> DataFrame:
        """Return the key, feature, coefficient and intercept for each series' linear model."""

        def fit_coefs(table: pa.Table) -> pa.Table:
            model = fit_fn(*self._train_arrays(table))
            intercepts = [model.intercept] * len(self.inputs)
            return pa.table(
                {
                    "feature": self.inputs,
                    "coefficient": model.coefficients,
                    "intercept": intercepts,
                }
            )

        return self.series.per_key(
            self._needed(rows),
            fit_coefs,
            "feature string, coefficient double, intercept double",
        )

    def forest_forecasts(self, rows: DataFrame, trees: int, seed: int) -> DataFrame:
        """Return the key, day, split and target of every row, plus its series' random forest ``forecast``."""

        def forecast(table: pa.Table, subforest: RandomForest) -> pa.Table:
            predictions = subforest.predict(column_matrix(table, self.inputs))
            return self._labelled(
                table, {"share": predictions * (subforest.trees / trees)}
            )

        weighted_df = self._per_grove(
            rows, trees, seed, forecast, self._schema("share")
        )
        return weighted_df.groupBy(self.series.key, *self._labels).agg(
            F.sum("share").alias("forecast")
        )

    def forest_importances(self, rows: DataFrame, trees: int, seed: int) -> DataFrame:
        """Return the key, feature and ``importance`` (fraction of total gain, or 0 if the forest has no splits)."""

        def get_gains(_: pa.Table, subforest: RandomForest) -> pa.Table:
            return pa.table({"feature": self.inputs, "gain": subforest.gains})

        importance = zeroifnull(
            try_divide("gain", F.sum("gain").over(self.series.whole))
        )
        return (
            self._per_grove(
                rows.where(col("split") == "train"),
                trees,
                seed,
                get_gains,
                "feature string, gain double",
            )
            .groupBy(self.series.key, "feature")
            .agg(F.sum("gain").alias("gain"))
            .select(self.series.key, "feature", importance.alias("importance"))
        )

    def _per_grove(
        self,
        rows: DataFrame,
        trees: int,
        seed: int,
        func: Callable[[pa.Table, RandomForest], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Fit each series' sub-forests and apply ``func`` to each one.

        Trees are independent, so a long series' trees are distributed across tasks that each get the full series.
        """

        def fit_and_apply(table: pa.Table) -> pa.Table:
            idx, n_subforests = (table[name][0].as_py() for name in ("grove", "groves"))
            return func(
                table,
                fit_forest(
                    *self._train_arrays(table),
                    len(range(idx, trees, n_subforests)),
                    seed + idx,
                ),
            )

        train_count = count_if(col("split") == "train").over(self.series.whole)
        replicated_df = (
            self._needed(rows)
            .withColumn(
                "groves", least(ceil(train_count * trees / GROVE_SAMPLES), lit(trees))
            )
            .withColumn("grove", explode(sequence(lit(0), col("groves") - 1)))
            .repartition(get_task_count(rows.sparkSession), self.series.key, "grove")
        )
        return self.series.per_key(
            replicated_df, fit_and_apply, schema, also_by=["grove"]
        )

    @property
    def _labels(self) -> list[str]:
        return [self.series.day, "split", self.target]

    def _needed(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.series.key, *self._labels, *self.inputs)

    def _schema(self, *forecast_cols: str) -> str:
        numeric_fields = [f"{name} double" for name in (self.target, *forecast_cols)]
        return ", ".join([f"{self.series.day} date", "split string", *numeric_fields])

    def _labelled(
        self, table: pa.Table, forecasts: Mapping[str, np.ndarray]
    ) -> pa.Table:
        return pa.table({name: table[name] for name in self._labels} | forecasts)

    def _train_arrays(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        train = table.filter(pc.equal(table["split"], "train"))
        return column_matrix(train, self.inputs), train[self.target].to_numpy()
