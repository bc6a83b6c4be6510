"""Two binary classifiers that are fitted on the cluster and stored as a small set of parameters.

A fitted model is saved as JSON and scored as a column expression, in both batch and streaming jobs.
A model fitted on a single class predicts it with probability 1; one fitted on empty input predicts 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, lit, var_pop

from sparrowmill.functions.values import total

VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Minimise the total log loss plus an L2 penalty of half the sum of squared coefficients.

        The intercept is not regularised. Duplicate rows are aggregated into weights first, so each
        optimiser iteration reads every distinct row once.
        """
        row_count = df.count()
        if not row_count:
            return cls(dict.fromkeys(feature_cols, 0.0), 0.0)
        vector = array_to_vector(
            array(*[col(name).cast("double") for name in feature_cols])
        )
        training_df = (
            df.groupBy(*feature_cols, label_col).count().withColumn("features", vector)
        )
        model = LogisticRegression(
            labelCol=label_col,
            weightCol="count",
            regParam=1 / row_count,
            standardization=False,
            tol=1e-14,
            maxIter=200,
        ).fit(training_df)
        return cls(
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    def log_odds(self) -> Column:
        terms = [
            col(name).cast("double") * weight
            for name, weight in self.coefficients.items()
        ]
        return total(terms) + self.intercept


@dataclass(frozen=True)
class GaussianBayesModel:
    """Gaussian naive Bayes. ``normals`` maps each feature to its [mean, variance] for class 0, then class 1."""

    prior_log_odds: float
    normals: dict[str, list[list[float]]]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> GaussianBayesModel:
        """Fit the model, computing per-class and overall moments in a single aggregation."""
        values = [col(name).cast("double") for name in feature_cols]
        moments_df = df.rollup(label_col).agg(
            count("*").alias("rows"),
            array(*map(avg, values)).alias("means"),
            array(*map(var_pop, values)).alias("variances"),
        )
        class_stats = {row[label_col]: row for row in moments_df.collect()}
        if 0 not in class_stats and 1 not in class_stats:
            return cls(0.0, {})
        if 0 not in class_stats or 1 not in class_stats:
            return cls(math.inf if 1 in class_stats else -math.inf, {})
        epsilon = VARIANCE_SMOOTHING * (max(class_stats[None].variances) or 1.0)
        normals = {
            name: [
                [class_stats[label].means[i], class_stats[label].variances[i] + epsilon]
                for label in (0, 1)
            ]
            for i, name in enumerate(feature_cols)
        }
        return cls(math.log(class_stats[1].rows / class_stats[0].rows), normals)

    def log_odds(self) -> Column:
        def log_density(name: str, mean: float, variance: float) -> Column:
            return (
                -(
                    (col(name).cast("double") - mean) ** 2 / variance
                    + math.log(variance)
                )
                / 2
            )

        log_ratios = [
            log_density(name, *pos) - log_density(name, *neg)
            for name, (neg, pos) in self.normals.items()
        ]
        return total([lit(self.prior_log_odds), *log_ratios])


def prediction_columns(log_odds: Column) -> dict[str, Column]:
    """Return the ``probability`` of class 1 and the ``predicted`` label, which is 1 if the probability exceeds 0.5."""
    probability = 1 / (1 + exp(-log_odds))
    return {"probability": probability, "predicted": (probability > 0.5).cast("int")}
