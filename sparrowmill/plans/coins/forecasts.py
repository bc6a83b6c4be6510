"""Per-coin models: feature selection, next-day forecasting and model ranking."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when, zeroifnull

from sparrowmill.models.linear import fit_lasso, fit_ridge
from sparrowmill.models.matrices import column_matrix
from sparrowmill.operators.metrics import regression_scores
from sparrowmill.operators.regression import SeriesRegression
from sparrowmill.plans.coins.analysis import COIN_SERIES
from sparrowmill.plans.coins.features import (
    SELECTED_FEATURES,
    NON_FEATURE_COLUMNS,
    TARGET,
    extract_volumes,
    build_feature_table,
    build_model_dataset,
    load_features,
)
from sparrowmill.plans.coins.store import DAY_KEY
from sparrowmill.session import run_concurrently, get_task_count
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_for_parsing, read_table

MIN_TRAIN_ROWS = 20
LINEAR_MODELS = {
    "linear": partial(fit_ridge, penalty=0.0),
    "ridge": partial(fit_ridge, penalty=1.0),
    "lasso": partial(fit_lasso, penalty=1e-4),
}
FOREST_PARAMS = {"trees": 100, "seed": 42}
NEXT_PRICE_REGRESSION = SeriesRegression(COIN_SERIES, SELECTED_FEATURES, TARGET)
NEXT_RETURN_REGRESSION = SeriesRegression(
    COIN_SERIES,
    [name for name in SELECTED_FEATURES if name != "log_price"],
    "log_return",
)
# All features except the redundant lags and the month encoding.
CANDIDATE_FEATURES = [
    "log_price",
    "log_volume",
    "log_trend",
    "log_variance",
    "log_skew",
    "lag_1",
    "volume_trend",
    "volume_variance",
    "volume_skew",
    "is_holiday",
    "weekday_sin",
    "weekday_cos",
]
REDUNDANCY_THRESHOLD = 0.9
CONSTANT_TOLERANCE = 1e-9


def _build_eligible_dataset(features: DataFrame) -> DataFrame:
    return build_model_dataset(features).where(col("train_rows") >= MIN_TRAIN_ROWS)


def _filter_test_split(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(col("split") == "test").drop("split")


def compute_feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations on each coin's training rows; null if either feature is constant."""
    feature_names = sorted(set(features.columns) - set(NON_FEATURE_COLUMNS))
    row_idx, col_idx = np.triu_indices(len(feature_names), 1)
    pairs = pa.table(
        {
            "feature_a": np.take(feature_names, row_idx),
            "feature_b": np.take(feature_names, col_idx),
        }
    )

    def correlate(coin_rows: pa.Table) -> pa.Table:
        matrix = column_matrix(coin_rows, feature_names)
        masked_matrix = np.where(
            np.ptp(matrix, axis=0) < CONSTANT_TOLERANCE, np.nan, matrix
        )
        values = np.corrcoef(masked_matrix, rowvar=False)[row_idx, col_idx]
        return pairs.append_column(
            "correlation", pa.array(values, mask=np.isnan(values))
        )

    train_df = (
        _build_eligible_dataset(features)
        .where(col("split") == "train")
        .select(*DAY_KEY, *feature_names)
    )
    correlations = COIN_SERIES.per_key(
        train_df, correlate, "feature_a string, feature_b string, correlation double"
    )
    return correlations.withColumn(
        "is_redundant", zeroifnull(F.abs("correlation")) > REDUNDANCY_THRESHOLD
    )


def compute_feature_importances(features: DataFrame) -> DataFrame:
    """Rank each coin's candidate features by random forest feature importance."""
    regression = SeriesRegression(COIN_SERIES, CANDIDATE_FEATURES, TARGET)
    importances = regression.forest_importances(
        _build_eligible_dataset(features), **FOREST_PARAMS
    )
    return importances.withColumn(
        "rank",
        row_number().over(COIN_SERIES.whole.orderBy(desc("importance"), "feature")),
    )


def compute_lasso_coefficients(features: DataFrame) -> DataFrame:
    """Return each coin's lasso coefficients, ranking only the non-zero ones."""
    is_nonzero = col("coefficient") != 0
    rank = row_number().over(
        COIN_SERIES.whole.orderBy(is_nonzero.desc(), desc("coefficient"), "feature")
    )
    coefficients = NEXT_PRICE_REGRESSION.coefficients(
        _build_eligible_dataset(features), LINEAR_MODELS["lasso"]
    )
    return coefficients.withColumn("rank", when(is_nonzero, rank))


def forecast_test_split(features: DataFrame) -> DataFrame:
    """Return the actual and forecast values per coin, test day and model. Reads ``features`` twice."""
    dataset = _build_eligible_dataset(
        features.repartition(get_task_count(features.sparkSession), "coin_id")
    )
    linear_df = _filter_test_split(
        NEXT_PRICE_REGRESSION.linear_forecasts(dataset, LINEAR_MODELS)
    )
    forest_df = _filter_test_split(
        NEXT_PRICE_REGRESSION.forest_forecasts(dataset, **FOREST_PARAMS)
    ).withColumn("model", lit("forest"))
    return linear_df.unpivot(
        [*DAY_KEY, TARGET], list(LINEAR_MODELS), "model", "forecast"
    ).unionByName(forest_df)


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank each coin's models by ascending test RMSE, rounded to 12 decimals so float noise cannot break ties."""
    scores = regression_scores(predictions, ["coin_id", "model"], TARGET, "forecast")
    return (
        scores.withColumn("rmse", F.round("rmse", 12))
        .withColumnRenamed("rows", "test_rows")
        .withColumn(
            "rank", row_number().over(COIN_SERIES.whole.orderBy("rmse", "model"))
        )
    )


def run_leaderboard(prices: DataFrame, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Train and rank four models per coin from stored prices, writing the test predictions and leaderboard."""
    spark = prices.sparkSession
    outputs = OutputFolder(spark, out_dir)
    features = checkpoint(build_feature_table(extract_volumes(prices), calendar))
    predictions, _ = run_concurrently(
        spark,
        lambda: outputs.write("test_predictions", forecast_test_split(features)),
        lambda: outputs.report(
            "row_counts",
            {"rows": features.count(), "complete": features.dropna().count()},
        ),
    )
    return outputs.write("leaderboard", leaderboard(predictions))


def coin_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature correlations per coin and flag redundant pairs."""
    return compute_feature_correlations(load_features(spark, data_dir))


def coin_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 12 candidate features by random forest importance for each coin."""
    return compute_feature_importances(load_features(spark, data_dir))


def coin_lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's lasso coefficients for the selected features, ranking the non-zero ones."""
    return compute_lasso_coefficients(load_features(spark, data_dir))


def coin_linear_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day log prices on the test split using least squares and ridge regression."""
    estimators = {
        f"{name}_forecast": LINEAR_MODELS[name] for name in ("linear", "ridge")
    }
    return _filter_test_split(
        NEXT_PRICE_REGRESSION.linear_forecasts(
            _build_eligible_dataset(load_features(spark, data_dir)), estimators
        )
    )


def coin_forest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day log prices on the train and test splits using one random forest per coin."""
    return NEXT_PRICE_REGRESSION.forest_forecasts(
        _build_eligible_dataset(load_features(spark, data_dir)), **FOREST_PARAMS
    )


def coin_return_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day log returns, excluding the current price so the model cannot simply carry it forward."""
    features = load_features(spark, data_dir).withColumn(
        "log_return", col(TARGET) - col("log_price")
    )
    estimators = {"return_forecast": LINEAR_MODELS["ridge"]}
    return _filter_test_split(
        NEXT_RETURN_REGRESSION.linear_forecasts(
            _build_eligible_dataset(features), estimators
        )
    )


def coin_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four next-day price models per coin, evaluated on the last 20% of its days."""
    prices = read_for_parsing(spark, data_dir, "coin_raw_data")
    calendar = read_table(spark, data_dir, "holiday_calendar")
    return run_leaderboard(prices, calendar, create_scratch_dir(spark, "leaderboard"))
