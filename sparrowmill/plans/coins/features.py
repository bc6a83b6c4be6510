"""Forecasting features, next-day targets and the chronological train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, ln, month, weekday

from sparrowmill.functions.dates import encode_cyclical
from sparrowmill.plans.coins.analysis import COIN_SERIES, DAYS_PER_WEEK
from sparrowmill.plans.coins.payload import parse_payload, usd
from sparrowmill.plans.coins.store import DAY_KEY
from sparrowmill.session import run_concurrently, get_task_count
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import read_for_parsing, read_table

HOLIDAY_COUNTRIES = ("US", "CN")
# Rolling features are named <input prefix>_<statistic suffix>, e.g. volume_trend.
ROLLING_INPUT_COLUMNS = {"log": "log_price", "volume": "log_volume"}
ROLLING_STAT_SUFFIXES = {"mean": "trend", "variance": "variance", "skewness": "skew"}
TEST_FRACTION = Fraction(1, 5)
TARGET = "target_log_price"
NON_FEATURE_COLUMNS = (*DAY_KEY, "volume_usd", TARGET, "target_price")
# Input features for the forecasting models.
SELECTED_FEATURES = [
    "log_price",
    "lag_1",
    "log_trend",
    "log_skew",
    "volume_trend",
    "volume_skew",
]


def extract_volumes(prices: DataFrame) -> DataFrame:
    """Return prices with their trading volume, dropping the raw JSON so that it is never shuffled."""
    parsed_df = prices.withColumn("payload", parse_payload("full_json_response"))
    return parsed_df.select(
        *DAY_KEY, "price_usd", usd(col("payload"), "total_volume").alias("volume_usd")
    )


def build_feature_table(
    price_extract: DataFrame,
    calendar: DataFrame,
    countries: Sequence[str] = HOLIDAY_COUNTRIES,
) -> DataFrame:
    """Build 20 features and two next-day targets per coin and day. Undefined values are null."""
    # There is at most one row per calendar date, so the holidays are always small enough to broadcast.
    holidays = (
        calendar.where(col("country").isin(*countries))
        .select("holiday_date")
        .distinct()
    )
    daily_df = (
        price_extract.join(
            broadcast(holidays), col("data_date") == col("holiday_date"), "left"
        )
        .withColumns(
            {"log_price": ln("price_usd"), "log_volume": ln(col("volume_usd") + 1)}
        )
        .repartition(get_task_count(price_extract.sparkSession), "coin_id")
    )
    rolling_stats = {
        prefix: COIN_SERIES.rolling(
            col(col_name), DAYS_PER_WEEK, list(ROLLING_STAT_SUFFIXES)
        )
        for prefix, col_name in ROLLING_INPUT_COLUMNS.items()
    }
    derived_cols = {
        **{
            f"{prefix}_{suffix}": col(prefix)[stat]
            for prefix in rolling_stats
            for stat, suffix in ROLLING_STAT_SUFFIXES.items()
        },
        **{
            f"lag_{lag}": COIN_SERIES.previous("log_price", lag)
            for lag in range(1, DAYS_PER_WEEK + 1)
        },
        "is_holiday": col("holiday_date").isNotNull().cast("int"),
        **encode_cyclical("weekday", weekday("data_date"), 7),
        **encode_cyclical("month", month("data_date"), 12),
        TARGET: COIN_SERIES.following("log_price"),
        "target_price": COIN_SERIES.following("price_usd"),
    }
    features = daily_df.withColumns(rolling_stats).withColumns(derived_cols)
    return features.select(
        *DAY_KEY, "volume_usd", "log_price", "log_volume", *derived_cols
    )


def build_model_dataset(features: DataFrame) -> DataFrame:
    """Drop rows with nulls and assign the last 20% of each coin's remaining rows to the test split."""
    return COIN_SERIES.split_by_time(features.dropna(), TEST_FRACTION)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    price_extract = extract_volumes(read_for_parsing(spark, data_dir, "coin_raw_data"))
    return build_feature_table(
        price_extract, read_table(spark, data_dir, "holiday_calendar")
    )


def run_feature_table(
    prices: DataFrame, calendar: DataFrame, out_dir: str
) -> DataFrame:
    """Snapshot the price extract, report volume coverage and write the feature table."""
    outputs = OutputFolder(prices.sparkSession, out_dir)
    price_extract = outputs.write("price_extract", extract_volumes(prices))
    coverage = price_extract.agg(
        count("volume_usd").alias("with_volume"),
        count_if(col("volume_usd").isNull()).alias("without_volume"),
    )
    features, _ = run_concurrently(
        prices.sparkSession,
        lambda: outputs.write("features", build_feature_table(price_extract, calendar)),
        lambda: outputs.report("volume_coverage", coverage),
    )
    return features


def coin_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecasting features and next-day targets for every stored price."""
    prices = read_for_parsing(spark, data_dir, "coin_raw_data")
    return run_feature_table(
        prices,
        read_table(spark, data_dir, "holiday_calendar"),
        create_scratch_dir(spark, "features"),
    )


def coin_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with the six selected features and the target, split chronologically."""
    return build_model_dataset(load_features(spark, data_dir)).select(
        *DAY_KEY, "split", *SELECTED_FEATURES, TARGET
    )
