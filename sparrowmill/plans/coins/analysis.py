"""Monthly averages, drop streaks, risk classes and recent performance of the stored prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    create_map,
    explode,
    lead,
    lit,
    month,
    nullif,
    try_divide,
    when,
)

from sparrowmill.functions.values import first_match
from sparrowmill.operators.cleaning import validate_primary_key
from sparrowmill.operators.joins import lookup_join
from sparrowmill.operators.timeseries import DailySeries
from sparrowmill.plans.coins.payload import extract_usd_decimal, parse_payload
from sparrowmill.plans.coins.store import DAY_KEY, month_bucket
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import read_table

COIN_SERIES = DailySeries("coin_id", "data_date")
DAYS_PER_WEEK = 7
RECENT_DAYS = 30
TRACKED_COINS = ("aurivex", "nimbrel-chain", "quovanta")
# Order matters: a coin gets the first class for which its worst daily return is at or below the threshold.
RISK_THRESHOLDS = {"High Risk": Decimal("-0.5"), "Medium Risk": Decimal("-0.2")}


def compute_monthly_averages(prices: DataFrame) -> DataFrame:
    """Compute the exact mean price per coin and month, rounded half up to cents."""
    avg_price = avg("price_usd").cast("decimal(20,2)")
    return prices.groupBy("coin_id", month_bucket()).agg(avg_price.alias("avg_price"))


def find_drop_streaks(prices: DataFrame) -> DataFrame:
    """Return each streak of consecutive price drops with its preceding, lowest and following prices."""
    renames = {
        "length": "drop_count",
        "before": "price_before",
        "bottom": "bottom_price",
        "after": "next_price",
    }
    return (
        COIN_SERIES.falling_runs(prices, "price_usd")
        .drop("opening")
        .withColumnsRenamed(renames)
    )


def get_latest_market_caps(prices: DataFrame) -> DataFrame:
    """Return the market cap from each coin's latest row; only that row's JSON is processed after the scan."""
    latest_dates = prices.groupBy("coin_id").agg(F.max("data_date").alias("data_date"))
    latest_prices = lookup_join(prices, latest_dates, DAY_KEY).withColumnRenamed(
        "full_json_response", "json"
    )
    market_cap = extract_usd_decimal(
        col("payload"), col("json"), "market_cap", "decimal(38,10)"
    )
    return latest_prices.withColumn("payload", parse_payload("json")).select(
        "coin_id", market_cap.alias("latest_market_cap_usd")
    )


def compute_streak_recoveries(
    prices: DataFrame, length_threshold: int = 3
) -> DataFrame:
    """Compute each coin's mean positive gain from the lows of its drop streaks, with its latest market cap.

    Only streaks longer than ``length_threshold`` qualify. Variant 'next_day' measures the gain on the row
    after the streak, and 'next_streak' on the first down day of the coin's next qualifying streak.
    """
    streaks = COIN_SERIES.falling_runs(prices, "price_usd").where(
        col("length") > length_threshold
    )
    next_opening = lead("opening").over(
        Window.partitionBy("coin_id").orderBy("start_date")
    )
    recovery_prices = create_map(
        lit("next_day"), "after", lit("next_streak"), "next_opening"
    )
    gain = col("recovery") - col("bottom")
    return (
        streaks.withColumn("next_opening", next_opening)
        .select(
            "coin_id", "bottom", explode(recovery_prices).alias("variant", "recovery")
        )
        .where(gain > 0)
        .groupBy("variant", "coin_id")
        .agg(
            count("*").alias("recoveries"),
            avg(gain).cast("decimal(20,2)").alias("avg_recovery_gain_usd"),
        )
        .join(get_latest_market_caps(prices), "coin_id")
        .select(
            "variant",
            "coin_id",
            "recoveries",
            "avg_recovery_gain_usd",
            "latest_market_cap_usd",
        )
    )


def add_risk_and_trend(prices: DataFrame) -> DataFrame:
    """Add the coin's worst intra-month daily return, risk class and 7-day rolling statistics to each price."""
    price = col("price_usd")
    prev_price = col("earlier")
    same_month = month("data_date") == month(COIN_SERIES.previous("data_date"))
    windowed_df = prices.withColumns(
        {
            "earlier": when(same_month, nullif(COIN_SERIES.previous(price), lit(0))),
            "week": COIN_SERIES.rolling(
                price.cast("double"), DAYS_PER_WEEK, ["mean", "variance"]
            ),
        }
    )
    daily_return = (price - prev_price).cast("double") / prev_price.cast("double")
    # Compare decimal products instead of dividing so that a drop of exactly 20% meets the threshold.
    signed_change = when(prev_price > 0, price - prev_price).otherwise(
        prev_price - price
    )
    risk_conditions = {
        risk_class: bool_or(signed_change <= F.abs(prev_price) * threshold).over(
            COIN_SERIES.whole
        )
        for risk_class, threshold in RISK_THRESHOLDS.items()
    }
    return windowed_df.select(
        *DAY_KEY,
        price,
        F.min(daily_return).over(COIN_SERIES.whole).alias("worst_change"),
        first_match(risk_conditions, "Low Risk").alias("risk_type"),
        col("week.mean").alias("trend_7d"),
        col("week.variance").alias("variance_7d"),
    )


def recent_prices(
    prices: DataFrame, lookback_days: int = RECENT_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return ``lookback_days`` days of prices through ``as_of`` (default: the table's latest date, not today)."""
    daily_prices = prices.select(*DAY_KEY, "price_usd")
    as_of = as_of or daily_prices.agg(F.max("data_date")).first()[0]
    if as_of is None:
        return daily_prices
    return daily_prices.where(
        col("data_date").between(as_of - timedelta(lookback_days - 1), as_of)
    )


def rebase_prices(prices: DataFrame) -> DataFrame:
    """Add the ratio of each price to the same coin's price on the earliest date in the whole table."""
    base_date = prices.agg(F.min("data_date")).scalar()
    base_price = F.max(when(col("data_date") == base_date, col("price_usd"))).over(
        COIN_SERIES.whole
    )
    return prices.withColumn(
        "rebased",
        try_divide(col("price_usd").cast("double"), base_price.cast("double")),
    )


def run_price_pivot(
    prices: DataFrame, out_dir: str, coins: Sequence[str] = TRACKED_COINS
) -> DataFrame:
    """Snapshot the recent prices and pivot ``coins`` into columns. Fails on duplicate (coin, date) keys."""
    snapshot = OutputFolder(prices.sparkSession, out_dir).write(
        "recent_prices", recent_prices(prices)
    )
    validate_primary_key(snapshot, DAY_KEY)
    pivot_cols = [
        F.max(when(col("coin_id") == coin, col("price_usd"))).alias(
            coin.replace("-", "_")
        )
        for coin in coins
    ]
    return (
        snapshot.where(col("coin_id").isin(*coins))
        .groupBy("data_date")
        .agg(*pivot_cols)
    )


def coin_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per coin and calendar month."""
    return compute_monthly_averages(read_table(spark, data_dir, "coin_raw_data"))


def coin_drop_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all streaks of consecutive price drops for each coin."""
    return find_drop_streaks(read_table(spark, data_dir, "coin_raw_data"))


def coin_streak_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's average recovery gain after more than three consecutive price drops."""
    return compute_streak_recoveries(read_table(spark, data_dir, "coin_raw_data"))


def coin_risk_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices with the coin's risk class and 7-day rolling mean and variance."""
    return add_risk_and_trend(read_table(spark, data_dir, "coin_raw_data"))


def coin_recent_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the last 30 days of prices for the tracked coins into one row per day."""
    return run_price_pivot(
        read_table(spark, data_dir, "coin_raw_data"), create_scratch_dir(spark, "pivot")
    )


def coin_rebased_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase the last 30 days of prices to a common start date to compare performance across coins."""
    return rebase_prices(recent_prices(read_table(spark, data_dir, "coin_raw_data")))
