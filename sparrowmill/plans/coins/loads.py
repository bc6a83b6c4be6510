"""Daily incremental load and date range backfill of coin prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
)

from sparrowmill.functions.dates import DayRange
from sparrowmill.functions.values import first_match
from sparrowmill.plans.coins.landing import land_responses
from sparrowmill.plans.coins.responses import is_accepted, judge_responses
from sparrowmill.plans.coins.store import DAY_KEY, PriceStore, create_scratch_store
from sparrowmill.session import run_concurrently, get_task_count
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_for_parsing, read_table


def run_daily_load(
    responses: DataFrame,
    store_dir: str,
    out_dir: str,
    day: str,
    coins: Sequence[str] | None = None,
    store_prices: bool = True,
) -> DataFrame:
    """Write one day's API responses to the landing zone and, if ``store_prices``, upsert them into the price store.

    Returns one row per coin with a response: its outcome ('inserted', 'updated' or 'failed') and its stored price
    and monthly min/max after the load. If ``store_prices`` is false, the outcome is what the upsert would do.
    """
    date_range = DayRange.parse(day, day)
    spark = responses.sparkSession
    store = PriceStore(spark, store_dir)
    outputs = OutputFolder(spark, out_dir)
    daily_df = responses.where(col("date_iso") == day)
    validated_df = checkpoint(
        judge_responses(
            daily_df if coins is None else daily_df.where(col("coin_id").isin(*coins))
        )
    )
    existing_coins = store.prices(date_range).select(
        "coin_id", lit(True).alias("known")
    )
    rejected_df = validated_df.where(~is_accepted()).select(
        "fetch_id", "coin_id", col("verdict").alias("reason")
    )
    run_concurrently(
        spark,
        lambda: land_responses(validated_df, f"{store_dir}/landing"),
        lambda: outputs.write("rejected_responses", rejected_df.distinct()),
        lambda: store.load(validated_df) if store_prices else None,
    )

    outcome = first_match(
        {"failed": ~col("loaded"), "updated": col("known")}, "inserted"
    )
    monthly_summary = store.summary.read(date_range.touches).where(
        col("month_bucket") == date_range.first.replace(day=1)
    )
    return (
        validated_df.groupBy("coin_id")
        .agg(bool_or(is_accepted()).alias("loaded"))
        .join(existing_coins, "coin_id", "left")
        .join(store.prices(date_range), "coin_id", "left")
        .join(monthly_summary, "coin_id", "left")
        .select(
            "coin_id",
            outcome.alias("outcome"),
            "price_usd",
            col("min_price_usd").alias("month_min_usd"),
            col("max_price_usd").alias("month_max_usd"),
        )
    )


def run_backfill(
    responses: DataFrame, store_dir: str, out_dir: str, start: str, end: str
) -> DataFrame:
    """Upsert the API responses for ``start`` through ``end`` into the price store in a single batch.

    Returns one row per coin and day with its status ('loaded', 'failed' or 'not_fetched') and stored price after
    the load. Also writes the failed days with their reasons and the number of loaded days per coin.
    """
    date_range = DayRange.parse(start, end)
    spark = responses.sparkSession
    store = PriceStore(spark, store_dir)
    outputs = OutputFolder(spark, out_dir)
    validated_df = checkpoint(
        judge_responses(responses.where(col("date_iso").between(start, end)))
    )
    store.load(validated_df)

    load_results = (
        validated_df.dropna(subset="data_date")
        .groupBy(DAY_KEY)
        .agg(
            bool_or(is_accepted()).alias("loaded"),
            sort_array(collect_set("verdict")).alias("reasons"),
        )
    )
    status = first_match(
        {"loaded": col("loaded"), "failed": ~col("loaded")}, "not_fetched"
    )
    status_df = outputs.write(
        "day_status",
        responses.select("coin_id")
        .distinct()
        .repartition(get_task_count(spark))
        .withColumn("data_date", explode(date_range.days()))
        .join(load_results, DAY_KEY, "left")
        .join(store.prices(date_range), DAY_KEY, "left")
        .select(*DAY_KEY, status.alias("status"), "price_usd"),
    )
    load_counts = status_df.groupBy("coin_id").agg(
        count_if(col("status") == "loaded").alias("loaded_days"),
        count("*").alias("days"),
    )
    run_concurrently(
        spark,
        lambda: outputs.write(
            "failed_days", load_results.where(~col("loaded")).drop("loaded")
        ),
        lambda: outputs.write("loaded_days", load_counts),
    )
    return status_df


def coin_daily_load(
    spark: SparkSession, data_dir: str, day: str = "2025-10-30"
) -> DataFrame:
    """Run the daily load against a copy of the price store and return the outcome per coin."""
    responses = read_table(spark, data_dir, "coin_responses")
    return run_daily_load(
        responses,
        create_scratch_store(spark, data_dir).path,
        create_scratch_dir(spark, "daily"),
        day,
    )


def coin_range_backfill(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-11-04",
    end: str = "2025-11-03",
) -> DataFrame:
    """Backfill a copy of the price store (one year by default) and return the status per coin and day."""
    responses = read_for_parsing(spark, data_dir, "coin_responses")
    return run_backfill(
        responses,
        create_scratch_store(spark, data_dir).path,
        create_scratch_dir(spark, "backfill"),
        start,
        end,
    )
