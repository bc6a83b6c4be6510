"""Streaming redemption counts for the promotion experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sparrowmill.functions.dates import DayRange
from sparrowmill.functions.values import sum_or_zero
from sparrowmill.operators.quantiles import Fences
from sparrowmill.plans.promotions.loads import SEASON, clean_experiment_offers
from sparrowmill.plans.promotions.redemptions import (
    aggregate_order_lines,
    count_offers,
    count_redemptions,
)
from sparrowmill.sources.keyed import KeyedTable, TableLayout
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_table
from sparrowmill.streaming.inbox import (
    FILES_PER_BATCH,
    read_inbox,
    replay,
    run_available_now,
)

DAILY = TableLayout(
    schema="order_day date, test_group int, redemptions bigint, accepted bigint, accepted_volume double",
    key=("order_day", "test_group"),
    partition="year(order_day)",
)
NO_FENCES = Fences({})


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("redemptions", "accepted", "accepted_volume")
    ]
    return rows.groupBy(*DAILY.key).agg(*sum_exprs)


def run_redemption_stream(
    raw_offers: DataFrame,
    inbox: str,
    out_dir: str,
    season: DayRange = SEASON,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the redemption counts per day and test group from new order lines and return the table.

    A streaming query can't aggregate both before and after a join. Each micro-batch is therefore
    pre-aggregated and joined as a static DataFrame, and its totals are added to the table exactly once.
    """
    spark = raw_offers.sparkSession
    daily_table = KeyedTable(spark, f"{out_dir}/daily_redemptions", DAILY)
    offers = checkpoint(
        count_offers(clean_experiment_offers(raw_offers), season, NO_FENCES)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        redemptions = count_redemptions(
            checkpoint(aggregate_order_lines(batch_df, season, NO_FENCES)), offers
        ).select(
            *DAILY.key,
            col("rows").alias("redemptions"),
            when(col("accepted"), col("rows")).alias("accepted"),
            when(col("accepted"), col("volume")).alias("accepted_volume"),
        )
        daily_table.upsert(
            checkpoint(_sum_daily_counts(redemptions)),
            _sum_daily_counts,
            batch_id=batch_id,
        )

    orders = read_inbox(spark, inbox, "outlet_orders", files_per_batch)
    run_available_now(
        orders.writeStream.foreachBatch(upsert_batch),
        f"{out_dir}/checkpoints/daily_redemptions",
    )
    return daily_table.read()


def redemption_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines and return the daily redemptions per test group."""
    offers = read_table(spark, data_dir, "promo_offers")
    out_dir = create_scratch_dir(spark, "redemptions")
    return replay(
        spark,
        data_dir,
        "outlet_orders",
        lambda inbox: run_redemption_stream(offers, inbox, out_dir),
    )
