"""Keyed tables for daily prices, monthly min/max prices and rejected API responses.

Every merge is idempotent and independent of batch order, so a load that fails between
table writes can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc, when

from sparrowmill.functions.dates import DayRange
from sparrowmill.operators.ordering import get_latest_records
from sparrowmill.plans.coins.payload import PRICE_TYPE
from sparrowmill.plans.coins.responses import is_accepted, judge_responses
from sparrowmill.session import run_concurrently
from sparrowmill.sources.keyed import KeyedTable, TableLayout
from sparrowmill.sources.schemas import SCHEMAS
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_for_parsing, read_table

DAY_KEY = ["coin_id", "data_date"]
MONTH_KEY = ["coin_id", "month_bucket"]
# Version raw rows by fetch so that a late-arriving older response can't overwrite a newer one.
VERSION_COLUMNS = ["fetched_at", "fetch_id"]

RAW_LAYOUT = TableLayout(
    schema=f"{SCHEMAS['coin_raw_data']}, fetched_at timestamp, fetch_id bigint",
    key=tuple(DAY_KEY),
    partition="date_format(data_date, 'yyyy-MM-dd')",
)
SUMMARY_LAYOUT = TableLayout(
    schema=f"coin_id string, month_bucket date, min_price_usd {PRICE_TYPE}, max_price_usd {PRICE_TYPE}",
    key=tuple(MONTH_KEY),
    partition="date_format(month_bucket, 'yyyy-MM')",
)
REJECTS_LAYOUT = TableLayout(
    schema=f"{SCHEMAS['coin_responses']}, verdict string",
    key=("fetch_id",),
    partition="date_format(fetched_at, 'yyyy-MM-dd')",
)


def month_bucket() -> Column:
    return trunc("data_date", "month").alias("month_bucket")


def monthly_extremes(prices: DataFrame) -> DataFrame:
    """Return the min and max price per coin and month, omitting months with no non-null price."""
    return widest_extremes(_to_summary_rows(prices))


def _to_summary_rows(prices: DataFrame) -> DataFrame:
    """Map each non-null price to a summary row with that price as both min and max."""
    price = col("price_usd")
    min_max_cols = price.alias("min_price_usd"), price.alias("max_price_usd")
    return prices.where(price.isNotNull()).select(
        "coin_id", month_bucket(), *min_max_cols
    )


def widest_extremes(extremes: DataFrame) -> DataFrame:
    return extremes.groupBy(MONTH_KEY).agg(
        F.min("min_price_usd").alias("min_price_usd"),
        F.max("max_price_usd").alias("max_price_usd"),
    )


class PriceStore:
    """The raw price, monthly summary and rejects tables, stored under one directory."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.path = store_dir
        self.raw = KeyedTable(spark, f"{store_dir}/raw", RAW_LAYOUT)
        self.summary = KeyedTable(spark, f"{store_dir}/monthly_summary", SUMMARY_LAYOUT)
        self.rejects = KeyedTable(spark, f"{store_dir}/rejects", REJECTS_LAYOUT)

    def exists(self) -> bool:
        return self.raw.exists()

    def create(self, prices: DataFrame, *, check_keys: bool = True) -> None:
        """Overwrite the raw table with ``prices``, rebuild the summary and clear the rejects.

        Invalid keys raise an error when ``check_keys`` is set.
        """
        self.raw.replace(prices, check_key=check_keys)
        self.summary.replace(monthly_extremes(self.raw.read()), check_key=check_keys)
        self.rejects.clear()

    def prices(self, date_range: DayRange | None = None) -> DataFrame:
        """Return a snapshot of the stored prices, optionally filtered to a date range."""
        if date_range is None:
            return self.raw.read().drop(*VERSION_COLUMNS)
        return (
            self.raw.read(date_range.touches)
            .where(date_range.holds(col("data_date")))
            .drop(*VERSION_COLUMNS)
        )

    def load(self, validated_df: DataFrame) -> None:
        """Load a checkpointed batch of validated responses.

        Prices are written before the summary; rejects are written concurrently.
        """

        def write_accepted() -> None:
            self.upsert_prices(validated_df)
            self.widen_summary(validated_df)

        rejected_df = validated_df.where(~is_accepted())
        run_concurrently(
            self.spark,
            write_accepted,
            lambda: self.rejects.upsert(rejected_df, lambda df: df.distinct()),
        )

    def upsert_prices(
        self, validated_df: DataFrame, *, check_key: bool = False
    ) -> None:
        """Upsert accepted responses into the raw table, keeping the latest fetch per coin and date."""
        updates_df = validated_df.where(is_accepted()).withColumnRenamed(
            "body", "full_json_response"
        )
        self.raw.upsert(
            updates_df,
            lambda df: get_latest_records(df, DAY_KEY, VERSION_COLUMNS),
            check_key=check_key,
        )

    def widen_summary(self, validated_df: DataFrame) -> None:
        """Merge accepted prices into the monthly min/max. Corrections never narrow the stored range."""
        self.summary.upsert(_to_summary_rows(validated_df), widest_extremes)


def create_scratch_store(spark: SparkSession, data_dir: str) -> PriceStore:
    """Create a scratch store from a copy of ``coin_raw_data``, leaving the source unchanged.

    Key validation is skipped because the source is already keyed.
    """
    store = PriceStore(spark, create_scratch_dir(spark, "prices"))
    store.create(read_table(spark, data_dir, "coin_raw_data"), check_keys=False)
    return store


def run_table_creation(prices: DataFrame, store_dir: str) -> DataFrame:
    """Create or replace the raw and monthly summary tables, and return the stored summary."""
    store = PriceStore(prices.sparkSession, store_dir)
    store.create(prices)
    return store.summary.read()


def run_raw_upsert(responses: DataFrame, store_dir: str) -> DataFrame:
    """Upsert responses into the raw table and return it with each row's origin: kept, updated or inserted."""
    store = PriceStore(responses.sparkSession, store_dir)
    before_df = store.raw.read().select(
        *DAY_KEY, struct(*VERSION_COLUMNS).alias("earlier")
    )
    store.upsert_prices(checkpoint(judge_responses(responses)), check_key=True)
    after_df = store.raw.read()
    # Only rows that came from a fetch can have changed, so skip the join for the rest.
    is_fetched = col("fetch_id").isNotNull()
    origin = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == struct(*VERSION_COLUMNS), "kept")
        .otherwise("updated")
    )
    fetched_df = (
        after_df.where(is_fetched)
        .join(before_df, DAY_KEY, "left")
        .withColumn("origin", origin)
        .drop("earlier")
    )
    return (
        after_df.where(~is_fetched)
        .withColumn("origin", lit("kept"))
        .unionByName(fetched_df)
        .drop(*VERSION_COLUMNS)
    )


def flag_stale(summary: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``is_stale``, true when a month's stored min/max no longer matches its current prices."""
    min_max = struct("min_price_usd", "max_price_usd")
    current_df = monthly_extremes(prices).select(*MONTH_KEY, min_max.alias("current"))
    is_stale = ~min_max.eqNullSafe(col("current"))
    return summary.join(current_df, MONTH_KEY, "left").select(
        *summary.columns, is_stale.alias("is_stale")
    )


def coin_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new price store and return its monthly summary."""
    return run_table_creation(
        read_table(spark, data_dir, "coin_raw_data"),
        create_scratch_dir(spark, "prices"),
    )


def coin_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices after upserting all responses, keeping the latest fetch per coin and date."""
    return run_raw_upsert(
        read_for_parsing(spark, data_dir, "coin_responses"),
        create_scratch_store(spark, data_dir).path,
    )


def coin_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all accepted responses into the monthly min/max and flag rows left stale by a correction."""
    stored_df = read_table(spark, data_dir, "coin_raw_data").drop("full_json_response")
    validated_df = judge_responses(read_for_parsing(spark, data_dir, "coin_responses"))
    store = PriceStore(spark, create_scratch_dir(spark, "prices"))
    accepted_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            validated_df.where(is_accepted()).select(
                *stored_df.columns, *VERSION_COLUMNS
            )
        ),
        lambda: store.summary.replace(monthly_extremes(stored_df), check_key=False),
    )
    store.widen_summary(accepted_df)
    latest_df = get_latest_records(
        stored_df.unionByName(accepted_df, allowMissingColumns=True),
        DAY_KEY,
        VERSION_COLUMNS,
    )
    return flag_stale(store.summary.read(), latest_df)
