"""Streaming updates of price tables from API responses. Late data is never dropped, so there is no watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, shiftright, size

from sparrowmill.operators.ordering import get_latest_records
from sparrowmill.plans.coins.payload import PRICE_TYPE
from sparrowmill.plans.coins.responses import is_accepted, judge_responses
from sparrowmill.plans.coins.store import (
    MONTH_KEY,
    SUMMARY_LAYOUT,
    VERSION_COLUMNS,
    PriceStore,
    month_bucket,
    create_scratch_store,
)
from sparrowmill.sources.keyed import KeyedTable, TableLayout
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.streaming.inbox import (
    FILES_PER_BATCH,
    read_inbox,
    replay,
    run_available_now,
)

FETCH_BLOCK_BITS = 16
QUOTE_BUCKETS = 32
BLOCK_EXTREMES_LAYOUT = TableLayout(
    schema=f"{SUMMARY_LAYOUT.schema}, fetch_block bigint, fetches bigint",
    key=(*MONTH_KEY, "fetch_block"),
    partition=SUMMARY_LAYOUT.partition,
)
QUOTES_LAYOUT = TableLayout(
    schema=(
        "coin_id string, data_date date, fetched_at timestamp, fetch_id bigint, "
        f"price_usd {PRICE_TYPE}, market_cap_usd double"
    ),
    key=("coin_id",),
    partition=f"pmod(xxhash64(coin_id), {QUOTE_BUCKETS})",
)


def _read_accepted_responses(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    return judge_responses(
        read_inbox(spark, inbox, "coin_responses", files_per_batch)
    ).where(is_accepted())


def build_monthly_overview(store: PriceStore) -> DataFrame:
    """Join the raw table's day count and price sum per coin and month with the summary's min and max prices."""
    monthly_totals = (
        store.prices()
        .groupBy("coin_id", month_bucket())
        .agg(count("*").alias("day_count"), F.sum("price_usd").alias("price_sum_usd"))
    )
    return monthly_totals.join(store.summary.read(), MONTH_KEY, "left")


def run_ingest_stream(
    spark: SparkSession,
    inbox: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge new API responses into the price store and return its monthly overview.

    A micro-batch is committed only after it is written to all tables. If interrupted, it is replayed,
    which is a no-op for the tables already written and updates the rest. A recreated store
    reprocesses the entire inbox.
    """
    store = PriceStore(spark, store_dir)
    responses = judge_responses(
        read_inbox(spark, inbox, "coin_responses", files_per_batch)
    )
    writer = responses.writeStream.foreachBatch(
        lambda batch_df, _: store.load(checkpoint(batch_df))
    )
    run_available_now(
        writer, f"{store_dir}/checkpoints/ingest/{store.raw.generation()}"
    )
    return build_monthly_overview(store)


def run_extremes_stream(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the min and max accepted price and the distinct fetch count per coin and month.

    Fetch IDs are stored in blocks of 65,536 consecutive IDs, which bounds the size of each state row.
    Partial aggregation also deduplicates rows before the shuffle, which ``dropDuplicates`` would not.
    """
    table = KeyedTable(spark, f"{out_dir}/monthly_extremes", BLOCK_EXTREMES_LAYOUT)
    block_stats = (
        _read_accepted_responses(spark, inbox, files_per_batch)
        .groupBy(
            "coin_id",
            month_bucket(),
            shiftright("fetch_id", FETCH_BLOCK_BITS).alias("fetch_block"),
        )
        .agg(
            F.min("price_usd").alias("min_price_usd"),
            F.max("price_usd").alias("max_price_usd"),
            size(collect_set("fetch_id")).alias("fetches"),
        )
    )
    _sync_aggregate_to_table(
        block_stats, table, ["fetches"], f"{out_dir}/checkpoints/monthly_extremes"
    )
    return (
        table.read()
        .groupBy(MONTH_KEY)
        .agg(
            F.min("min_price_usd").alias("min_price_usd"),
            F.max("max_price_usd").alias("max_price_usd"),
            F.sum("fetches").alias("fetches"),
        )
    )


def run_quote_stream(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each coin's latest price and market cap. Late data for an earlier date does not overwrite them."""
    table = KeyedTable(spark, f"{out_dir}/latest_quotes", QUOTES_LAYOUT)
    version_cols = ["data_date", *VERSION_COLUMNS]
    quotes = _read_accepted_responses(spark, inbox, files_per_batch).select(
        "coin_id", *version_cols, "price_usd", "market_cap_usd"
    )
    _sync_aggregate_to_table(
        get_latest_records(quotes, QUOTES_LAYOUT.key, version_cols),
        table,
        version_cols,
        f"{out_dir}/checkpoints/latest_quotes",
    )
    return table.read().drop("fetched_at")


def _sync_aggregate_to_table(
    agg_df: DataFrame, table: KeyedTable, version_cols: list[str], checkpoint_dir: str
) -> None:
    """Upsert a streaming aggregate into a table. A row's ``version_cols`` must increase with every update."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            checkpoint(batch_df),
            lambda df: get_latest_records(df, table.layout.key, version_cols),
        )

    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint_dir,
    )


def coin_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all API responses into a scratch copy of the price store and return its monthly overview."""
    store = create_scratch_store(spark, data_dir)
    return replay(
        spark,
        data_dir,
        "coin_responses",
        lambda inbox: run_ingest_stream(spark, inbox, store.path),
    )


def coin_monthly_extremes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all API responses and return the min and max fetched price per coin and month."""
    out_dir = create_scratch_dir(spark, "extremes")
    return replay(
        spark,
        data_dir,
        "coin_responses",
        lambda inbox: run_extremes_stream(spark, inbox, out_dir),
    )


def coin_latest_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all API responses and return each coin's latest price and market cap."""
    out_dir = create_scratch_dir(spark, "quotes")
    return replay(
        spark,
        data_dir,
        "coin_responses",
        lambda inbox: run_quote_stream(spark, inbox, out_dir),
    )
