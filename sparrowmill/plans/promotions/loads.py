"""Load and clean the offer and order exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from sparrowmill.functions.dates import DayRange, compact_day, iso_day
from sparrowmill.functions.values import is_true, ordinal_encode, percent
from sparrowmill.operators.quantiles import drop_outliers
from sparrowmill.session import run_concurrently
from sparrowmill.sources.exports import export_table, load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import read_table

SEASON = DayRange(date(2023, 12, 1), date(2023, 12, 21))

# Group labels in the export: the control group, the tailored group, and outlets excluded from the test.
GROUP_LABELS = ("Group 0", "Group 1")
EXCLUDED_LABEL = "Group 6 Outliers"


def clean_experiment_offers(raw_offers: DataFrame) -> DataFrame:
    """Return typed offers for the two experiment groups. Unparseable period dates become null."""
    group_label = col("measurement_group")
    return raw_offers.where(group_label.isin(*GROUP_LABELS)).select(
        "poc_id",
        "sku",
        iso_day(col("period_start_dt")).alias("period_start"),
        iso_day(col("period_end_dt")).alias("period_end"),
        ordinal_encode(group_label, GROUP_LABELS, start=0).alias("test_group"),
        "discount",
        "min_qty",
        "max_qty",
    )


def load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_experiment_offers(read_table(spark, data_dir, "promo_offers"))


def add_order_day(orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` into ``order_day``. Unparseable dates become null."""
    order_day = compact_day(col("order_date")).alias("order_day")
    return orders.select("poc_id", order_day, "sku", "total_volume", "unidades")


def filter_lines_in_range(orders: DataFrame, date_range: DayRange) -> DataFrame:
    """Return order lines with a valid date within the range."""
    return add_order_day(
        orders.where(date_range.spans_compact(col("order_date")))
    ).dropna(subset="order_day")


def is_in_range_or_null(day: Column, date_range: DayRange) -> Column:
    """Check whether a date is within the range or null."""
    return coalesce(date_range.holds(day), lit(True))


def run_offer_load(
    spark: SparkSession, offers_csv: str, out_dir: str, multi_line: bool = False
) -> DataFrame:
    """Write cleaned offers, quarantine those with a null or unknown group, and count excluded offers."""
    outputs = OutputFolder(spark, out_dir)
    raw_offers = load_export(outputs, offers_csv, "promo_offers", multi_line)
    group_label = col("measurement_group")
    is_unknown_group = ~is_true(group_label.isin(*GROUP_LABELS, EXCLUDED_LABEL))
    excluded_count = count_if(group_label == EXCLUDED_LABEL)
    observation = Observation()
    observed_offers = raw_offers.observe(
        observation,
        count("*").alias("offers"),
        count_if(is_unknown_group).alias("rejected"),
        excluded_count.alias("excluded"),
        percent(excluded_count, count("*")).alias("excluded_pct"),
    )
    offers, _ = run_concurrently(
        spark,
        lambda: outputs.write("offers", clean_experiment_offers(raw_offers)),
        lambda: outputs.write(
            "rejected_offers", observed_offers.where(is_unknown_group)
        ),
    )
    outputs.report("offer_counts", observation.get)
    return offers


def run_season_load(
    spark: SparkSession, orders_csv: str, out_dir: str, season: DayRange = SEASON
) -> DataFrame:
    """Write order lines that are in season or have no valid date, and report line, outlet and product counts."""
    outputs = OutputFolder(spark, out_dir)
    lines = add_order_day(load_export(outputs, orders_csv, "outlet_orders"))
    lines = outputs.write(
        "season_orders", lines.where(is_in_range_or_null(col("order_day"), season))
    )
    metrics = lines.agg(
        count("*").alias("lines"),
        count_distinct("poc_id").alias("outlets"),
        count_distinct("sku").alias("products"),
    )
    outputs.report("season_counts", metrics)
    return lines


def promo_offers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offer export as a cleaned, typed table of the two experiment groups."""
    offers_csv = export_table(spark, data_dir, "promo_offers")
    return run_offer_load(
        spark, offers_csv, create_scratch_dir(spark, "offers"), multi_line=True
    )


def season_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order export filtered to the promotion season, keeping lines with an unparseable date."""
    return run_season_load(
        spark,
        export_table(spark, data_dir, "outlet_orders"),
        create_scratch_dir(spark, "season"),
    )


def order_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with volume outliers removed."""
    return drop_outliers(read_table(spark, data_dir, "outlet_orders"), ["total_volume"])
