"""Profiles of the four retail exports: column statistics, date ranges, categorical levels and sample rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from sparrowmill.functions.dates import compact_day, iso_day
from sparrowmill.operators.profiling import (
    profile_columns,
    profile_date_columns,
    value_counts,
)
from sparrowmill.operators.quantiles import describe
from sparrowmill.operators.sampling import sample_rows
from sparrowmill.plans.promotions.loads import load_offers
from sparrowmill.plans.promotions.reports import GROUPS, HIGH_MIN_QTY_THRESHOLD
from sparrowmill.plans.recommender.outlets import MEASURES, has_data
from sparrowmill.sources.tables import read_table

EXPORT_TABLES = ("promo_offers", "outlet_orders", "invoice_lines", "outlet_attributes")
OFFER_TERMS = ("discount", "min_qty", "max_qty")
OUTLET_CATEGORICAL_COLUMNS = (
    "business_segment",
    "concentracion",
    "nse",
    "segmento_unico",
    "canal",
)


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of every export column."""
    profiles = (
        profile_columns(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in EXPORT_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def retail_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and number of unparseable values for each raw date column."""
    offers = read_table(spark, data_dir, "promo_offers")
    return (
        profile_date_columns(offers, ["period_start_dt", "period_end_dt"], iso_day)
        .unionByName(
            profile_date_columns(
                read_table(spark, data_dir, "outlet_orders"),
                ["order_date"],
                compact_day,
            )
        )
        .unionByName(
            profile_date_columns(
                read_table(spark, data_dir, "invoice_lines"),
                ["invoice_date"],
                compact_day,
            )
        )
    )


def offer_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of discounts and quantity limits per test group, most frequent first."""
    return value_counts(
        load_offers(spark, data_dir), OFFER_TERMS, "offers", by=["test_group"]
    )


def offer_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and distinct outlets, products and terms per test group to check that the two are balanced."""
    offers = load_offers(spark, data_dir)
    distinct_counts = [
        count_distinct(name).alias(f"distinct_{name}")
        for name in offers.drop("test_group").columns
    ]
    return offers.groupBy("test_group").agg(
        count("*").alias("offers"), *distinct_counts
    )


def offer_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of discounts and quantity limits, per test group and for high ``min_qty`` offers."""
    subsets = {f"group_{group}": col("test_group") == group for group in GROUPS}
    subsets["high_minimum"] = col("min_qty") > HIGH_MIN_QTY_THRESHOLD
    return describe(load_offers(spark, data_dir), OFFER_TERMS, subsets)


def outlet_attribute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all outlets and outlets with data for each level of each categorical attribute, including null."""
    return (
        read_table(spark, data_dir, "outlet_attributes")
        .withColumn("has_data", has_data())
        .unpivot("has_data", list(OUTLET_CATEGORICAL_COLUMNS), "column_name", "level")
        .groupBy("column_name", "level")
        .agg(
            count("*").alias("outlets"), count_if("has_data").alias("outlets_with_data")
        )
    )


def outlet_measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of outlet volume and product variety, showing the skew from a few very large outlets."""
    return describe(read_table(spark, data_dir, "outlet_attributes"), MEASURES)


def invoice_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten invoice lines."""
    return sample_rows(
        read_table(spark, data_dir, "invoice_lines"), "row_index", 10, seed=42
    )
