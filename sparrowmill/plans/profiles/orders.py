"""Distributions and outlier thresholds for order volume and units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from sparrowmill.functions.dates import compact_day
from sparrowmill.operators.profiling import histograms, value_counts
from sparrowmill.operators.quantiles import approximate_fences, box_plot_stats, describe
from sparrowmill.plans.promotions.loads import (
    SEASON,
    add_order_day,
    is_in_range_or_null,
)
from sparrowmill.plans.promotions.redemptions import Experiment
from sparrowmill.session import run_concurrently
from sparrowmill.sources.tables import create_literal_df, read_table

QUANTITY_COLUMNS = ("total_volume", "unidades")
# Theta sketches with 2**14 entries are exact up to that many distinct values, with about 0.8% error above it.
SKETCH_BITS = 14


def order_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics with exact quartiles of volume and units for all, in-season and large order lines."""
    subsets = {
        "all": lit(True),
        "season": is_in_range_or_null(compact_day(col("order_date")), SEASON),
        "volume_over_7": col("total_volume") > 7,
        "units_over_25": col("unidades") > 25,
    }
    return describe(
        read_table(spark, data_dir, "outlet_orders"), QUANTITY_COLUMNS, subsets
    )


def season_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of volume and units for in-season order lines, including those with an unknown date."""
    orders = add_order_day(read_table(spark, data_dir, "outlet_orders"))
    return value_counts(
        orders.where(is_in_range_or_null(col("order_day"), SEASON)),
        QUANTITY_COLUMNS,
        "line_count",
    )


def order_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100-bin histograms of volume and units over all order lines."""
    orders = read_table(spark, data_dir, "outlet_orders")
    return histograms(orders, QUANTITY_COLUMNS).withColumnRenamed("count", "line_count")


def outlier_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of volume, units and minimum offer quantity, before and after outlier removal."""
    experiment = Experiment.stored(spark, data_dir)

    def compute_stats(
        df: DataFrame, columns: Sequence[str], outlier_col: str
    ) -> DataFrame:
        scenarios = {"all": lit(True), "trimmed": experiment.fences.admit(outlier_col)}
        return box_plot_stats(df, columns, scenarios).withColumnRenamed(
            "subset", "scenario"
        )

    order_stats, offer_stats = run_concurrently(
        spark,
        lambda: compute_stats(experiment.orders, QUANTITY_COLUMNS, "total_volume"),
        lambda: compute_stats(experiment.offers, ["min_qty"], "min_qty"),
    )
    return order_stats.unionByName(offer_stats)


def order_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct outlets and products per month, merging the monthly sketches for period 'all'."""
    columns_by_alias = {"outlets": "poc_id", "skus": "sku"}
    monthly_sketches = (
        read_table(spark, data_dir, "outlet_orders")
        .groupBy(trunc(compact_day(col("order_date")), "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            *[
                theta_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in columns_by_alias.items()
            ],
        )
    )
    zero_count_df = create_literal_df(spark, [(None, 0)], "month date, lines bigint")
    periods = array_compact(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.unionByName(zero_count_df, allowMissingColumns=True)
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("line_count"),
            *[
                theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
                for name in columns_by_alias
            ],
        )
    )


def order_outlier_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier fences for volume and units from approximate quartiles, avoiding a sort."""
    return approximate_fences(
        read_table(spark, data_dir, "outlet_orders"), QUANTITY_COLUMNS
    )
