"""Top-product recommendations per cluster and per channel, with a holdout evaluation on the latest month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    lit,
    trunc,
)

from sparrowmill.functions.dates import compact_day
from sparrowmill.functions.values import percent
from sparrowmill.operators.shares import top_items_per_group
from sparrowmill.plans.recommender.invoices import count_purchases
from sparrowmill.plans.recommender.outlets import NUM_CLUSTERS, cluster_outlets
from sparrowmill.session import run_concurrently
from sparrowmill.sources.exports import export_table, load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_table

NUM_RECOMMENDATIONS = 10


def get_cluster_assignments(
    attributes: DataFrame, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    return cluster_outlets(attributes, clusters).select(
        col("poc").alias("account_id"), "cluster_id"
    )


def recommend(
    assignments: DataFrame, purchases: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend each outlet its cluster's top products by invoice line count; null if the cluster has no purchases."""
    top_products = top_items_per_group(
        purchases.join(assignments, "account_id"),
        "cluster_id",
        "sku_id",
        "lines",
        top_n,
    )
    cluster_recommendations = broadcast(
        top_products.select("cluster_id", col("items").alias("recommendations"))
    )
    return assignments.join(cluster_recommendations, "cluster_id", "left").select(
        *assignments.columns, "recommendations"
    )


def count_holdout_hits(
    assignments: DataFrame, invoices: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Hold out the latest month and count the recommended products each outlet bought in that month."""
    with_month = invoices.withColumn(
        "month", trunc(compact_day(col("invoice_date")), "month")
    )
    latest_month = (
        with_month.where(col("sku_id").isNotNull()).agg(F.max("month")).scalar()
    )
    purchases = checkpoint(
        count_purchases(
            with_month.withColumn("is_test", col("month") == latest_month), "is_test"
        )
    )
    recommendations = checkpoint(
        recommend(assignments, purchases.where(~col("is_test")), top_n)
    )
    hits = (
        purchases.where("is_test")
        .join(recommendations, "account_id")
        .groupBy("account_id")
        .agg(
            count("*").alias("bought_skus"),
            count_if(array_contains("recommendations", col("sku_id"))).alias("hits"),
        )
    )
    return recommendations.join(hits, "account_id", "left").fillna(
        0, ["bought_skus", "hits"]
    )


def get_channel_best_sellers(
    attributes: DataFrame, invoices: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each channel's top products by invoice line count, along with the counts."""
    channels = attributes.where(col("canal").isNotNull()).select(
        col("poc").alias("account_id"), "canal"
    )
    purchases = count_purchases(invoices).join(channels, "account_id")
    return top_items_per_group(purchases, "canal", "sku_id", "lines", top_n).toDF(
        "canal", "top_skus", "line_counts"
    )


def run_recommender(
    spark: SparkSession,
    attributes_csv: str,
    invoices_csv: str,
    out_dir: str,
    clusters: int = NUM_CLUSTERS,
    list_length: int = NUM_RECOMMENDATIONS,
    multi_line: bool = False,
) -> DataFrame:
    """Load both CSV exports, cluster the outlets, write their recommendations and report coverage."""
    outputs = OutputFolder(spark, out_dir)
    attributes, invoices = run_concurrently(
        spark,
        lambda: load_export(
            outputs, attributes_csv, "outlet_attributes", multi_line
        ).drop("row_index"),
        lambda: load_export(outputs, invoices_csv, "invoice_lines").drop("row_index"),
    )
    assignments = outputs.write(
        "outlet_clusters", get_cluster_assignments(attributes, clusters)
    )
    recommendations = outputs.write(
        "recommendations",
        recommend(assignments, count_purchases(invoices), list_length),
    )
    outlet_count = lit(attributes.count())
    served_count = count("recommendations")
    coverage = recommendations.agg(
        outlet_count.alias("outlets"),
        served_count.alias("served"),
        percent(served_count, outlet_count).alias("served_pct"),
    )
    outputs.report("coverage", coverage)
    return recommendations


def next_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outlet, return the ten products most frequently bought in its cluster."""
    attributes_csv, invoices_csv = run_concurrently(
        spark,
        lambda: export_table(spark, data_dir, "outlet_attributes"),
        lambda: export_table(spark, data_dir, "invoice_lines"),
    )
    return run_recommender(
        spark,
        attributes_csv,
        invoices_csv,
        create_scratch_dir(spark, "recommender"),
        multi_line=True,
    )


def channel_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top ten products, which also cover outlets excluded from clustering."""
    attributes = read_table(spark, data_dir, "outlet_attributes")
    return get_channel_best_sellers(
        attributes, read_table(spark, data_dir, "invoice_lines")
    )


def recommendation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cluster recommendations against each outlet's purchases in the held-out latest month."""
    assignments = get_cluster_assignments(
        read_table(spark, data_dir, "outlet_attributes")
    )
    return count_holdout_hits(assignments, read_table(spark, data_dir, "invoice_lines"))
