"""Outlet and volume shares by segment and channel, and reports on outlets excluded from the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, lit, nullif

from sparrowmill.functions.values import percent, sum_or_zero
from sparrowmill.operators.shares import pareto_analysis
from sparrowmill.plans.recommender.outlets import (
    MISSING_VALUE_MARKER,
    exclusion_reason,
    has_data,
    build_eligibility_checks,
)
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import create_literal_df, read_table


def segment_shares(attributes: DataFrame) -> DataFrame:
    """Aggregate outlets, volume and mean SKU count by business segment and socio-economic level, with shares."""
    segment_stats = checkpoint(
        attributes.withColumn("nse", nullif("nse", lit(MISSING_VALUE_MARKER)))
        .unpivot(
            ["total_volumen", "skus_total"],
            ["business_segment", "nse"],
            "dimension",
            "level",
        )
        .dropna(subset="level")
        .groupBy("dimension", "level")
        .agg(
            count("*").alias("outlets"),
            sum_or_zero("total_volumen").alias("volume_sum"),
            avg("total_volumen").alias("volume_mean"),
            avg("skus_total").alias("skus_mean"),
        )
    )
    share_columns = {
        "outlet_pct": "outlets",
        "volume_sum_pct": "volume_sum",
        "volume_mean_pct": "volume_mean",
    }
    totals = segment_stats.groupBy("dimension").agg(
        *[F.sum(measure).alias(name) for name, measure in share_columns.items()]
    )
    return segment_stats.join(broadcast(totals), "dimension").withColumns(
        {
            name: percent(col(measure), col(name))
            for name, measure in share_columns.items()
        }
    )


def compute_channel_shares(attributes: DataFrame) -> DataFrame:
    """Compute each channel's share and cumulative share of outlets and of volume, each ranked in descending order."""
    channels = checkpoint(
        attributes.where(has_data())
        .groupBy("canal")
        .agg(count("*").alias("outlets"), sum_or_zero("total_volumen").alias("volume"))
    )
    by_outlets, by_volume = (
        pareto_analysis(channels, "canal", measure).select(
            "canal",
            measure,
            col("pct").alias(f"{prefix}_pct"),
            col("cumulative_pct").alias(f"{prefix}_cumulative_pct"),
        )
        for measure, prefix in (("outlets", "outlet"), ("volume", "volume"))
    )
    return by_outlets.join(by_volume, "canal")


def summarize_exclusions(reasons: DataFrame, invoices: DataFrame) -> DataFrame:
    """Count outlets and invoice lines per exclusion reason; lines with no matching outlet count as 'no_attributes'."""
    line_counts = invoices.groupBy("account_id").count()
    counts = checkpoint(
        reasons.join(line_counts, col("poc") == col("account_id"), "full")
        .fillna("no_attributes", "reason")
        .groupBy("reason")
        .agg(count("poc").alias("outlets"), F.sum("count").alias("line_count"))
    )
    reason_rows = zip([*build_eligibility_checks(), "served", "no_attributes"])
    return (
        create_literal_df(reasons.sparkSession, reason_rows, "reason string")
        .join(counts, "reason", "left")
        .fillna(0)
        .select(
            "reason",
            "outlets",
            percent(col("outlets"), counts.agg(F.sum("outlets")).scalar()).alias(
                "outlet_pct"
            ),
            "line_count",
            percent(col("line_count"), counts.agg(F.sum("line_count")).scalar()).alias(
                "line_pct"
            ),
        )
    )


def run_segment_report(attributes: DataFrame, out_dir: str) -> DataFrame:
    """Write the segment shares and report how many outlets are omitted for an unknown socio-economic level."""
    outputs = OutputFolder(attributes.sparkSession, out_dir)
    unknown_count = count_if(col("nse") == MISSING_VALUE_MARKER)
    metrics = attributes.agg(
        unknown_count.alias("outlets"),
        percent(unknown_count, count("*")).alias("outlet_pct"),
    )
    outputs.report("unknown_nse", metrics)
    return outputs.write("segment_shares", segment_shares(attributes))


def run_exclusion_report(
    attributes: DataFrame, invoices: DataFrame, out_dir: str
) -> DataFrame:
    """Write the excluded outlets with their exclusion reasons and return a summary by reason."""
    reasons = attributes.select("poc", exclusion_reason().alias("reason"))
    excluded = reasons.where(col("reason") != "served")
    OutputFolder(attributes.sparkSession, out_dir).write("unserved_outlets", excluded)
    return summarize_exclusions(reasons, invoices)


def outlet_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlet and volume shares by business segment and socio-economic level."""
    return run_segment_report(
        read_table(spark, data_dir, "outlet_attributes"),
        create_scratch_dir(spark, "segments"),
    )


def channel_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of sales channels to show which are large enough to model."""
    return compute_channel_shares(read_table(spark, data_dir, "outlet_attributes"))


def outlet_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outlets and invoice lines excluded from the recommender, by reason."""
    attributes = read_table(spark, data_dir, "outlet_attributes")
    return run_exclusion_report(
        attributes,
        read_table(spark, data_dir, "invoice_lines"),
        create_scratch_dir(spark, "loss"),
    )
