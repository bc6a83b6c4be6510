"""Load the invoice export and run a Pareto analysis of its products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from sparrowmill.functions.dates import compact_day
from sparrowmill.functions.values import first_match, percent
from sparrowmill.operators.shares import pareto_analysis
from sparrowmill.session import run_concurrently
from sparrowmill.sources.exports import export_table, load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import read_table


def validate_invoices(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid lines with parsed dates and integer case counts, and raw rejected lines with a reason."""
    quantity = col("items_phys_cases")
    invoice_day = compact_day(col("invoice_date"))
    rejection_reason = first_match(
        {
            "bad_date": invoice_day.isNull(),
            "no_quantity": quantity.isNull(),
            "quantity_too_large": (quantity >= 2.0**63) | (quantity < -(2.0**63)),
        }
    )
    valid = invoices.where(rejection_reason.isNull()).select(
        "account_id",
        "sku_id",
        invoice_day.alias("invoice_day"),
        quantity.cast("bigint").alias("cases"),
        (quantity % 1 != 0).alias("was_fractional"),
    )
    return valid, invoices.withColumn("reason", rejection_reason).dropna(
        subset="reason"
    )


def run_invoice_load(spark: SparkSession, invoices_csv: str, out_dir: str) -> DataFrame:
    """Write valid and rejected invoice lines, and report how many valid lines had a fractional quantity."""
    outputs = OutputFolder(spark, out_dir)
    valid, rejected = validate_invoices(
        load_export(outputs, invoices_csv, "invoice_lines")
    )
    lines, _ = run_concurrently(
        spark,
        lambda: outputs.write("invoices", valid),
        lambda: outputs.write("rejected_invoices", rejected),
    )
    metrics = lines.agg(
        count("*").alias("lines"), count_if("was_fractional").alias("fractional_lines")
    )
    outputs.report("invoice_counts", metrics)
    return lines


def count_purchases(invoices: DataFrame, *extra_keys: str) -> DataFrame:
    """Count invoice ``lines`` by outlet, product and ``extra_keys``.

    This reduces skew: an outlet's row count depends on its distinct products rather than its invoice lines.
    """
    group_keys = ["account_id", "sku_id", *extra_keys]
    return (
        invoices.dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(count("*").alias("lines"))
    )


def invoice_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice export with strict date parsing and integer case counts, flagging fractional quantities."""
    invoices_csv = export_table(spark, data_dir, "invoice_lines")
    return run_invoice_load(spark, invoices_csv, create_scratch_dir(spark, "invoices"))


def sku_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by invoice line count and compute the share of products that accounts for 80% of lines."""
    lines = read_table(spark, data_dir, "invoice_lines").where(
        col("sku_id").isNotNull()
    )
    line_counts = lines.groupBy("sku_id").agg(count("*").alias("line_count"))
    ranked = pareto_analysis(line_counts, "sku_id", "line_count").withColumnRenamed(
        "within_cutoff", "in_top_80"
    )
    top_product_pct = ranked.agg(percent(count_if("in_top_80"), count("*")))
    return ranked.withColumn("top_80_product_pct", top_product_pct.scalar())
