"""A/B test reports: redemption rates, volumes and cost per group, with and without outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from sparrowmill.functions.dates import DayRange
from sparrowmill.functions.values import percent, sum_or_zero, weighted_mean
from sparrowmill.operators.grouping import Levels, group_by_all_levels
from sparrowmill.operators.quantiles import OUTLIER_FACTOR
from sparrowmill.plans.promotions.loads import (
    SEASON,
    filter_lines_in_range,
    run_offer_load,
    load_offers,
)
from sparrowmill.plans.promotions.redemptions import (
    SCENARIOS,
    Experiment,
    explode_scenarios,
)
from sparrowmill.session import run_concurrently
from sparrowmill.sources.exports import export_table, load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir

PREVIOUS_SEASON = DayRange(date(2022, 12, 1), date(2022, 12, 21))
HIGH_MIN_QTY_THRESHOLD = 18
GROUPS = (0, 1)
POPULATIONS = ("group_0", "group_1", "overall")
SEGMENTS = ("redeemed_0", "redeemed_1", "accepted_0", "accepted_1", "unredeemed")
REPORT_DIMENSIONS = {"scenario": SCENARIOS, "test_group": GROUPS}


def _if_accepted(value: Column) -> Column:
    return when(col("accepted"), value)


def _group_label(prefix: str) -> Column:
    return concat(lit(prefix), col("test_group").cast("string"))


def _build_offer_activity(experiment: Experiment) -> DataFrame:
    """Union the redemptions with a row of null metrics per offer. Offer rows are untrimmed in both scenarios."""
    offer_rows = experiment.offers.select(
        "poc_id", "test_group", explode_scenarios(lit(True))
    )
    return experiment.redemptions().unionByName(offer_rows, allowMissingColumns=True)


def _aggregate_rates(
    activity: DataFrame, levels: Levels, **sum_exprs: Column
) -> DataFrame:
    """Compute offered, redeeming and accepting outlet counts, redemption rates and the totals of ``sum_exprs``."""
    outlets = activity.groupBy(*levels, "poc_id").agg(
        bool_or("accepted").alias("accepted"),
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()],
    )
    offered_count = count("poc_id")
    redeeming_count = count("accepted")
    accepting_count = count_if("accepted")
    return group_by_all_levels(outlets, levels).agg(
        offered_count.alias("offered_outlets"),
        redeeming_count.alias("redeeming_outlets"),
        accepting_count.alias("accepting_outlets"),
        try_divide(redeeming_count, offered_count).alias("simple_rate"),
        try_divide(accepting_count, offered_count).alias("real_rate"),
        *[sum_or_zero(name).alias(name) for name in sum_exprs],
    )


def verdict(experiment: Experiment) -> DataFrame:
    """Compute redemption rates and a cost proxy (accepted volume times mean discount) per scenario and group."""
    discount = _if_accepted(col("discount"))
    row_count = col("rows")
    metrics = _aggregate_rates(
        _build_offer_activity(experiment),
        REPORT_DIMENSIONS,
        accepted_volume=_if_accepted(col("volume")),
        discount_sum=discount * row_count,
        discounts=when(discount.isNotNull(), row_count),
    )
    avg_discount = try_divide("discount_sum", "discounts")
    return metrics.select(
        *REPORT_DIMENSIONS,
        "offered_outlets",
        "simple_rate",
        "real_rate",
        "accepted_volume",
        avg_discount.alias("avg_discount"),
        (col("accepted_volume") * avg_discount).alias("cost_proxy"),
    )


def compute_cost_saving(experiment: Experiment) -> DataFrame:
    """Compute both groups' cost proxies and the tailored group's percentage saving, per scenario."""
    control, tailored = (
        F.max(when(col("test_group") == group, col("cost_proxy"))) for group in GROUPS
    )
    saving_pct = percent(control - tailored, control)
    costs = verdict(experiment).groupBy("scenario")
    return costs.agg(
        control.alias("control_cost"),
        tailored.alias("tailored_cost"),
        saving_pct.alias("saving_pct"),
    )


def compute_outlet_rates(experiment: Experiment) -> DataFrame:
    """Compute distinct counts and rates of offered, redeeming and accepting outlets, per group and overall."""
    populations = explode(array(_group_label("group_"), lit("overall")))
    activity = _build_offer_activity(experiment).withColumn("population", populations)
    return _aggregate_rates(
        activity, {"scenario": SCENARIOS, "population": POPULATIONS}
    )


def compute_segment_volumes(experiment: Experiment) -> DataFrame:
    """Compute redeemed, accepted and unredeemed purchase volumes, with the lift of control over treatment."""
    segment = col("segment")
    mean = col("volume_mean")
    metric_cols = ["rows", "measured", "volume"]
    segments = array_compact(
        array(_group_label("redeemed_"), _if_accepted(_group_label("accepted_")))
    )
    redeemed = experiment.redemptions().select(
        "scenario", explode(segments).alias("segment"), *metric_cols
    )
    unredeemed = experiment.unredeemed().select(
        "scenario", lit("unredeemed").alias("segment"), *metric_cols
    )
    metrics = group_by_all_levels(
        redeemed.unionByName(unredeemed), {"scenario": SCENARIOS, "segment": SEGMENTS}
    ).agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero("volume").alias("volume_sum"),
        try_divide(F.sum("volume"), F.sum("measured")).alias("volume_mean"),
    )
    treatment_mean = F.max(when(segment == "accepted_1", mean)).over(
        Window.partitionBy("scenario")
    )
    return metrics.withColumn(
        "lift", when(segment == "accepted_0", try_divide(mean, treatment_mean) - 1)
    )


def volume_per_discount(experiment: Experiment) -> DataFrame:
    """Compute redeemed volume per point of average discount for each scenario and group with redemptions."""
    return (
        experiment.redemptions()
        .groupBy(*REPORT_DIMENSIONS)
        .agg(
            F.sum("rows").alias("redemptions"),
            sum_or_zero("volume").alias("volume_sum"),
            weighted_mean(col("discount"), col("rows")).alias("avg_discount"),
        )
        .withColumn("volume_per_discount", try_divide("volume_sum", "avg_discount"))
    )


def compute_attainability(
    experiment: Experiment, baseline_period: DayRange = PREVIOUS_SEASON
) -> DataFrame:
    """Compare each group's mean units per line in the baseline period with its redeemed offers' minimum quantities."""
    outlet_totals = (
        filter_lines_in_range(experiment.orders, baseline_period)
        .select(
            "poc_id",
            "unidades",
            explode_scenarios(experiment.fences.admit("total_volume")),
        )
        .groupBy("scenario", "poc_id")
        .agg(F.sum("unidades").alias("units"), count("unidades").alias("lines"))
    )
    baseline = outlet_totals.join(
        experiment.offers.select("poc_id", "test_group").distinct().hint("merge"),
        "poc_id",
    )
    min_qty = col("min_qty")
    row_count = col("rows")
    return group_by_all_levels(
        baseline.unionByName(experiment.redemptions(), allowMissingColumns=True),
        REPORT_DIMENSIONS,
    ).agg(
        try_divide(F.sum("units"), F.sum("lines")).alias("history_units"),
        weighted_mean(min_qty, row_count).alias("redeemed_min_qty"),
        weighted_mean(_if_accepted(min_qty), row_count).alias("accepted_min_qty"),
    )


def summarize_high_minimum_offers(
    offers: DataFrame, threshold: int = HIGH_MIN_QTY_THRESHOLD
) -> DataFrame:
    """Summarize offers with a minimum quantity above ``threshold`` per group, including outlet and SKU counts."""

    def if_high_minimum(column: str) -> Column:
        return when(col("min_qty") > threshold, col(column))

    return group_by_all_levels(
        offers.withColumn("offer", lit(True)), {"test_group": GROUPS}
    ).agg(
        count("offer").alias("offers"),
        count(if_high_minimum("min_qty")).alias("high_offers"),
        count_distinct(if_high_minimum("poc_id")).alias("high_outlets"),
        count_distinct(if_high_minimum("sku")).alias("high_skus"),
        avg(if_high_minimum("min_qty")).alias("mean_min_qty"),
        F.max(if_high_minimum("min_qty")).alias("max_min_qty"),
    )


def run_experiment_report(
    spark: SparkSession,
    offers_csv: str,
    orders_csv: str,
    out_dir: str,
    season: DayRange = SEASON,
    outlier_factor: float = OUTLIER_FACTOR,
    multi_line: bool = False,
) -> DataFrame:
    """Evaluate the A/B test from the raw offer and order exports and write the report table."""
    outputs = OutputFolder(spark, out_dir)
    offers, orders = run_concurrently(
        spark,
        lambda: run_offer_load(spark, offers_csv, out_dir, multi_line),
        lambda: load_export(outputs, orders_csv, "outlet_orders"),
    )
    return outputs.write(
        "experiment_report",
        verdict(Experiment.of(offers, orders, season, outlier_factor)),
    )


def promo_experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the A/B test's redemption rates and cost proxy per group, with and without outliers."""
    offers_csv, orders_csv = run_concurrently(
        spark,
        lambda: export_table(spark, data_dir, "promo_offers"),
        lambda: export_table(spark, data_dir, "outlet_orders"),
    )
    return run_experiment_report(
        spark,
        offers_csv,
        orders_csv,
        create_scratch_dir(spark, "experiment"),
        multi_line=True,
    )


def promo_cost_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discount cost saving of tailored offers relative to standard offers."""
    return compute_cost_saving(Experiment.stored(spark, data_dir))


def redemption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of outlets that bought an offered product and the share that bought a qualifying quantity."""
    return compute_outlet_rates(Experiment.stored(spark, data_dir))


def redeemed_volume_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase volumes with and without an offer."""
    return compute_segment_volumes(Experiment.stored(spark, data_dir))


def discount_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeemed volume per discount point for each group."""
    return volume_per_discount(Experiment.stored(spark, data_dir))


def min_qty_attainability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offer minimum quantities with the outlets' order quantities a year earlier."""
    return compute_attainability(Experiment.stored(spark, data_dir))


def high_minimum_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offers with an unusually high minimum quantity by group."""
    return summarize_high_minimum_offers(load_offers(spark, data_dir))
