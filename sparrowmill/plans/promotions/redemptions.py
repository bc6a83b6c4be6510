"""Match order lines to offers.

A *redemption* pairs an in-season order line with an offer for the same outlet and product that is
active on the order date. It is *accepted* if the ordered units are within the offer's quantity limits.

Lines and offers are pre-aggregated before the join, so an outlet contributes one row per product,
day and quantity regardless of how many lines it has. Join keys that are still skewed on either side
are salted to distribute their rows across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    datediff,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from sparrowmill.functions.dates import DayRange
from sparrowmill.functions.values import is_true
from sparrowmill.operators.joins import salted_join
from sparrowmill.operators.quantiles import OUTLIER_FACTOR, Fences, exact_fences
from sparrowmill.plans.promotions.loads import (
    SEASON,
    filter_lines_in_range,
    load_offers,
)
from sparrowmill.session import run_concurrently
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import read_table

OFFER_KEY = ["poc_id", "sku"]
SCENARIOS = ("all", "trimmed")
COPIES_PER_SALT = 100
DAYS_PER_BITMAP = 32


def _is_in_offer_period() -> Column:
    return col("order_day").between(col("period_start"), col("period_end"))


def _is_accepted() -> Column:
    return is_true(col("unidades").between(col("min_qty"), col("max_qty"))).alias(
        "accepted"
    )


def _filter_active_offers(offers: DataFrame, season: DayRange) -> DataFrame:
    return offers.where(
        (col("period_start") <= season.last) & (col("period_end") >= season.first)
    )


def _build_active_day_bitmaps(offer_counts: DataFrame, season: DayRange) -> DataFrame:
    """Build bitmaps of active offer days per outlet, product and date bucket (``stretch``) of the season.

    ``open_days`` covers all offers and ``regular_days`` covers non-outlier offers only.
    The result grows with the number of offers, so it must not be broadcast.
    """
    first = greatest(datediff("period_start", lit(season.first)), lit(0))
    last = datediff(least("period_end", lit(season.last)), lit(season.first))

    def to_bitmask(offset: Column) -> Column:
        shift = least(
            greatest(offset - col("stretch") * DAYS_PER_BITMAP, lit(0)),
            lit(DAYS_PER_BITMAP),
        )
        return call_function("shiftleft", lit(1).cast("bigint"), shift.cast("int"))

    mask = to_bitmask(last + 1) - to_bitmask(first)
    return (
        offer_counts.where(first <= last)
        .withColumn(
            "stretch",
            explode(
                sequence(floor(first / DAYS_PER_BITMAP), floor(last / DAYS_PER_BITMAP))
            ),
        )
        .groupBy(*OFFER_KEY, "stretch")
        .agg(
            bit_or(mask).alias("open_days"),
            bit_or(when(col("regular_offer"), mask)).alias("regular_days"),
        )
    )


def explode_scenarios(is_inlier: Column) -> Column:
    """Return a generator expression that emits scenario 'all' for every row, plus 'trimmed' for non-outliers."""
    return explode(when(is_inlier, lit(list(SCENARIOS))).otherwise(lit(["all"]))).alias(
        "scenario"
    )


def aggregate_order_lines(
    orders: DataFrame, season: DayRange, fences: Fences
) -> DataFrame:
    """Aggregate in-season line counts and volume by outlet, product, day, quantity and outlier status."""
    return (
        filter_lines_in_range(orders, season)
        .groupBy(
            *OFFER_KEY,
            "order_day",
            "unidades",
            fences.admit("total_volume").alias("regular_line"),
        )
        .agg(
            count("*").alias("lines"),
            count("total_volume").alias("measured"),
            F.sum("total_volume").alias("volume"),
        )
    )


def count_offers(offers: DataFrame, season: DayRange, fences: Fences) -> DataFrame:
    """Deduplicate the offers active during the season, counting the occurrences of each."""
    offer_counts = (
        _filter_active_offers(offers, season)
        .groupBy(offers.columns)
        .agg(count("*").alias("offers"))
    )
    return offer_counts.withColumn("regular_offer", fences.admit("min_qty"))


def count_redemptions(line_counts: DataFrame, offer_counts: DataFrame) -> DataFrame:
    """Join pre-aggregated lines and offers into aggregated redemptions.

    ``rows`` counts the redemptions, ``measured`` counts those with a non-null volume, and ``volume``
    is their total volume. Both inputs are scanned twice, so pass materialized DataFrames.
    """
    num_offers = col("offers")
    return (
        salted_join(
            line_counts.dropna(subset=OFFER_KEY),
            offer_counts.dropna(subset=OFFER_KEY),
            OFFER_KEY,
        )
        .where(_is_in_offer_period())
        .select(
            "poc_id",
            "order_day",
            "test_group",
            "discount",
            "min_qty",
            _is_accepted(),
            (col("regular_line") & col("regular_offer")).alias("regular"),
            (col("lines") * num_offers).alias("rows"),
            (col("measured") * num_offers).alias("measured"),
            (col("volume") * num_offers).alias("volume"),
        )
    )


@dataclass(frozen=True)
class Experiment:
    """Cleaned offers and raw order lines, analyzed with outliers (scenario 'all') and without ('trimmed')."""

    offers: DataFrame
    orders: DataFrame
    season: DayRange
    fences: Fences

    @classmethod
    def of(
        cls,
        offers: DataFrame,
        orders: DataFrame,
        season: DayRange = SEASON,
        outlier_factor: float = OUTLIER_FACTOR,
    ) -> Experiment:
        """Create an experiment, computing outlier fences for order volume and offer minimum quantity."""
        volume_fences, min_qty_fences = run_concurrently(
            offers.sparkSession,
            lambda: exact_fences(orders, ["total_volume"], outlier_factor),
            lambda: exact_fences(offers, ["min_qty"], outlier_factor),
        )
        return cls(
            offers, orders, season, Fences(volume_fences.bounds | min_qty_fences.bounds)
        )

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> Experiment:
        return cls.of(
            load_offers(spark, data_dir), read_table(spark, data_dir, "outlet_orders")
        )

    def redemptions(self) -> DataFrame:
        """Return the rows of ``count_redemptions``, repeated for each scenario they belong to."""
        return count_redemptions(*self._counts).select(
            "*", explode_scenarios(col("regular"))
        )

    def unredeemed(self) -> DataFrame:
        """Return aggregated in-season lines with no matching offer active on the order date, per scenario."""
        lines, offers = self._counts
        day_offset = datediff("order_day", lit(self.season.first))
        bitmap = when(col("scenario") == "all", col("open_days")).otherwise(
            col("regular_days")
        )
        return (
            lines.withColumn("stretch", floor(day_offset / DAYS_PER_BITMAP))
            .join(
                _build_active_day_bitmaps(offers, self.season).hint("merge"),
                [*OFFER_KEY, "stretch"],
                "left",
            )
            .select("*", explode_scenarios(col("regular_line")))
            .where(
                ~is_true(getbit(bitmap, pmod(day_offset, lit(DAYS_PER_BITMAP))) == 1)
            )
            .select(*lines.columns, "scenario")
            .withColumnRenamed("lines", "rows")
        )

    @cached_property
    def _counts(self) -> list[DataFrame]:
        """Checkpointed pre-aggregations of the order lines and offers."""
        return run_concurrently(
            self.offers.sparkSession,
            lambda: checkpoint(
                aggregate_order_lines(self.orders, self.season, self.fences)
            ),
            lambda: checkpoint(count_offers(self.offers, self.season, self.fences)),
        )


def list_redemptions(
    offers: DataFrame, orders: DataFrame, season: DayRange = SEASON
) -> DataFrame:
    """Return one row per redemption, with the line's quantities and the offer's terms."""
    salted_lines, salted_offers = run_concurrently(
        offers.sparkSession,
        lambda: _salt_duplicates(filter_lines_in_range(orders, season), "lines"),
        lambda: _salt_duplicates(_filter_active_offers(offers, season), "offers"),
    )
    return (
        salted_join(salted_lines, salted_offers, OFFER_KEY)
        .where(_is_in_offer_period())
        .withColumn("copy", explode(sequence(lit(1), col("lines") * col("offers"))))
        .select(
            *OFFER_KEY,
            "order_day",
            "total_volume",
            "unidades",
            "test_group",
            "discount",
            "min_qty",
            "max_qty",
            _is_accepted(),
        )
    )


def _salt_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Collapse duplicate rows into salted batches, storing each batch's row count in ``count_col``.

    The salt lets batches of a heavily duplicated row hash to different values.
    """
    salt_col = f"{count_col}_before"
    return checkpoint(
        df.dropna(subset=OFFER_KEY)
        .groupBy(df.columns)
        .count()
        .withColumn(
            salt_col, explode(sequence(lit(0), col("count") - 1, lit(COPIES_PER_SALT)))
        )
        .withColumn(
            count_col, least(col("count") - col(salt_col), lit(COPIES_PER_SALT))
        )
        .drop("count")
    )


def promo_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-season order lines to their active offers and flag those that qualify for the discount."""
    return list_redemptions(
        load_offers(spark, data_dir), read_table(spark, data_dir, "outlet_orders")
    )
