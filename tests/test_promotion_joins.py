"""Offers and order lines grow with the business, so jobs must not collect them on the driver for a broadcast join."""

from datetime import date, timedelta

from sparrowmill.functions.dates import DayRange
from sparrowmill.operators.quantiles import Fences
from sparrowmill.plans.promotions import redemptions, reports
from sparrowmill.sources.tables import create_literal_df
from sparrowmill.streaming import redemptions as stream
from tests.support import assert_rows_equal, get_executed_plan, create_table_df


def assert_sort_merge_join(df):
    plan = get_executed_plan(df)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stream_micro_batches_avoid_broadcast(spark, odd_dir, monkeypatch):
    batches = []

    def count_redemptions_spy(*args):
        batches.append(redemptions.count_redemptions(*args))
        return batches[-1]

    monkeypatch.setattr(stream, "count_redemptions", count_redemptions_spy)
    stream.redemption_counts_stream(spark, odd_dir)
    assert batches
    for batch_df in batches:
        assert_sort_merge_join(batch_df)


def test_redemption_rates_avoid_broadcast(spark, odd_dir):
    assert_sort_merge_join(reports.redemption_rates(spark, odd_dir))


def test_redeemed_volume_by_segment_avoids_broadcast(spark, odd_dir):
    assert_sort_merge_join(reports.redeemed_volume_by_segment(spark, odd_dir))


def test_unredeemed_lines_over_long_season(spark):
    def date_at(offset):
        return date(2023, 10, 1) + timedelta(offset)

    periods = [(-9, 2, 1), (30, 64, 1), (63, 70, 50), (80, 78, 1), (95, 200, 1)]
    offers = create_literal_df(
        spark,
        [
            (1, 7, date_at(start), date_at(end), min_qty)
            for start, end, min_qty in periods
        ],
        "poc_id bigint, sku bigint, period_start date, period_end date, min_qty int",
    )
    orders = create_table_df(
        spark,
        "outlet_orders",
        [(1, int(f"{date_at(i):%Y%m%d}"), 7, 1.0, 1) for i in range(100)],
    )
    experiment = redemptions.Experiment(
        offers, orders, DayRange(date_at(0), date_at(99)), Fences({"min_qty": (0, 10)})
    )
    expected = [
        (scenario, date_at(i))
        for scenario, upper_bound in (("all", 50), ("trimmed", 10))
        for i in range(100)
        if not any(
            start <= i <= end and min_qty <= upper_bound
            for start, end, min_qty in periods
        )
    ]
    assert_rows_equal(experiment.unredeemed().select("scenario", "order_day"), expected)


def test_min_qty_attainability_avoids_broadcast(spark, odd_dir):
    assert_sort_merge_join(reports.min_qty_attainability(spark, odd_dir))


def test_discount_efficiency_avoids_broadcast(spark, odd_dir):
    assert_sort_merge_join(reports.discount_efficiency(spark, odd_dir))


def test_promo_redemptions_avoid_broadcast(spark, odd_dir):
    assert_sort_merge_join(redemptions.promo_redemptions(spark, odd_dir))
