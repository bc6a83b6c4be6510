"""Test the promotion, profile and recommender jobs' side outputs and results that cannot be expressed in SQL."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from sparrowmill.functions.dates import DayRange
from sparrowmill.plans.profiles.exports import invoice_preview_sample
from sparrowmill.plans.profiles.orders import (
    order_distinct_counts_approx,
    order_outlier_fences_approx,
)
from sparrowmill.plans.promotions.loads import (
    SEASON,
    filter_lines_in_range,
    run_season_load,
)
from sparrowmill.plans.promotions.redemptions import Experiment
from sparrowmill.plans.promotions.reports import redemption_rates, run_experiment_report
from sparrowmill.plans.promotions.sql import (
    EXPERIMENT_CTES,
    REDEMPTION_RATES,
    compact_day_sql,
)
from sparrowmill.plans.recommender.invoices import run_invoice_load
from sparrowmill.plans.recommender.outlets import (
    COMPONENT_COLUMNS,
    outlet_clusters,
    outlet_principal_components,
)
from sparrowmill.plans.recommender.recommendations import (
    recommendation_holdout,
    run_recommender,
)
from sparrowmill.plans.recommender.segments import (
    run_exclusion_report,
    run_segment_report,
)
from sparrowmill.plans.recommender.sql import OUTLET_FEATURE_MATRIX
from sparrowmill.sources.exports import export_table
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.tables import read_table
from tests import odd_rows
from tests.brute_force import principal_coordinates, ward_sse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_pandas,
    get_executed_plan,
    to_sorted_rows,
    fetch_sql_rows,
    read_table_rows,
    write_tables,
)


def test_experiment_report_matches_hand_computed_values(spark, odd_dir, out_dir):
    exports = [
        export_table(spark, odd_dir, table)
        for table in ("promo_offers", "outlet_orders")
    ]
    one_day = DayRange(date(2023, 12, 10), date(2023, 12, 10))
    report_df = run_experiment_report(
        spark, *exports, out_dir, season=one_day, outlier_factor=1.5, multi_line=True
    )
    assert_rows_equal(
        report_df,
        [
            ("all", 0, 2, 1 / 2, 1 / 2, 2700.0, 2.0, 5400.0),
            ("all", 1, 3, 1 / 3, 1 / 3, 900.0, 4.0, 3600.0),
            ("trimmed", 0, 2, 1 / 2, 1 / 2, 0.0, 2.0, 0.0),
            ("trimmed", 1, 3, 1 / 3, 1 / 3, 0.0, 4.0, 0.0),
        ],
    )
    outputs = OutputFolder(spark, out_dir)
    counts = outputs.load("offer_counts")
    n_offers = len(odd_rows.PROMO_OFFERS)
    assert counts == {
        "offers": n_offers,
        "rejected": 6,
        "excluded": 1,
        "excluded_pct": pytest.approx(100 / n_offers),
    }
    assert (
        outputs.read("offers").count() + outputs.read("rejected_offers").count() + 1
        == n_offers
    )
    assert outputs.read("experiment_report").count() == 4


def test_hot_key_matches_are_distributed_across_partitions(spark, tmp_path, as_if_huge):
    tables = {
        "outlet_orders": [(1, 20231205, 1, 1.0, units) for units in range(100)],
        "promo_offers": [
            (1, 1, "x", "2023-12-01", "2023-12-21", "Group 0", 2.0, qty, 999)
            for qty in range(100)
        ],
    }
    matches_df = (
        Experiment.stored(spark, write_tables(tmp_path, tables))
        .redemptions()
        .where("scenario = 'all'")
    )
    partition_sizes = Counter(
        to_sorted_rows(matches_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) < 5000


def test_redemption_rates_return_all_rows_when_offers_are_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"promo_offers": [], "outlet_orders": [(1, 1, 20231205, None, None)]}
    )
    assert_matches_sql(redemption_rates(spark, data_dir), data_dir, REDEMPTION_RATES)


def test_season_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(
        filter_lines_in_range(read_table(spark, small_dir, "outlet_orders"), SEASON)
    )
    assert "GreaterThanOrEqual(order_date,20231201)" in plan


def test_loads_report_their_counts(spark, odd_dir, out_dir):
    outputs = OutputFolder(spark, out_dir)
    season_df = run_season_load(
        spark, export_table(spark, odd_dir, "outlet_orders"), out_dir
    )
    assert outputs.load("season_counts") == {
        "lines": season_df.count(),
        "outlets": 3,
        "products": 3,
    }
    run_invoice_load(spark, export_table(spark, odd_dir, "invoice_lines"), out_dir)
    assert outputs.load("invoice_counts") == {
        "lines": len(odd_rows.INVOICE_LINES) - 6,
        "fractional_lines": 2,
    }
    reason_counts_df = outputs.read("rejected_invoices").groupBy("reason").count()
    assert_rows_equal(
        reason_counts_df,
        [("bad_date", 3), ("no_quantity", 1), ("quantity_too_large", 2)],
    )


def test_segment_reports_record_excluded_outlets(spark, odd_dir, out_dir):
    attributes_df = read_table(spark, odd_dir, "outlet_attributes")
    outputs = OutputFolder(spark, out_dir)
    run_segment_report(attributes_df, out_dir)
    run_exclusion_report(
        attributes_df, read_table(spark, odd_dir, "invoice_lines"), out_dir
    )
    assert outputs.load("unknown_nse")["outlets"] == 1
    assert_rows_equal(
        outputs.read("unserved_outlets").select("poc"),
        zip(range(4, len(odd_rows.OUTLET_ATTRIBUTES) + 1)),
    )


def test_preview_samples_ten_distinct_source_rows(spark, mixed_dir):
    preview = set(to_sorted_rows(invoice_preview_sample(spark, mixed_dir)))
    assert len(preview) == 10 and preview <= set(
        read_table_rows(mixed_dir, "invoice_lines")
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, medium_dir):
    query = f"""
        WITH {EXPERIMENT_CTES}
        SELECT period, count(*), count(DISTINCT poc_id), count(DISTINCT sku)
        FROM (SELECT *, unnest([strftime(order_day, '%Y-%m'), 'all']) AS period FROM lines)
        WHERE period IS NOT NULL GROUP BY period"""
    pairs = zip(
        to_sorted_rows(order_distinct_counts_approx(spark, medium_dir)),
        fetch_sql_rows(medium_dir, query),
        strict=True,
    )
    for approx_row, exact_row in pairs:
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approximate_fences_are_within_rank_error(spark, medium_dir):
    for name, size, q1, q3, low, high, n_outliers in to_sorted_rows(
        order_outlier_fences_approx(spark, medium_dir)
    ):
        values = np.sort(
            np.ravel(
                fetch_sql_rows(
                    medium_dir,
                    f"SELECT {name} FROM outlet_orders WHERE {name} IS NOT NULL",
                )
            )
        )
        assert size == len(values)
        for quantile, estimate in ((0.25, q1), (0.75, q3)):
            assert (
                values[int((quantile - 0.001) * size)]
                <= estimate
                <= values[int((quantile + 0.001) * size)]
            )
        assert (low, high) == (q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
        assert n_outliers == ((values < low) | (values > high)).sum()


def compute_outlet_coordinates(data_dir):
    features = np.array(sorted(fetch_sql_rows(data_dir, OUTLET_FEATURE_MATRIX)))
    return principal_coordinates(features[:, 1:], 5)


def test_principal_components(spark, mixed_dir):
    result = to_pandas(outlet_principal_components(spark, mixed_dir)).sort_values("poc")
    np.testing.assert_allclose(
        result[list(COMPONENT_COLUMNS)],
        compute_outlet_coordinates(mixed_dir),
        atol=1e-9,
    )


@pytest.mark.parametrize("tables", ["mixed_dir", "medium_dir"])
def test_cluster_sse_is_comparable_to_ward_linkage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = compute_outlet_coordinates(data_dir)
    result = to_pandas(outlet_clusters(spark, data_dir)).sort_values("poc")
    assert sorted(set(result.cluster_id)) == list(range(10))
    for cluster, members in result.groupby("cluster_id"):
        coords = points[result.cluster_id == cluster]
        assert (members.cluster_size == len(coords)).all()
        np.testing.assert_allclose(
            members.distance,
            np.linalg.norm(coords - coords.mean(axis=0), axis=1),
            atol=1e-9,
        )
    assert (result.distance**2).sum() <= 1.1 * ward_sse(points, 10)


def get_top_skus_by_cluster(assignments, purchases):
    sku_counts = {cluster: Counter() for cluster in assignments.values()}
    for account, sku in purchases:
        if account in assignments:
            sku_counts[assignments[account]][sku] += 1
    ranked = {
        cluster: sorted(counts, key=lambda sku: (-counts[sku], sku))
        for cluster, counts in sku_counts.items()
    }
    return {cluster: skus[:10] or None for cluster, skus in ranked.items()}


def test_recommendations_and_holdout_use_same_clusters(spark, mixed_dir, out_dir):
    exports = [
        export_table(spark, mixed_dir, table)
        for table in ("outlet_attributes", "invoice_lines")
    ]
    result_df = run_recommender(spark, *exports, out_dir, multi_line=True)
    outputs = OutputFolder(spark, out_dir)
    assignments = dict(to_sorted_rows(outputs.read("outlet_clusters")))
    month_sql = f"strftime({compact_day_sql('invoice_date')}, '%Y%m')"
    lines = fetch_sql_rows(
        mixed_dir,
        f"SELECT account_id, sku_id, {month_sql} FROM invoice_lines WHERE sku_id IS NOT NULL",
    )

    top_skus = get_top_skus_by_cluster(assignments, [line[:2] for line in lines])
    assert_rows_equal(
        result_df,
        [
            (account, cluster, top_skus[cluster])
            for account, cluster in assignments.items()
        ],
    )
    assert outputs.load("coverage")["served"] == sum(
        top_skus[cluster] is not None for cluster in assignments.values()
    )

    holdout_month = max(month for _, _, month in lines if month)
    top_skus = get_top_skus_by_cluster(
        assignments,
        [line[:2] for line in lines if line[2] not in (None, holdout_month)],
    )
    expected = []
    for account, cluster in assignments.items():
        purchased = {
            sku
            for buyer, sku, month in lines
            if (buyer, month) == (account, holdout_month)
        }
        expected.append(
            (
                account,
                cluster,
                top_skus[cluster],
                len(purchased),
                len(purchased & set(top_skus[cluster] or [])),
            )
        )
    assert_rows_equal(recommendation_holdout(spark, mixed_dir), expected)
