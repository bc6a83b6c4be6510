"""Test queries against hand-calculated results on small datasets. All rows are synthetic."""

import math
from datetime import date

import pytest

from sparrowmill.catalog import get_all_queries
from tests.odd_rows import make_price_history
from tests.support import assert_rows_equal, write_tables

QUERIES = get_all_queries()
# Volume has Q1 = 2 and Q3 = 6, so only the order with volume 100 is an outlier. No minimum quantity is an outlier.
ORDERS = [
    (1, 20231201, 7, 2.0, 5),
    (1, 20231210, 7, 4.0, 1),
    (1, 20231211, 7, 6.0, 5),
    (2, 20231221, 7, 1.0, 3),
    (2, 20231205, 7, 100.0, 9),
    (2, 20231222, 7, 3.0, 3),
    (1, 20221201, 8, 2.0, 10),
    (1, 20221221, 9, 5.0, 20),
    (2, 20221205, 7, 7.0, 4),
]
OFFERS = [
    (1, 7, "x", "2023-12-01", "2023-12-10", "Group 0", 2.0, 5, 5),
    (1, 7, "x", "2023-12-10", "2023-12-10", "Group 0", 5.0, 2, 999),
    (2, 7, "x", "2023-12-01", "2023-12-31", "Group 1", 3.0, 3, 999),
    (1, 7, "x", "2023-12-01", "2023-12-31", "Group 6 Outliers", 9.0, 1, 999),
]
POSTS = [
    (1, "train", 0, "cars", "\n\ncar wheel"),
    (2, "train", 1, "faith", "\n\ngod faith"),
    (3, "train", 1, "faith", "\n\ngod hymn"),
    (4, "test", 0, "cars", "\n\ncar"),
    (5, "test", 1, "faith", "\n\ngod"),
    (6, "dev", 1, "faith", "\n\ncar wheel"),
]
OUTLETS = [
    ("bar", 1.0, "Alto"),
    ("bar", None, None),
    ("bar", 1.0, "Bajo"),
    ("shop", 8.0, "Alto"),
    ("shop", 9.0, "S/D"),
]
TABLES = {
    "outlet_orders": ORDERS,
    "promo_offers": OFFERS,
    "invoice_lines": [
        (index, 1, sku, 20240301, 1.0)
        for index, sku in enumerate([9] * 6 + [2, 2, 1, 1, None])
    ],
    "outlet_attributes": [
        (index, index, None, volume, None, None, "1", nse, "tier", channel)
        for index, (channel, volume, nse) in enumerate(OUTLETS)
    ],
    "coin_raw_data": [
        *make_price_history("rising", [1, 2, 4, 8, 16, 32, 64, 32]),
        *make_price_history("late", [5, 4]),
    ],
    "holiday_calendar": [(date(2025, 10, 30), "CN", "Made-up day")],
    "forum_posts": POSTS,
}
EXPECTED = {
    "promo_redemptions": [
        (1, 7, date(2023, 12, 1), 2.0, 5, 0, 2.0, 5, 5, True),
        (1, 7, date(2023, 12, 10), 4.0, 1, 0, 2.0, 5, 5, False),
        (1, 7, date(2023, 12, 10), 4.0, 1, 0, 5.0, 2, 999, False),
        (2, 7, date(2023, 12, 21), 1.0, 3, 1, 3.0, 3, 999, True),
        (2, 7, date(2023, 12, 5), 100.0, 9, 1, 3.0, 3, 999, True),
    ],
    "promo_cost_saving": [("all", 4.0, 303.0, -7475.0), ("trimmed", 4.0, 3.0, 25.0)],
    "redeemed_volume_by_segment": [
        ("all", "redeemed_0", 3, 10.0, 10 / 3, None),
        ("all", "redeemed_1", 2, 101.0, 50.5, None),
        ("all", "accepted_0", 1, 2.0, 2.0, 2 / 50.5 - 1),
        ("all", "accepted_1", 2, 101.0, 50.5, None),
        ("all", "unredeemed", 1, 6.0, 6.0, None),
        ("trimmed", "redeemed_0", 3, 10.0, 10 / 3, None),
        ("trimmed", "redeemed_1", 1, 1.0, 1.0, None),
        ("trimmed", "accepted_0", 1, 2.0, 2.0, 1.0),
        ("trimmed", "accepted_1", 1, 1.0, 1.0, None),
        ("trimmed", "unredeemed", 1, 6.0, 6.0, None),
    ],
    "discount_efficiency": [
        ("all", 0, 3, 10.0, 3.0, 10 / 3),
        ("all", 1, 2, 101.0, 3.0, 101 / 3),
        ("trimmed", 0, 3, 10.0, 3.0, 10 / 3),
        ("trimmed", 1, 1, 1.0, 3.0, 1 / 3),
    ],
    "min_qty_attainability": [
        (scenario, *metrics)
        for scenario in ("all", "trimmed")
        for metrics in [(0, 15.0, 4.0, 5.0), (1, 4.0, 3.0, 3.0)]
    ],
    "sku_pareto": [
        (9, 6, 1, 60.0, 60.0, True, 200 / 3),
        (1, 2, 2, 20.0, 80.0, True, 200 / 3),
        (2, 2, 3, 20.0, 100.0, False, 200 / 3),
    ],
    "channel_pareto": [
        ("bar", 3, 75.0, 75.0, 2.0, 20.0, 100.0),
        ("shop", 1, 25.0, 100.0, 8.0, 80.0, 80.0),
    ],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(result_of, name):
    assert_rows_equal(result_of(name), EXPECTED[name])


def test_risk_and_trend(result_of):
    assert_rows_equal(
        result_of("coin_risk_and_trend")
        .where("data_date IN ('2025-10-29', '2025-10-30')")
        .drop("data_date"),
        [
            ("rising", 32, -0.5, "High Risk", None, None),
            ("rising", 64, -0.5, "High Risk", 127 / 7, (5461 - 127**2 / 7) / 6),
            ("late", 5, -0.2, "Medium Risk", None, None),
        ],
    )


def test_rebased_prices(result_of):
    rising_rows = [("rising", float(price)) for price in (1, 2, 4, 8, 16, 32, 64, 32)]
    assert_rows_equal(
        result_of("coin_rebased_prices").select("coin_id", "rebased"),
        [*rising_rows, *[("late", None)] * 2],
    )


def test_rolling_lag_and_calendar_features_for_doubling_price(result_of):
    ln2 = math.log(2)
    log_volume = math.log(1001)
    thursday_angle = 6 * math.pi / 7
    moments = [3 * ln2, 14 / 3 * ln2**2, 0.0, log_volume, 0.0, 0.0]
    lags = [power * ln2 for power in (5, 4, 3, 2, 1, 0)] + [None]
    calendar_features = [
        1,
        math.sin(thursday_angle),
        math.cos(thursday_angle),
        -math.sqrt(0.75),
        0.5,
    ]
    assert_rows_equal(
        result_of("coin_feature_table").where(
            "coin_id = 'rising' AND data_date = '2025-10-30'"
        ),
        [
            (
                "rising",
                date(2025, 10, 30),
                1000.0,
                6 * ln2,
                log_volume,
                *moments,
                *lags,
                *calendar_features,
                5 * ln2,
                32,
            )
        ],
    )
