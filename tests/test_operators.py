"""Test the generic operators against brute-force results, using skewed data with a third of the rows on one key."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from sparrowmill.operators import joins, selection
from sparrowmill.operators.cleaning import (
    KeyConstraintError,
    drop_constant_columns,
    validate_primary_key,
)
from sparrowmill.operators.clustering import cluster_points
from sparrowmill.operators.components import principal_components
from sparrowmill.operators.joins import salted_join, lookup_join
from sparrowmill.operators.ordering import top_n_per_group, running_totals
from sparrowmill.operators.profiling import histograms
from sparrowmill.operators.quantiles import approximate_fences, describe, drop_outliers
from sparrowmill.sources.tables import create_literal_df
from tests.support import (
    assert_rows_equal,
    to_pandas,
    get_executed_plan,
    to_sorted_rows,
)


def generate_skewed_rows(size, seed):
    rng = random.Random(seed)
    return [
        (rng.choice(["hot", "hot", None, "a", "b", f"k{number % 40}"]), number)
        for number in range(size)
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    rows = generate_skewed_rows(600, 1)
    expected = []
    for key in {key for key, _ in rows}:
        numbers = sorted(
            (number for row_key, number in rows if row_key == key), reverse=True
        )
        expected += [
            (key, number, cumsum, sum(numbers))
            for number, cumsum in zip(numbers, accumulate(numbers))
        ]
    df = create_literal_df(spark, rows, "key string, number int")
    totals_df = running_totals(df, [desc("number")], {"sum": col("number")}, ["key"])
    assert_rows_equal(totals_df.select("key", "number", "sum", "sum_total"), expected)


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 1)
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[-1]
    assert_rows_equal(top_df, [(98, 0, 1), (99, 1, 1)])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "strategy"), [(1000, "Union"), (0, "_salt")]
)
def test_large_lookup_join_matches_plain_join(
    spark, as_if_huge, monkeypatch, broadcast_bytes, strategy, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = create_literal_df(
        spark, generate_skewed_rows(300, 2), "key string, number int"
    )
    lookup_rows = [
        ("hot", [1]),
        ("a", []),
        ("k3", None),
        (None, [4]),
        ("unused", [5] * 200),
    ]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, value array<int>")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert strategy in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, to_sorted_rows(df.join(lookup_df, "key", how)))


def test_salted_join_distributes_key_skewed_on_both_sides(spark, as_if_huge):
    left_df = create_literal_df(
        spark, generate_skewed_rows(300, 3), "key string, left int"
    )
    right_df = create_literal_df(
        spark, generate_skewed_rows(200, 4), "key string, right int"
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, to_sorted_rows(left_df.join(right_df, "key")))
    partition_sizes = Counter(
        pid
        for (pid,) in joined_df.where("key = 'hot'")
        .select(spark_partition_id())
        .collect()
    )
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


@pytest.mark.parametrize("parts", [30, 10_000])
@pytest.mark.parametrize("data_type", ["double", "bigint"])
def test_order_statistics_match_sorted_values(spark, monkeypatch, data_type, parts):
    monkeypatch.setattr(selection, "PARTS_PER_BUCKET", parts)
    rng = random.Random(5)
    if data_type == "double":
        dense_values = [1 + rng.random() * 1e-9 for _ in range(400)]
        edge_values = [
            -math.inf,
            -1.7e308,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1.7e308,
            math.inf,
        ]
    else:
        dense_values = [2**62 + rng.randrange(2000) for _ in range(400)]
        edge_values = [-(2**63), 1 - 2**63, 2 - 2**63, -1, 0, 2**63 - 1]
    groups = {
        ("crowded",): dense_values + dense_values[:1] * 200,
        (None,): edge_values,
        ("single",): dense_values[:1],
    }
    rows = [
        (*group, value) for group, values in groups.items() for value in [*values, None]
    ]
    distribution = selection.Distribution(
        create_literal_df(spark, rows, f"name string, value {data_type}"), ["name"]
    )
    ranks = {
        group: range(0, len(values), len(values) // 50 + 1)
        for group, values in groups.items()
    }
    assert distribution.sizes == {
        group: len(values) for group, values in groups.items()
    }
    assert distribution.values_at(ranks) == {
        group: [sorted(values)[rank] for rank in ranks[group]]
        for group, values in groups.items()
    }
    with pytest.raises(IndexError):
        distribution.values_at({("single",): [1]})


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_describe_is_exact(spark, size):
    values = 1e9 + np.random.default_rng(size).normal(size=size).round(2)
    values[: size // 3] = values[0]
    df = create_literal_df(
        spark, [(value, None) for value in values], "x double, empty int"
    )
    std = float((values - 1e9).std(ddof=1)) if size > 1 else None
    expected = (
        "x",
        size,
        values.mean(),
        std,
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_rows_equal(describe(df, df.columns), [expected, ("empty", 0, *[None] * 7)])


def test_boundary_values_and_nulls_are_not_outliers(spark):
    rows = [(value, None) for value in (-3, -2, 1, 1, 1, 2, 2, 5, 6, None)]
    df = create_literal_df(spark, rows, "x int, empty double")
    assert_rows_equal(
        drop_outliers(df, ["x", "empty"]),
        [row for row in rows if row[0] not in (-3, 6)],
    )
    assert_rows_equal(
        approximate_fences(df, ["x", "empty"]),
        [("x", 9, 1.0, 2.0, -2.0, 5.0, 2), ("empty", 0, *[None] * 4, 0)],
    )


def test_histogram_of_constant_and_empty_columns(spark):
    df = create_literal_df(spark, [(3, None)] * 2, "same int, empty double")
    assert_rows_equal(
        histograms(df, df.columns, bins=2),
        [("same", 0, 2.5, 3.0, 0), ("same", 1, 3.0, 3.5, 2)],
    )
    assert drop_constant_columns(df).columns == ["empty"]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_duplicate_or_null_primary_key_raises(spark, keys):
    with pytest.raises(KeyConstraintError):
        validate_primary_key(create_literal_df(spark, zip(keys), "id int"), ["id"])


def test_pca_is_numerically_stable_with_large_offset(spark):
    rows = [(step, [1e9 + 3 * step, -4.0 * step]) for step in (-1, 0, 1)]
    df = create_literal_df(spark, rows, "step int, v array<double>")
    projected_df = principal_components(df, col("v"), ["x", "y"]).drop("v")
    assert_rows_equal(
        projected_df, [(-1, 5.0, 0.0), (0, 0.0, 0.0), (1, -5.0, 0.0)], tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.1] * 7, 1), ([0.1, 0.1, 0.7, 9.0], 3), ([1e6, *np.arange(12) * 1e-3], 4)],
)
def test_clusters_are_never_empty(spark, values, clusters):
    result = to_pandas(
        cluster_points(create_literal_df(spark, zip(values), "x double"), ["x"], 4)
    )
    assert sorted(set(result.cluster_id)) == list(range(clusters))
    assert (result.groupby("x").cluster_id.nunique() == 1).all()
