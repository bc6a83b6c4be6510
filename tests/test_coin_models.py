"""Test the per-coin models against closed-form solutions and exhaustive search."""

from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest

from sparrowmill.models.forest import fit_forest
from sparrowmill.models.linear import fit_lasso, fit_ridge
from sparrowmill.operators import regression
from sparrowmill.plans.coins import forecasts
from sparrowmill.plans.coins.analysis import COIN_SERIES
from sparrowmill.plans.coins.features import (
    SELECTED_FEATURES,
    NON_FEATURE_COLUMNS,
    TARGET,
)
from sparrowmill.plans.coins.sql import COIN_FEATURE_TABLE, COIN_MODEL_ROWS
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.tables import create_literal_df, read_table
from tests import odd_rows
from tests.support import assert_rows_equal, to_pandas, run_duckdb_query, write_tables

INPUTS = ("coin_raw_data", "holiday_calendar")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, medium_dir):
    tables = {table: odd_rows.TABLES[table] for table in INPUTS}
    return write_tables(tmp_path_factory.mktemp("coins"), tables, added_to=medium_dir)


@pytest.fixture(scope="module")
def coins(data_dir):
    """Return the train and test splits for each coin with at least 20 training rows."""
    sql = f"""
        SELECT * FROM ({COIN_FEATURE_TABLE})
        JOIN (SELECT coin_id, data_date, split FROM ({COIN_MODEL_ROWS})) USING (coin_id, data_date)"""
    groups = run_duckdb_query(data_dir, sql).to_pandas().groupby("coin_id")
    splits = {
        coin: (rows[rows.split == "train"], rows[rows.split == "test"])
        for coin, rows in groups
    }
    return {
        coin: (train, test)
        for coin, (train, test) in splits.items()
        if len(train) >= 20
    }


def center_columns(data):
    values = data.to_numpy(float) - data.to_numpy(float)[0]
    return values - values.mean(axis=0)


def ridge_forecast(train, test, feature_cols, target, penalty):
    design_matrix = np.vstack(
        [
            center_columns(train[feature_cols]),
            np.sqrt(penalty) * np.eye(len(feature_cols)),
        ]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.r_[center_columns(target), np.zeros(len(feature_cols))]
    )[0]
    return (
        test[feature_cols] - train[feature_cols].mean()
    ).to_numpy() @ coefficients + target.mean()


def lasso_objective(features, target, coefficients, intercept=0.0):
    return (
        np.mean((target - features @ coefficients - intercept) ** 2) / 2
        + 1e-4 * np.abs(coefficients).sum()
    )


def solve_lasso_exactly(features, target):
    """Find the optimal lasso coefficients by comparing the stationary points of all coefficient sign patterns."""

    def solve_stationary_point(signs):
        active_features = features * np.abs(signs)
        return np.linalg.pinv(active_features.T @ active_features, hermitian=True) @ (
            active_features.T @ target - 1e-4 * len(target) * np.array(signs)
        )

    candidates = map(
        solve_stationary_point, product((-1, 0, 1), repeat=features.shape[1])
    )
    return min(
        candidates,
        key=lambda coefficients: lasso_objective(features, target, coefficients),
    )


def test_linear_forecasts(spark, data_dir, coins):
    expected = [
        (coin, *row)
        for coin, (train, test) in coins.items()
        for row in zip(
            test.data_date,
            test[TARGET],
            *[
                ridge_forecast(train, test, SELECTED_FEATURES, train[TARGET], penalty)
                for penalty in (0, 1)
            ],
        )
    ]
    assert "stuck" in coins
    assert_rows_equal(
        forecasts.coin_linear_forecasts(spark, data_dir), expected, tolerance=1e-7
    )


def test_return_forecasts(spark, data_dir, coins):
    expected = [
        (coin, *row)
        for coin, (train, test) in coins.items()
        for row in zip(
            test.data_date,
            test[TARGET] - test.log_price,
            ridge_forecast(
                train, test, SELECTED_FEATURES[1:], train[TARGET] - train.log_price, 1
            ),
        )
    ]
    assert_rows_equal(
        forecasts.coin_return_forecasts(spark, data_dir), expected, tolerance=1e-8
    )


def test_lasso_converges_to_optimum(spark, data_dir, coins):
    actual = to_pandas(forecasts.coin_lasso_coefficients(spark, data_dir)).set_index(
        ["coin_id", "feature"]
    )
    assert len(actual) == 6 * len(coins)
    for coin, (train, _) in coins.items():
        model = actual.loc[coin].loc[SELECTED_FEATURES]
        features = train[SELECTED_FEATURES]
        target = train[TARGET]
        optimal_loss = lasso_objective(
            center_columns(features),
            center_columns(target),
            solve_lasso_exactly(center_columns(features), center_columns(target)),
        )
        actual_loss = lasso_objective(
            features, target, model.coefficient, model.intercept.iloc[0]
        )
        assert actual_loss <= optimal_loss * 1.000001 + 1e-14
        ranked = model[model.coefficient != 0].sort_values(
            "coefficient", ascending=False
        )
        assert list(ranked["rank"]) == list(range(1, model["rank"].count() + 1))


def test_linear_models_with_duplicate_and_constant_features():
    base = np.random.default_rng(0).normal(size=40)
    features = np.column_stack([base, base, np.full(40, 0.1)])
    np.testing.assert_allclose(
        fit_ridge(features, 2 * base + 1, 0.0).coefficients, [1, 1, 0], atol=1e-12
    )
    lasso = fit_lasso(features, 2 * base + 1, 1e-4).coefficients
    assert lasso[2] == 0 and lasso.sum() == pytest.approx(2 - 1e-4 / base.var())


def test_correlations(spark, data_dir, coins):
    expected = []
    for coin, (train, _) in coins.items():
        features = train.drop(columns=[*NON_FEATURE_COLUMNS, "split"])
        corr_matrix = features.corr()
        has_variance = features.max() - features.min() >= 1e-9
        for feature_a, feature_b in combinations(sorted(features), 2):
            corr = (
                corr_matrix[feature_a][feature_b]
                if has_variance[feature_a] and has_variance[feature_b]
                else None
            )
            expected.append(
                (coin, feature_a, feature_b, corr, bool(abs(corr or 0) > 0.9))
            )
    assert_rows_equal(forecasts.coin_feature_correlations(spark, data_dir), expected)


def test_single_tree_matches_greedy_recursive_splitting():
    def predict(values, targets, point):
        thresholds = np.convolve(np.unique(values), [0.5, 0.5])[1:-1]
        if not len(thresholds) or np.ptp(targets) == 0:
            return targets.mean()
        best_threshold = min(
            thresholds,
            key=lambda threshold: sum(
                targets[mask].var() * mask.sum()
                for mask in (values <= threshold, values > threshold)
            ),
        )
        branch_mask = (values > best_threshold) == (point > best_threshold)
        return predict(values[branch_mask], targets[branch_mask], point)

    rng = np.random.default_rng(1)
    values = rng.normal(size=60).round(1)
    targets = rng.normal(size=60)
    points = rng.normal(size=30)
    bootstrap_counts = np.random.default_rng(5).multinomial(60, np.full(60, 1 / 60))
    expected = [
        predict(
            values.repeat(bootstrap_counts), targets.repeat(bootstrap_counts), point
        )
        for point in points
    ]
    np.testing.assert_allclose(
        fit_forest(values[:, None], targets, 1, 5).predict(points[:, None]), expected
    )


def test_forest_identifies_informative_features():
    features = np.random.default_rng(2).uniform(size=(500, 4)) * [1, 1, 1, 0]
    target = 3 * features[:, 1] + (features[:, 2] > 0.5)
    forest = fit_forest(features[:400], target[:400], 50, 0)
    np.testing.assert_allclose(
        forest.gains / forest.gains.sum(), [0, 0.75, 0.25, 0], atol=0.05
    )
    assert np.std(forest.predict(features[400:]) - target[400:]) < 0.15 * target.std()


def test_forest_forecasts_stay_in_target_range_and_fit_training_data(
    spark, data_dir, coins
):
    actual = to_pandas(forecasts.coin_forest_forecasts(spark, data_dir))
    for coin, (train, test) in coins.items():
        rows = actual[actual.coin_id == coin]
        targets = train[TARGET]
        assert len(rows) == len(train) + len(test)
        assert rows.forecast.between(targets.min() - 1e-9, targets.max() + 1e-9).all()
        errors = (rows.forecast - rows[TARGET])[rows.split == "train"]
        assert np.sqrt(np.mean(errors**2)) <= 0.6 * targets.std(ddof=0) + 1e-9


def test_forest_training_is_distributed_across_tasks_for_long_series(
    spark, monkeypatch
):
    monkeypatch.setattr(regression, "GROVE_SAMPLES", 100)
    features = np.random.default_rng(3).normal(size=(50, 2))
    target = features.sum(axis=1)
    days = [date(2025, 1, 1) + timedelta(day) for day in range(50)]
    splits = ["train"] * 40 + ["test"] * 10
    schema = (
        "coin_id string, data_date date, split string, y double, a double, b double"
    )
    series_df = create_literal_df(
        spark, zip(["long"] * 50, days, splits, target, *features.T), schema
    )
    subforests = [
        fit_forest(features[:40], target[:40], num_trees, 9 + index)
        for index, num_trees in enumerate([3, 2, 2])
    ]
    expected = (
        sum(subforest.predict(features) * subforest.trees for subforest in subforests)
        / 7
    )
    gains = sum(subforest.gains for subforest in subforests)
    model = regression.SeriesRegression(COIN_SERIES, ["a", "b"], "y")
    assert_rows_equal(
        model.forest_forecasts(series_df, 7, 9).select("data_date", "forecast"),
        zip(days, expected),
    )
    assert_rows_equal(
        model.forest_importances(series_df, 7, 9).drop("coin_id"),
        zip("ab", gains / gains.sum()),
    )


def test_feature_importances(spark, data_dir, coins):
    actual = to_pandas(forecasts.coin_feature_importance(spark, data_dir))
    assert actual.groupby("feature").importance.mean().idxmax() == "log_price"
    for coin, (train, _) in coins.items():
        rows = actual[actual.coin_id == coin].sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert list(rows["rank"]) == list(range(1, 13)) and (rows.importance >= 0).all()
        assert rows.importance.sum() == pytest.approx(int(train[TARGET].nunique() > 1))


def test_leaderboard(spark, data_dir, coins, out_dir):
    leaderboard = to_pandas(
        forecasts.run_leaderboard(
            *[read_table(spark, data_dir, table) for table in INPUTS], out_dir
        )
    )
    for coin, (train, test) in coins.items():
        rows = (
            leaderboard[leaderboard.coin_id == coin]
            .sort_values(["rmse", "model"])
            .set_index("model")
        )
        assert (
            list(rows["rank"]) == [1, 2, 3, 4] and (rows.test_rows == len(test)).all()
        )
        for model, penalty in (("linear", 0), ("ridge", 1)):
            mse = np.mean(
                (
                    ridge_forecast(
                        train, test, SELECTED_FEATURES, train[TARGET], penalty
                    )
                    - test[TARGET]
                )
                ** 2
            )
            r2 = (
                1 - mse / test[TARGET].var(ddof=0)
                if test[TARGET].nunique() > 1
                else np.nan
            )
            assert (rows.rmse[model], rows.r2[model]) == pytest.approx(
                (np.sqrt(mse), r2), nan_ok=True
            )
    outputs = OutputFolder(spark, out_dir)
    assert outputs.read("test_predictions").count() == leaderboard.test_rows.sum()
    assert outputs.load("row_counts") == {
        "rows": len(run_duckdb_query(data_dir, COIN_FEATURE_TABLE)),
        "complete": len(run_duckdb_query(data_dir, COIN_MODEL_ROWS)),
    }
