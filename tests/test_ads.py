"""Test the purchase models against a Newton's method reference, and the training job's failure handling."""

import math
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sparrowmill.operators.classifiers import (
    GaussianBayesModel,
    LogisticModel,
    prediction_columns,
)
from sparrowmill.operators.scaling import Scaler
from sparrowmill.plans.ads import scoring, training
from sparrowmill.plans.ads.drift import feature_drift, run_drift_report
from sparrowmill.plans.ads.preparation import FEATURES, read_split, run_preparation
from sparrowmill.plans.ads.purchase_model import (
    GAUSSIAN_BAYES,
    LOGISTIC,
    PurchaseModel,
    ads_logistic_regression,
)
from sparrowmill.sources.exports import export_table
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.tables import read_table
from sparrowmill.streaming.scoring import ads_score_stream
from tests.support import assert_rows_equal, to_pandas, create_table_df


@pytest.fixture(scope="module")
def users(spark, mixed_dir):
    return to_pandas(read_table(spark, mixed_dir, "ad_users")).set_index("user_id")


@pytest.fixture(scope="module")
def users_csv(spark, mixed_dir):
    return export_table(spark, mixed_dir, "ad_users")


def predict_logistic_probabilities(train, labels, features):
    train, features = (
        np.column_stack([np.asarray(matrix, float), np.ones(len(matrix))])
        for matrix in (train, features)
    )
    weights = np.zeros(4)
    penalty = np.diag([1.0, 1, 1, 0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-train @ weights))
        hessian = train.T * (probs * (1 - probs)) @ train + penalty
        weights -= np.linalg.solve(
            hessian, train.T @ (probs - labels) + penalty @ weights
        )
    return 1 / (1 + np.exp(-features @ weights))


def encoded(users, train_users):
    numeric_cols = ["age", "estimated_salary"]
    scaled = (users[numeric_cols] - train_users[numeric_cols].mean()) / train_users[
        numeric_cols
    ].std(ddof=0)
    return np.column_stack([users.gender == "Male", scaled])


def test_logistic_model_in_batch_and_stream(spark, mixed_dir, users):
    complete = users.dropna(subset=["age", "estimated_salary"])
    labelled = complete[complete.purchased.isin([0, 1])]
    probs = predict_logistic_probabilities(
        encoded(labelled, labelled), labelled.purchased, encoded(complete, labelled)
    )
    scores = {
        user: (prob, int(prob > 0.5)) for user, prob in zip(complete.index, probs)
    }
    assert_rows_equal(
        ads_logistic_regression(spark, mixed_dir),
        [(user, *score) for user, score in scores.items()],
        1e-7,
    )
    expected_log = [
        (
            (user, "complete", *scores[user])
            if user in scores
            else (user, "incomplete", None, None)
        )
        for user in users.index[users.purchased.isna()]
    ]
    assert_rows_equal(ads_score_stream(spark, mixed_dir), expected_log, 1e-7)


@pytest.mark.parametrize("classifier", [LogisticModel, GaussianBayesModel])
def test_single_class_training_set_always_predicts_that_class(spark, classifier):
    train_df = spark.range(3).withColumn("label", lit(0))
    scored_df = train_df.withColumns(
        prediction_columns(classifier.fit(train_df, ["id"], "label").log_odds())
    )
    assert_rows_equal(scored_df.select("probability", "predicted"), [(0.0, 0)] * 3)


@pytest.mark.parametrize("classifier", [LogisticModel, GaussianBayesModel])
def test_empty_training_set_predicts_equal_probabilities(spark, classifier):
    model = classifier.fit(spark.range(0).withColumn("label", lit(0)), ["id"], "label")
    assert_rows_equal(
        spark.range(1).withColumns(prediction_columns(model.log_odds())), [(0, 0.5, 0)]
    )


def test_preparation(spark, users, users_csv, out_dir):
    prepared = to_pandas(run_preparation(spark, users_csv, out_dir)).set_index(
        "user_id"
    )
    outputs = OutputFolder(spark, out_dir)
    is_train = prepared.split == "train"
    assert len(prepared) + outputs.read("set_aside_users").count() == len(users)
    assert (
        (~is_train).sum()
        == math.ceil(len(prepared) / 5)
        == read_split(outputs, "test").count()
    )
    raw = users.loc[prepared.index]
    np.testing.assert_allclose(
        prepared[FEATURES].astype(float), encoded(raw, raw[is_train]), atol=1e-12
    )
    part_file = next(Path(outputs.path_of("train_set")).glob("*.csv"))
    assert part_file.read_text().startswith(
        "is_male,age_scaled,salary_scaled,purchased\n"
    )


def test_selection_then_scoring_without_refitting(
    spark, mixed_dir, users, users_csv, out_dir, monkeypatch
):
    runs = to_pandas(training.run_model_selection(spark, users_csv, out_dir)).set_index(
        "model_type"
    )
    outputs = OutputFolder(spark, out_dir)
    train, test = (to_pandas(read_split(outputs, split)) for split in ("train", "test"))
    predicted = (
        predict_logistic_probabilities(train[FEATURES], train.purchased, test[FEATURES])
        > 0.5
    )
    f1_score = (
        2
        * (predicted & test.purchased).sum()
        / (predicted.sum() + test.purchased.sum())
    )
    expected = (len(train), len(test), (predicted == test.purchased).mean(), f1_score)
    assert tuple(runs.loc[LOGISTIC])[:4] == pytest.approx(expected)
    assert (
        list(runs.index[runs.is_champion])
        == [runs.f1_score.idxmax()]
        == [outputs.load("champion")["model_type"]]
    )

    monkeypatch.setattr(
        scoring, "run_model_selection", Mock(side_effect=AssertionError)
    )
    scored = to_pandas(scoring.run_scoring(spark, users_csv, out_dir)).set_index(
        "user_id"
    )
    users_df = read_table(spark, mixed_dir, "ad_users")
    model = PurchaseModel.fit(runs.f1_score.idxmax(), users_df)
    full_fit_scores = (
        to_pandas(model.score(users_df)).set_index("user_id").loc[scored.index]
    )
    assert set(scored.index) == set(users.index[users.purchased.isna()])
    assert (scored.model_type.isna() == (scored.status == "incomplete")).all()
    assert (scored.probability - full_fit_scores.probability).abs().mean() < 0.05
    with pytest.raises(ValueError, match="expects the columns"):
        model.score(users_df.withColumn("age", col("age").cast("string")))


def test_scoring_rejects_export_with_swapped_columns(spark, tmp_path, out_dir):
    outputs = OutputFolder(spark, out_dir)
    export_path = tmp_path / "new.csv"
    scaler = Scaler(
        {"age": 30.0, "estimated_salary": 0.0}, {"age": 1.0, "estimated_salary": 1.0}
    )
    model = PurchaseModel(LOGISTIC, LogisticModel({"age_scaled": 1.0}, 0.0), scaler)
    outputs.save("champion", {"model_location": model.save(outputs)})
    export_path.write_text(
        "User ID,Gender,Age,EstimatedSalary,Purchased\n1,Male,30,5000,\n"
    )
    assert_rows_equal(
        scoring.run_scoring(spark, str(export_path), out_dir),
        [(1, "complete", LOGISTIC, 0.5, 0)],
    )
    export_path.write_text(
        "user_id,gender,estimated_salary,age,purchased\n1,Male,5000,30,\n"
    )
    with pytest.raises(ValueError, match="misplaces"):
        scoring.run_scoring(spark, str(export_path), out_dir)


def test_training_fails_when_splits_are_missing(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="train_set"):
        training.run_training(spark, out_dir)


def test_failures_are_logged_and_only_the_failed_step_is_retried(
    spark, users_csv, out_dir, monkeypatch
):
    preparation_spy = Mock(wraps=run_preparation)
    monkeypatch.setattr(training, "run_preparation", preparation_spy)
    monkeypatch.setattr(LogisticModel, "fit", Mock(side_effect=OSError("always")))
    monkeypatch.setattr(
        GaussianBayesModel,
        "fit",
        Mock(side_effect=[OSError("once"), GaussianBayesModel(-1.0, {})]),
    )
    scored_df = scoring.run_scoring(spark, users_csv, out_dir)
    assert preparation_spy.call_count == 1
    assert_rows_equal(
        OutputFolder(spark, out_dir)
        .read_log("run_log")
        .select("model_type", "error", "is_champion"),
        [
            *[(LOGISTIC, "always", False)] * 2,
            (GAUSSIAN_BAYES, "once", False),
            (GAUSSIAN_BAYES, None, False),
        ],
    )
    assert_rows_equal(
        scored_df.select("model_type", "probability", "predicted").distinct(),
        [(None, None, None)],
    )


def test_choose_champion_picks_first_run_on_tie():
    runs = [{"error": "failed"}, {"f1_score": 0.5}, {"f1_score": 0.5}]
    assert training.choose_champion(runs) is runs[1]


def test_drift_report_matches_expected_values_and_reuses_existing_log(spark, out_dir):
    labelled = [
        (1, "Male", 20, 100, 0),
        (2, None, 20, 100, 1),
        (3, "Male", 40, 100, 1),
        (4, "male", 40, 100, 0),
    ]
    rows = [
        *labelled,
        (5, "Male", 30, 100, None),
        (6, "Male", 50, 106, None),
        (7, "Male", None, 1, None),
    ]
    expected = [
        ("is_male", 4, 2, 0.5, 1.0, 1.0, 0.5),
        ("age", 4, 2, 30.0, 40.0, 1.0, 0.5),
        ("estimated_salary", 4, 2, 100.0, 103.0, 3.0, 0.5),
    ]
    assert_rows_equal(
        run_drift_report(create_table_df(spark, "ad_users", rows), out_dir), expected
    )
    assert_rows_equal(
        run_drift_report(
            create_table_df(spark, "ad_users", [*rows, (8, None, 99, 9, None)]), out_dir
        ),
        expected,
    )
    empty_log_drift_df = feature_drift(
        create_table_df(spark, "ad_users", labelled),
        create_table_df(spark, "ad_users", []),
    )
    assert_rows_equal(
        empty_log_drift_df,
        [
            (feature, 4, 0, mean, None, None, None)
            for feature, _, _, mean, *_ in expected
        ],
    )
