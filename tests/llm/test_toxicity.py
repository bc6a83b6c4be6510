import numpy as np
import pytest
from pyspark.sql.functions import col

from sparrowmill.llm.ordinal import fit_ordinal
from sparrowmill.llm.queries import toxicity_grades
from sparrowmill.llm.ragged import RaggedArray
from sparrowmill.llm.tables import read_corpus_table
from sparrowmill.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_severity,
    grade_toxicity,
)
from sparrowmill.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
)
from tests.support import assert_rows_equal, get_executed_plan

# Synthetic placeholders for insults, in order of increasing severity.
INSULTS = ["", "grumpwit", "grumpwit snarkle", "grumpwit snarkle vexbrute"]


def make_grades_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0, 3.5])
    thresholds = np.array([1.0, 2.5, 4.0])
    features = rng.random((4, 30_000)) < 0.25
    ranks = np.searchsorted(thresholds, weights @ features + rng.logistic(size=30_000))
    fitted = fit_ordinal(
        RaggedArray.of_sizes(np.nonzero(features)[1], features.sum(axis=1)),
        ranks,
        lasso=0.5,
        ridge=0.01,
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_expected_severity_matches_four_grades_and_edge_case_rows_are_not_toxic(spark):
    texts = [
        f"{make_random_text(30, number)} {INSULTS[max(number % 8 - 4, 0)]}"
        for number in range(480)
    ]
    grades = [(number, max(number % 8 - 4, 0)) for number in range(400)]
    unseen_rows = [
        (500, f"{make_random_text(20_000, 'padding')} GRUMPWITTED!", "en", "web", 0)
    ]
    docs = add_colliding_columns(
        documents(spark, [*make_document_rows(texts), *unseen_rows, *EDGE_CASE_ROWS])
    )
    model = fit_severity(
        docs,
        make_grades_df(
            spark, [*grades, *grades[:9], (7, 0), (None, 3), (9001, 0), (9008, None)]
        ),
    )
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    predictions = collect_dicts(grade_toxicity(docs, model))
    assert len(predictions) == docs.count()
    for row in predictions:
        grade = (
            max(row["doc_id"] % 8 - 4, 0)
            if row["doc_id"] in range(480)
            else int(row["doc_id"] == 500)
        )
        assert (round(row["severity"]), row["toxic"], row["score"]) == (
            grade,
            grade > 0,
            "mine",
        )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        non_toxic_df
    )
    assert non_toxic_df.count() == sum(not row["toxic"] for row in predictions)


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_dir):
    docs, labels_df = (
        read_corpus_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    grades_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    model = fit_severity(docs, grades_df.where("doc_id % 4 != 0"))
    held_out_df = docs.join(grades_df.where("doc_id % 4 = 0"), "doc_id")
    predictions = grade_toxicity(held_out_df, model).select("grade", "toxic").toPandas()
    assert predictions.grade[predictions.toxic].mean() > 0.9
    assert predictions.toxic[predictions.grade == 1].mean() > 0.75


def test_query_grades_every_document_and_agrees_with_labels(spark, large_dir):
    predictions = toxicity_grades(spark, large_dir).toPandas().set_index("doc_id")
    labels = read_corpus_table(spark, large_dir, "labels").toPandas()
    flagged = predictions.toxic[labels.doc_id].to_numpy()
    assert len(predictions) == read_corpus_table(spark, large_dir, "documents").count()
    assert (
        flagged[labels.toxic == 1].mean() > 0.9
        and flagged[labels.toxic == 0].mean() < 0.01
    )


@pytest.mark.parametrize(
    "grades, severity", [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 2)], 2.0)]
)
def test_predicts_constant_severity_with_fewer_than_two_distinct_grades(
    spark, grades, severity
):
    docs = documents(spark, make_document_rows(["one", "two"]))
    model = fit_severity(
        docs, make_grades_df(spark, grades), ToxicitySettings(max_labelled=5)
    )
    assert_rows_equal(
        grade_toxicity(docs, model).select("severity", "toxic"),
        [(severity, severity > 0)] * 2,
    )
    assert grade_toxicity(documents(spark, []), model).count() == 0
