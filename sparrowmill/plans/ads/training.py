"""Train both classifiers on the prepared splits, log the runs and select a champion model."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparrowmill.operators.classifiers import prediction_columns
from sparrowmill.operators.metrics import binary_scores
from sparrowmill.operators.scaling import Scaler
from sparrowmill.plans.ads.preparation import (
    FEATURES,
    LABEL,
    read_split,
    run_preparation,
)
from sparrowmill.plans.ads.purchase_model import CLASSIFIERS, PurchaseModel
from sparrowmill.session import run_concurrently
from sparrowmill.sources.exports import export_table
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import create_literal_df

log = logging.getLogger(__name__)

RUN_LOG_COLUMNS = {
    "run_id": "string",
    "started_at": "timestamp",
    "model_type": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "accuracy": "double",
    "f1_score": "double",
    "is_champion": "boolean",
    "model_location": "string",
    "error": "string",
}


def choose_champion(runs: list[dict]) -> dict | None:
    """Return the first run with the highest F1 score, or None if no run scores above 0."""
    return max(
        (run for run in runs if run.get("f1_score")),
        key=lambda run: run["f1_score"],
        default=None,
    )


def run_training(spark: SparkSession, out_dir: str) -> DataFrame:
    """Train, evaluate and save each classifier, append to the run log and record the champion.

    The job fails if a split is missing. If one model fails, its error is logged and the other continues;
    if both fail, the job fails and the previous champion is retained.
    """
    outputs = OutputFolder(spark, out_dir)
    train_df = read_split(outputs, "train")
    test_df = read_split(outputs, "test")
    scaler = Scaler(**outputs.load("scaler"))
    run_metadata = {
        "run_id": uuid.uuid4().hex,
        "started_at": datetime.now(UTC),
        "train_rows": train_df.count(),
    }

    def train_and_evaluate(model_type: str) -> dict:
        run = {**run_metadata, "model_type": model_type}
        try:
            classifier = CLASSIFIERS[model_type].fit(train_df, FEATURES, LABEL)
            predictions = test_df.withColumns(prediction_columns(classifier.log_odds()))
            row_count, accuracy, f1_score = binary_scores(
                predictions, LABEL, "predicted"
            ).first()
            location = PurchaseModel(model_type, classifier, scaler).save(outputs)
        except Exception as error:
            log.exception("%s failed", model_type)
            return {**run, "error": str(error)}
        return {
            **run,
            "test_rows": row_count,
            "accuracy": accuracy,
            "f1_score": f1_score,
            "model_location": location,
        }

    runs = run_concurrently(
        spark, *[partial(train_and_evaluate, model_type) for model_type in CLASSIFIERS]
    )
    champion = choose_champion(runs)
    run_log = create_literal_df(
        spark,
        [
            [
                {**run, "is_champion": run is champion}.get(name)
                for name in RUN_LOG_COLUMNS
            ]
            for run in runs
        ],
        ", ".join(f"{name} {data_type}" for name, data_type in RUN_LOG_COLUMNS.items()),
    )
    outputs.append("run_log", run_log)
    if all("error" in run for run in runs):
        raise RuntimeError(
            f"no model could be trained: {[run['error'] for run in runs]}"
        )
    outputs.report("champion", champion or {"model_type": None, "model_location": None})
    return run_log.select(
        "model_type", "train_rows", "test_rows", "accuracy", "f1_score", "is_champion"
    )


def run_model_selection(
    spark: SparkSession, users_csv: str, out_dir: str, multi_line: bool = False
) -> DataFrame:
    """Prepare the splits, then train. A failed step is retried once without rerunning completed steps."""
    _run_with_retry(
        "preparation",
        lambda: run_preparation(spark, users_csv, out_dir, multi_line=multi_line),
    )
    return _run_with_retry("training", lambda: run_training(spark, out_dir))


def _run_with_retry(name: str, step: Callable[[], DataFrame]) -> DataFrame:
    try:
        return step()
    except Exception:
        log.exception("%s failed and is tried once more", name)
        return step()


def ads_train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test metrics of both purchase classifiers, with the champion flagged."""
    users_csv = export_table(spark, data_dir, "ad_users")
    return run_model_selection(
        spark, users_csv, create_scratch_dir(spark, "ads"), multi_line=True
    )
