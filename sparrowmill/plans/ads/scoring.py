"""Batch scoring of unlabelled users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sparrowmill.operators.classifiers import prediction_columns
from sparrowmill.plans.ads.preparation import LABEL, is_complete
from sparrowmill.plans.ads.purchase_model import PurchaseModel
from sparrowmill.plans.ads.training import run_model_selection
from sparrowmill.sources.exports import export_table, load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir


def score_new_users(users: DataFrame, model: PurchaseModel | None) -> DataFrame:
    """Return one row per unlabelled user. Predictions are null if features are incomplete or ``model`` is None."""
    unlabelled_df = users.where(col(LABEL).isNull())
    if model is None:
        scored_df = unlabelled_df.withColumns(
            prediction_columns(lit(None).cast("double"))
        )
    else:
        scored_df = model.score(unlabelled_df)
    return scored_df.select(
        "user_id",
        when(is_complete(), "complete").otherwise("incomplete").alias("status"),
        when(is_complete(), model.model_type if model else None)
        .cast("string")
        .alias("model_type"),
        "probability",
        "predicted",
    )


def run_scoring(
    spark: SparkSession, users_csv: str, out_dir: str, multi_line: bool = False
) -> DataFrame:
    """Write predictions from the champion model in ``out_dir``, running model selection only if it hasn't run yet."""
    outputs = OutputFolder(spark, out_dir)
    if not outputs.has("champion"):
        run_model_selection(spark, users_csv, out_dir, multi_line=multi_line)
    model_path = outputs.load("champion")["model_location"]
    champion = PurchaseModel.load(spark, model_path) if model_path else None
    users = load_export(outputs, users_csv, "ad_users", multi_line)
    return outputs.write("predictions", score_new_users(users, champion))


def ads_score_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled user with the champion model."""
    return run_scoring(
        spark,
        export_table(spark, data_dir, "ad_users"),
        create_scratch_dir(spark, "ads"),
        multi_line=True,
    )
