"""Streaming purchase predictions for new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparrowmill.plans.ads.purchase_model import LOGISTIC, PurchaseModel
from sparrowmill.plans.ads.scoring import score_new_users
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import read_table
from sparrowmill.streaming.inbox import (
    FILES_PER_BATCH,
    read_inbox,
    replay,
    run_available_now,
)


def run_scoring_stream(
    spark: SparkSession,
    inbox: str,
    model_location: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append predictions for new users to the prediction log exactly once and return the log."""
    model = PurchaseModel.load(spark, model_location)
    predictions = score_new_users(
        read_inbox(spark, inbox, "ad_users", files_per_batch), model
    ).drop("model_type")
    log_dir = f"{out_dir}/prediction_log"
    writer = predictions.writeStream.format("parquet").option("path", log_dir)
    run_available_now(writer, f"{out_dir}/checkpoints/prediction_log")
    return spark.read.schema(predictions.schema).parquet(log_dir)


def ads_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression model once, score all users as a stream and return the prediction log."""
    out_dir = create_scratch_dir(spark, "scoring")
    model = PurchaseModel.fit(LOGISTIC, read_table(spark, data_dir, "ad_users"))
    model_location = model.save(OutputFolder(spark, out_dir))
    return replay(
        spark,
        data_dir,
        "ad_users",
        lambda inbox: run_scoring_stream(spark, inbox, model_location, out_dir),
    )
