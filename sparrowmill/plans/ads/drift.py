"""Feature drift between the purchase model's training data and the users it scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    nullifzero,
    stddev_pop,
    try_divide,
)

from sparrowmill.operators.grouping import group_by_all_levels
from sparrowmill.operators.ordering import running_totals
from sparrowmill.plans.ads.preparation import is_labelled, is_male
from sparrowmill.plans.ads.purchase_model import LOGISTIC, PurchaseModel
from sparrowmill.plans.ads.scoring import score_new_users
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_table

FEATURES = ("is_male", "age", "estimated_salary")
GROUPS = ("baseline", "logged")


def feature_drift(baseline_df: DataFrame, logged_df: DataFrame) -> DataFrame:
    """Compute both groups' counts and means, plus two drift metrics, for each feature.

    ``mean_shift`` is in baseline standard deviations. ``max_gap`` is the exact Kolmogorov-Smirnov statistic,
    computed from value counts. Both are null if either group is empty.
    """

    def unpivot(users: DataFrame, group: str) -> DataFrame:
        return users.withColumn("is_male", is_male().cast("int")).unpivot(
            [], FEATURES, "feature", group
        )

    combined_df = unpivot(baseline_df, "baseline").unionByName(
        unpivot(logged_df, "logged"), allowMissingColumns=True
    )
    by_value = combined_df.groupBy("feature", coalesce(*GROUPS).alias("value"))
    counts_df = checkpoint(
        by_value.agg(*[count(group).alias(f"{group}_users") for group in GROUPS])
    )
    cumulative_df = running_totals(
        counts_df,
        ["value"],
        {group: col(f"{group}_users") for group in GROUPS},
        by=["feature"],
    )
    cdf_diff = F.abs(
        try_divide("baseline", "baseline_total") - try_divide("logged", "logged_total")
    )
    baseline_std = coalesce(nullifzero(stddev_pop("baseline")), lit(1.0))
    stats_df = group_by_all_levels(combined_df, {"feature": FEATURES}).agg(
        *[count(group).alias(f"{group}_users") for group in GROUPS],
        *[avg(group).alias(f"{group}_mean") for group in GROUPS],
        ((avg("logged") - avg("baseline")) / baseline_std).alias("mean_shift"),
    )
    return stats_df.join(
        cumulative_df.groupBy("feature").agg(F.max(cdf_diff).alias("max_gap")),
        "feature",
        "left",
    )


def run_drift_report(users: DataFrame, out_dir: str) -> DataFrame:
    """Compare scored users with labelled users and write the drift report.

    Scored users come from the streaming prediction log in ``out_dir``, falling back to the batch predictions.
    If neither exists, the new users are scored first.
    """
    outputs = OutputFolder(users.sparkSession, out_dir)
    if (outputs.root / "prediction_log").exists():
        predictions_df = outputs.read_log("prediction_log")
    elif outputs.has("predictions"):
        predictions_df = outputs.read("predictions")
    else:
        predictions_df = outputs.write(
            "predictions", score_new_users(users, PurchaseModel.fit(LOGISTIC, users))
        )
    logged_df = users.join(
        predictions_df.where(col("status") == "complete"), "user_id", "left_semi"
    )
    return outputs.write(
        "drift_report", feature_drift(users.where(is_labelled()), logged_df)
    )


def ads_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between scored users and labelled users."""
    return run_drift_report(
        read_table(spark, data_dir, "ad_users"), create_scratch_dir(spark, "drift")
    )
