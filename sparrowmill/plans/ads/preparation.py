"""Prepare scaled, stratified train and test sets from the raw audience file."""

from __future__ import annotations

from dataclasses import asdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sparrowmill.functions.values import is_true
from sparrowmill.operators.sampling import stratified_split
from sparrowmill.operators.scaling import Scaler, fit_standard
from sparrowmill.session import run_concurrently
from sparrowmill.sources.csv_files import read_csv
from sparrowmill.sources.exports import export_table, load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir

LABEL = "purchased"
SCALED_NAMES = {"age": "age_scaled", "estimated_salary": "salary_scaled"}
FEATURES = ["is_male", *SCALED_NAMES.values()]
SPLIT_SCHEMA = "is_male boolean, age_scaled double, salary_scaled double, purchased int"
TEST_FRACTION = Fraction(1, 5)


def is_complete() -> Column:
    return col("age").isNotNull() & col("estimated_salary").isNotNull()


def is_labelled() -> Column:
    return is_complete() & col(LABEL).isin(0, 1)


def is_male() -> Column:
    """Return a null-safe predicate that is true only when gender is exactly 'Male'."""
    return col("gender").eqNullSafe("Male")


def fit_scaler(users: DataFrame) -> Scaler:
    return fit_standard(users, list(SCALED_NAMES))


def with_features(users: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the three feature columns."""
    scaled_cols = {
        SCALED_NAMES[name]: value for name, value in scaler.columns().items()
    }
    return users.withColumns({"is_male": is_male(), **scaled_cols})


def read_split(outputs: OutputFolder, split: str) -> DataFrame:
    """Read the 'train' or 'test' set. Fails if the preparation job hasn't written it."""
    return read_csv(outputs.spark, outputs.path_of(f"{split}_set"), SPLIT_SCHEMA)


def run_preparation(
    spark: SparkSession,
    users_csv: str,
    out_dir: str,
    seed: int = 42,
    multi_line: bool = False,
) -> DataFrame:
    """Write the train and test sets, the scaler fitted on the train set, and the excluded users."""
    outputs = OutputFolder(spark, out_dir)
    users = load_export(outputs, users_csv, "ad_users", multi_line)
    labelled_df = stratified_split(
        users.where(is_labelled()), "user_id", LABEL, TEST_FRACTION, seed
    )
    is_train = col("split") == "train"
    scaler = fit_scaler(labelled_df.where(is_train))
    prepared_df = with_features(labelled_df, scaler)
    run_concurrently(
        spark,
        lambda: outputs.write_csv(
            "train_set", prepared_df.where(is_train).select(*FEATURES, LABEL)
        ),
        lambda: outputs.write_csv(
            "test_set", prepared_df.where(~is_train).select(*FEATURES, LABEL)
        ),
        lambda: outputs.write("set_aside_users", users.where(~is_true(is_labelled()))),
    )
    outputs.save("scaler", asdict(scaler))
    return prepared_df.select("user_id", "split", *FEATURES, LABEL)


def ads_prepare_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled users 80/20 into train and test sets, scaled using train set statistics only."""
    return run_preparation(
        spark,
        export_table(spark, data_dir, "ad_users"),
        create_scratch_dir(spark, "ads"),
        multi_line=True,
    )
