"""The purchase model artifact: a classifier, its scaler and its expected input schema."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from sparrowmill.operators.classifiers import (
    GaussianBayesModel,
    LogisticModel,
    prediction_columns,
)
from sparrowmill.operators.scaling import Scaler
from sparrowmill.plans.ads.preparation import (
    FEATURES,
    LABEL,
    fit_scaler,
    is_complete,
    is_labelled,
    with_features,
)
from sparrowmill.sources.outputs import OutputFolder, load_document
from sparrowmill.sources.tables import read_table

LOGISTIC = "Logistic_Regression"
GAUSSIAN_BAYES = "Naive_Bayes_Gaussian"
# In order of preference: on a tie, the first model becomes the champion.
CLASSIFIERS = {LOGISTIC: LogisticModel, GAUSSIAN_BAYES: GaussianBayesModel}
INPUT_SCHEMA = {"gender": "string", "age": "int", "estimated_salary": "int"}


@dataclass(frozen=True)
class PurchaseModel:
    """A classifier saved with its scaler, so the two stay in sync if the preparation job is rerun."""

    model_type: str
    classifier: LogisticModel | GaussianBayesModel
    scaler: Scaler
    input_schema: dict[str, str] = field(default_factory=INPUT_SCHEMA.copy)

    @classmethod
    def fit(cls, model_type: str, users: DataFrame) -> PurchaseModel:
        """Fit the scaler and classifier on all labelled users."""
        train_df = users.where(is_labelled())
        scaler = fit_scaler(train_df)
        return cls(
            model_type,
            CLASSIFIERS[model_type].fit(
                with_features(train_df, scaler), FEATURES, LABEL
            ),
            scaler,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        artifact = load_document(spark, path)
        classifier = CLASSIFIERS[artifact["model_type"]](**artifact["classifier"])
        return cls(
            artifact["model_type"],
            classifier,
            Scaler(**artifact["scaler"]),
            artifact["input_schema"],
        )

    def save(self, outputs: OutputFolder) -> str:
        """Save the model and return the path to pass to ``load``. The path remains valid after later saves."""
        return outputs.save(f"models/{self.model_type}", asdict(self))

    def score(self, users: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns. Both are null if age or salary is missing."""
        actual_schema = {
            name: dict(users.dtypes).get(name) for name in self.input_schema
        }
        if actual_schema != self.input_schema:
            raise ValueError(
                f"the model expects the columns {self.input_schema}, but got {actual_schema}"
            )
        log_odds = when(is_complete(), self.classifier.log_odds())
        return (
            with_features(users, self.scaler)
            .withColumns(prediction_columns(log_odds))
            .drop(*FEATURES)
        )


def _fit_and_score(model_type: str, users: DataFrame) -> DataFrame:
    scored_df = PurchaseModel.fit(model_type, users).score(users.where(is_complete()))
    return scored_df.select("user_id", "probability", "predicted")


def ads_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised logistic regression on all labelled users and score every user with complete features."""
    return _fit_and_score(LOGISTIC, read_table(spark, data_dir, "ad_users"))


def ads_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes on all labelled users and score every user with complete features."""
    return _fit_and_score(GAUSSIAN_BAYES, read_table(spark, data_dir, "ad_users"))
