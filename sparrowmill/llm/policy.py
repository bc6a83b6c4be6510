"""Configuration shared by the queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from sparrowmill.llm.mixing import MixSettings
from sparrowmill.llm.tables import read_corpus_table
from sparrowmill.llm.toxicity import SeverityModel, fit_severity
from sparrowmill.llm.url_filter import ALLOW, BLOCK, SiteRule

MIX_SETTINGS = MixSettings(weights=(3, 1, 2), volume=1.5, max_repeats=2)
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train on the ``toxic`` column of ``labels``: 0 is non-toxic, and each higher grade present gets a threshold."""
    grades = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_severity(read_corpus_table(spark, data_dir, "documents"), grades)
