"""Queries that run the corpus operators on full tables. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnotnull,
    sha2,
    size,
    transform,
)

from sparrowmill.llm import policy
from sparrowmill.llm.decontamination import mark_contaminated
from sparrowmill.llm.embedding_duplicates import cluster_duplicate_embeddings
from sparrowmill.llm.language_id import fit_profiles, identify_languages
from sparrowmill.llm.language_model import score_documents
from sparrowmill.llm.mixing import plan_mix
from sparrowmill.llm.near_duplicates import cluster_near_duplicates
from sparrowmill.llm.personal_data import PII_TYPES, find_personal_data
from sparrowmill.llm.sharding import write_shards
from sparrowmill.llm.shingle_tiles import SimilaritySettings
from sparrowmill.llm.tables import read_corpus_table, read_documents
from sparrowmill.llm.toxicity import grade_toxicity
from sparrowmill.sources.scratch import create_scratch_dir


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent language model trained on a 90% split."""
    return score_documents(
        read_documents(spark, data_dir), held_out=_is_in_fold(0, of=10)
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, toxicity probability and toxicity flag."""
    graded = grade_toxicity(
        read_documents(spark, data_dir), policy.train_severity_model(spark, data_dir)
    )
    return graded.select("doc_id", "severity", "toxic_probability", "toxic")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of fixed-format spans, plus all spans including learned ones."""
    regex_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read_documents(spark, data_dir), policy.MIX_SETTINGS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    profiles = fit_profiles(docs.where(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shard files in a scratch directory and return each document's shard assignment."""
    written = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        f"{create_scratch_dir(spark, 'shards')}/documents",
    )
    return written.select("doc_id", "shard", "n_bytes")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using word bigrams and an 80% similarity threshold."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(shingle_words=2)
    ).drop("digest")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and near-duplicate cluster at a cosine similarity threshold of 0.95."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest overlap."""
    marked = mark_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id", isnotnull("overlap").alias("contaminated"), "overlap.*"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of doc_id, modulo the fold count ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
