"""Read the corpus tables and apply per-document decisions to the source rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from sparrowmill.operators.joins import lookup_join
from sparrowmill.sources.locations import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for Spark to split across all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, f"{data_dir}/documents.parquet").size()
        < parallelism * MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def document_digest() -> Column:
    """Hash the id and text to distinguish documents with null or duplicate ids. Duplicate rows share a digest."""
    return xxhash64("doc_id", isnull("text"), "text")


def document_key() -> Column:
    """Combine the id and digest into one join key. Struct fields are compared null-safely."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), document_digest().alias("digest")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def replicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``decisions`` is a materialised table of (doc_id, digest, rows, copies), where ``rows`` is the document's current
    row count in ``docs``. Documents without a decision are unchanged.
    """
    key_col = temp_column_name()
    decision_col = temp_column_name()
    changes = decisions.where(col("rows") != col("copies"))
    by_key = changes.select(
        struct("doc_id", "digest").alias(key_col),
        struct("rows", "copies").alias(decision_col),
    )
    joined = lookup_join(
        docs.withColumn(key_col, document_key()), by_key, [key_col], "left"
    )
    if not changes.where("rows > 1 AND copies > 0").isEmpty():
        is_duplicate = coalesce(col(decision_col)["rows"] > 1, lit(False))
        first_row = min_by(struct("*"), to_json(struct("*"))).alias("first")
        deduplicated = (
            joined.where(is_duplicate).groupBy(key_col).agg(first_row).select("first.*")
        )
        joined = joined.where(~is_duplicate).unionByName(deduplicated)
    copies = coalesce(col(decision_col)["copies"].cast("int"), lit(1))
    return joined.withColumn(key_col, explode(array_repeat(lit(0), copies))).drop(
        key_col, decision_col
    )
