"""Build training shards from raw documents: drop toxic, duplicate and contaminated texts, mix sources, and shard.

Each stage takes the session, the previous stage's output and the table directory. Every stage preserves its input
columns, returns an empty result for empty input, and accepts nulls in any column and texts of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparrowmill.llm import policy
from sparrowmill.llm.decontamination import drop_contaminated
from sparrowmill.llm.mixing import mix_sources
from sparrowmill.llm.near_duplicates import drop_near_duplicates
from sparrowmill.llm.sharding import assign_shards
from sparrowmill.llm.tables import read_corpus_table, read_documents
from sparrowmill.llm.toxicity import drop_toxic
from sparrowmill.sources.scratch import checkpoint_to_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Each row, duplicates included, is scored on its text."""
    return drop_toxic(docs, policy.train_severity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the smallest id.

    Duplicate rows are reduced to one. Rows with no words or a null id are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a ``benchmark`` item, including duplicates. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight.

    Duplicate rows count as one document, null is treated as its own source, and a null text has zero words.
    """
    return mix_sources(docs, policy.MIX_SETTINGS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``n_bytes`` and sort each partition by shard, keeping all rows, even duplicates."""
    return assign_shards(docs).sortWithinPartitions("shard")


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
