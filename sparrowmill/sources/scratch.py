"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparrowmill.sources.locations import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sparrowmill-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder(temporary=True)
    return scratch_dir.path


def checkpoint_to_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``df`` as Parquet so downstream reads benefit from column and partition pruning."""
    path = f"{create_scratch_dir(df.sparkSession, prefix)}/table"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
