"""Read an inbox directory as a stream, and replay stored tables through streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from sparrowmill.sources.locations import Location
from sparrowmill.sources.schemas import SCHEMAS
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import read_for_parsing

FILES_PER_BATCH = 10000
NUM_DELIVERIES = 3


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_dir`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(inbox_dir, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run a streaming query until it has processed all data available when it started."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    spark: SparkSession, data_dir: str, table: str, job: Callable[[str], DataFrame]
) -> DataFrame:
    """Replay all rows of a stored table, unchanged, through ``job(inbox_dir)`` and return its final result.

    Rows are delivered in several batches in arbitrary order, and the job is restarted after each delivery.
    """
    root = Location(spark, create_scratch_dir(spark, "replay"))
    staging_dir = root / "waiting"
    inbox_dir = root / "inbox"
    df = read_for_parsing(spark, data_dir, table)
    delivery_id = pmod(xxhash64(monotonically_increasing_id()), lit(NUM_DELIVERIES))
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    inbox_dir.make_folder()
    result = None
    for name in staging_dir.names():
        if name.startswith("delivery="):
            (staging_dir / name).move_to(inbox_dir / name.replace("=", "-"))
            result = job(inbox_dir.path)
    return job(inbox_dir.path) if result is None else result
