import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, rpad

from sparrowmill.llm.batches import (
    MAX_BATCH_BYTES,
    MAX_BATCH_BYTES_CONF,
    apply_text_kernel,
    limit_batch_bytes,
    map_text_batches,
)

ROWS, TEXT_BYTES = 400, 50_000


@pytest.fixture(autouse=True)
def no_limit_of_its_own(spark):
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_CONF)


def make_text_df(spark, n_rows, text_bytes):
    return spark.range(n_rows, numPartitions=1).select(
        rpad(col("id").cast("string"), text_bytes, "x").alias("text")
    )


def test_splits_partition_into_size_limited_batches(spark):
    def measure_batch_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    sizes = [
        row.bytes
        for row in map_text_batches(
            measure_batch_bytes, make_text_df(spark, ROWS, TEXT_BYTES), "bytes long"
        ).collect()
    ]
    assert (
        sum(sizes) == ROWS * TEXT_BYTES and max(sizes) <= MAX_BATCH_BYTES + TEXT_BYTES
    )


def test_text_over_batch_limit_is_not_truncated(spark):
    length_col = apply_text_kernel(lambda texts: pc.binary_length(texts), "text", "int")
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == str(MAX_BATCH_BYTES)
    assert (
        make_text_df(spark, 3, 2 * MAX_BATCH_BYTES).select(length_col).collect()
        == [(2 * MAX_BATCH_BYTES,)] * 3
    )


def test_preserves_existing_session_batch_limit(spark):
    spark.conf.set(MAX_BATCH_BYTES_CONF, "16MB")
    limit_batch_bytes(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == "16MB"
