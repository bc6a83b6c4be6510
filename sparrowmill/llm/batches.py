"""Helpers for splitting and merging a task's Arrow batches to bound the size of its NumPy operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sparrowmill.llm.ragged import run_bounds

CHUNK_BYTES = 1 << 19
MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that divide the array into chunks of about ``chunk_bytes`` without splitting any text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1
    bounds = run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to a text column in chunks as an Arrow UDF. The kernel must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in chunk_by_bytes(texts)]
        )

    limit_batch_bytes(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(text)


def map_text_batches(
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    df: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition with ``mapInArrow``, using size-limited batches of complete texts."""
    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at ``MAX_BATCH_BYTES`` unless the session already sets a limit. Rows are never split.

    By default a batch of texts can reach 64 MB. The JVM builds and copies it off-heap, where the allocator retains
    freed memory, so an executor would gradually exceed its memory overhead over successive stages.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` so that no group spans multiple batches. Group sizes must be bounded."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield each group from ``rebatch_by_key`` as a separate table."""
    for table in rebatch_by_key(batches, key):
        for start, stop in pairwise(run_bounds(table[key].to_numpy()).tolist()):
            yield table[start:stop]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to a binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_rows(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
