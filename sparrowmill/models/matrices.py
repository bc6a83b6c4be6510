"""Conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array), dtype).reshape(
        len(list_array), -1 if len(list_array) else 0
    )


def column_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given numeric columns into a float matrix."""
    return np.column_stack([table[name] for name in columns]).astype(float)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which Spark can transfer without per-row conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_py()).read_all()
