"""Principal component analysis (PCA) of an array column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from sparrowmill.functions.arrays import double_literal
from sparrowmill.models.matrices import to_matrix


def principal_components(
    df: DataFrame, vector: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Project the centred vector onto the top principal components, one per output column.

    Each component has unit length, and its entry of largest absolute value is positive.
    """
    mean, covariance = _mean_and_covariance(df.select(vector.alias("vector")))
    components = np.linalg.eigh(covariance).eigenvectors.T[::-1]
    centred = [
        f"(_vector[{i}] - {double_literal(value)})" for i, value in enumerate(mean)
    ]
    projections = dict.fromkeys(output_cols, lit(0.0))
    for name, component in zip(output_cols, components):
        weights = map(
            double_literal, component * np.sign(component[np.abs(component).argmax()])
        )
        projections[name] = expr(
            " + ".join(f"{entry} * {weight}" for entry, weight in zip(centred, weights))
        )
    return df.withColumn("_vector", vector).withColumns(projections).drop("_vector")


def _mean_and_covariance(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from per-partition Gram matrices, which Spark sums element-wise.

    The first vector is subtracted from all vectors, so a large common offset causes no loss of precision.
    """
    first_row = vectors.first()
    if first_row is None:
        return np.zeros(0), np.zeros((0, 0))
    shift = first_row.vector

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(shift) + 1, len(shift) + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(batch.num_rows), to_matrix(batch["vector"]) - shift]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    gram_df = (
        vectors.mapInArrow(compute_gram_matrix, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    sums = np.array([value for _, value in sorted(gram_df.collect())]).reshape(
        len(shift) + 1, -1
    )
    moments = sums / sums[0, 0]
    return shift + moments[0, 1:], moments[1:, 1:] - np.outer(
        moments[0, 1:], moments[0, 1:]
    )
