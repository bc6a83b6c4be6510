"""Grade document toxicity using ordinal regression on words and word stems."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, sqrt, xxhash64

from sparrowmill.llm.batches import apply_text_kernel, map_text_batches, chunk_by_bytes
from sparrowmill.llm.ordinal import fit_ordinal
from sparrowmill.llm.ragged import RaggedArray, value_counts
from sparrowmill.llm.tables import temp_column_name
from sparrowmill.llm.words import PREFIX_MASKS, GOLDEN, tokenize_alphanumeric
from sparrowmill.sources.scratch import checkpoint

STEM_BYTES = np.arange(4, 9)
ALL_DOCUMENTS_FEATURE = 0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses a deterministic sample of at most ``max_labelled`` labels and at most ``max_features`` features.

    A feature qualifies if it occurs in at least ``min_documents`` documents and their mean grade is at least
    ``min_evidence`` standard errors above the overall mean.
    """

    max_labelled: int = 50_000
    max_features: int = 4096
    min_documents: int = 3
    min_evidence: float = 5.0
    lasso: float = 0.5
    ridge: float = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with weighted hashed features, ascending grades and a threshold between consecutive grades.

    Weights are non-negative, so surrounding toxic content with harmless text never lowers its score.
    """

    features: pd.Index
    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    def score(self, text: Column | str) -> Column:
        return apply_text_kernel(self._scores, text, "double")

    def chance_of_at_least(self, grade: int, score: Column) -> Column:
        num_lower_grades = sum(level < grade for level in self.grades)
        if num_lower_grades in (0, len(self.grades)):
            return lit(float(num_lower_grades == 0))
        return 1 / (1 + exp(self.thresholds[num_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        steps = zip(self.grades[1:], np.diff(self.grades).tolist())
        return sum(
            (step * self.chance_of_at_least(grade, score) for grade, step in steps),
            lit(1.0 * self.grades[0]),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        indices = _feature_indices(self.features, texts)
        return pa.array(indices.sums(self.weights[indices.values]))


def fit_severity(
    docs: DataFrame, grades: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> SeverityModel:
    """Fit a model on documents (doc_id, text) and their integer grades (doc_id, grade), where 0 is harmless.

    Feature counting and selection run in Spark on the labelled sample; only each sampled document's selected feature
    indices are collected. Labels containing nulls are ignored. Duplicate ids resolve to the highest grade and the
    lexicographically smallest text. Without labels the model grades everything 0.
    """
    max_grades = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sample = max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_labelled
    )
    matched = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    labelled = checkpoint(
        matched.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    )
    features = _select_features(labelled, settings)
    doc_features = apply_text_kernel(
        lambda texts: _feature_indices(features, texts).to_arrow(), "text", "array<int>"
    )
    rows = (
        labelled.select("doc_id", "grade", doc_features.alias("held"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(rows):
        return SeverityModel(features, np.zeros(0), [0], [])
    levels, ranks = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    feature_ids = pc.list_flatten(rows["held"]).to_numpy()
    row_ids = pc.list_parent_indices(rows["held"]).to_numpy()
    rows_by_feature = RaggedArray.of_sizes(
        row_ids[np.argsort(feature_ids, kind="stable")],
        np.bincount(feature_ids, minlength=len(features)),
    )
    weights, thresholds = fit_ordinal(
        rows_by_feature, ranks, settings.lasso, settings.ridge
    )
    return SeverityModel(
        features[weights > 0],
        weights[weights > 0],
        levels.tolist(),
        thresholds.tolist(),
    )


def grade_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    toxic_grade: int = 1,
    max_probability: float = 0.5,
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``toxic_probability`` (of ``toxic_grade`` or higher) and ``toxic``.

    A document is toxic if that probability is strictly greater than ``max_probability``. Each row is scored
    independently on its full ``text``, so duplicates and nulls elsewhere have no effect. Null or empty text gets the
    lowest score.
    """
    score_col = temp_column_name()
    probability = model.chance_of_at_least(toxic_grade, col(score_col))
    output_columns = {
        "severity": model.expected_grade(col(score_col)),
        "toxic_probability": probability,
        "toxic": probability > max_probability,
    }
    return (
        docs.withColumn(score_col, model.score("text"))
        .withColumns(output_columns)
        .drop(score_col)
    )


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    toxic_grade: int = 1,
    max_probability: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``grade_toxicity`` would flag, without shuffling or modifying the remaining rows."""
    return docs.where(
        model.chance_of_at_least(toxic_grade, model.score("text")) <= max_probability
    )


def _extract_features(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and their four- to eight-byte prefixes, which act as stems for inflected forms."""
    words = tokenize_alphanumeric(texts)
    stems = (words.heads[:, None] & PREFIX_MASKS[STEM_BYTES]) * GOLDEN
    hashes = np.column_stack([words.values, stems])
    is_long_enough = words.lengths[:, None] >= np.insert(STEM_BYTES, 0, 1)
    return RaggedArray(
        hashes.ravel().view(np.int64), words.bounds * hashes.shape[1]
    ).where(is_long_enough.ravel())


def _feature_indices(features: pd.Index, texts: pa.Array) -> RaggedArray:
    """Return the distinct indices of the ``features`` present in each text."""
    extracted = _extract_features(texts)
    indices = features.get_indexer(extracted.values).astype(np.int32)
    return RaggedArray(indices, extracted.bounds).where(indices >= 0).distinct()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency by grade. ``ALL_DOCUMENTS_FEATURE`` counts every document."""
    for batch in batches:
        for grade in pc.unique(batch["grade"]):
            texts = batch["text"].filter(pc.equal(batch["grade"], grade))
            hashes = [
                _extract_features(texts[chunk]).distinct().values
                for chunk in chunk_by_bytes(texts)
            ]
            features, counts = value_counts(
                np.concatenate([*hashes, np.full(len(texts), ALL_DOCUMENTS_FEATURE)])
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "grade": pa.repeat(grade, len(counts)),
                    "documents": counts,
                }
            )


def _select_features(labelled: DataFrame, settings: ToxicitySettings) -> pd.Index:
    """Select the features associated with high grades, ordered by descending z-score."""
    counts = map_text_batches(
        _count_features,
        labelled.select("grade", "text"),
        "feature long, grade int, documents long",
    )
    moments = counts.groupBy("feature").agg(
        F.sum("documents").alias("documents"),
        expr("sum(documents * grade) / sum(documents)").alias("mean"),
        expr("sum(documents * grade * grade) / sum(documents)").alias("mean_square"),
    )
    moments = checkpoint(moments.where(col("documents") >= settings.min_documents))
    overall = moments.where(col("feature") == ALL_DOCUMENTS_FEATURE).collect()
    variance = sum(row["mean_square"] - row["mean"] ** 2 for row in overall)
    if variance <= 0:
        return pd.Index([], dtype=np.int64)
    z_score = (col("mean") - overall[0]["mean"]) * sqrt(col("documents") / variance)
    ranked = moments.where(z_score >= settings.min_evidence).orderBy(
        z_score.desc(), "feature"
    )
    return pd.Index(
        [row["feature"] for row in ranked.take(settings.max_features)], dtype=np.int64
    )
