"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

An n-gram is one to four UTF-8 bytes of a lower-cased word padded with a space on each side. A profile lists the most
frequent n-grams by descending count, with ties broken by byte order. The out-of-place distance between a document and
a language is the sum of the rank differences of the document's n-grams. An n-gram missing from the language's profile
gets a penalty equal to the profile size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from sparrowmill.llm.batches import (
    apply_text_kernel,
    map_text_batches,
    chunk_by_bytes,
    to_struct_array,
)
from sparrowmill.llm.ragged import RaggedArray, value_counts
from sparrowmill.llm.tables import temp_column_name
from sparrowmill.llm.words import (
    ALPHABETIC_TABLE,
    SPACE,
    normalise_texts,
    to_padded_bytes,
)
from sparrowmill.operators.ordering import top_n_per_group
from sparrowmill.sources.scratch import checkpoint

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 500
NUM_SLICES = 8


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[g, l]`` is the rank of ``grams[g]`` in the profile of ``languages[l]``, or -1 if absent. The last row is
    all -1 and is used for n-grams that appear in no profile.
    """

    languages: list[str]
    grams: pd.Index
    ranks: np.ndarray
    size: int

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest language and its distance, normalised by the maximum possible distance."""
        ngrams = _extract_ngrams(texts)
        distances = np.ones((len(texts), len(self.languages)))
        for i in np.flatnonzero(ngrams.sizes):
            profile = _build_profile(ngrams[i], self.size)
            lang_ranks = self.ranks.take(self.grams.get_indexer(profile), axis=0).T
            out_of_place = np.where(
                lang_ranks < 0, self.size, np.abs(lang_ranks - np.arange(len(profile)))
            )
            distances[i] = out_of_place.sum(axis=1) / (len(profile) * self.size)
        return to_struct_array(
            lang=pa.array(self.languages).take(distances.argmin(axis=1)),
            distance=distances.min(axis=1),
        )


def fit_profiles(docs: DataFrame, profile_size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``profile_size`` most frequent n-grams per language from (text, lang) rows.

    Rows with a null text or lang are ignored, and duplicate rows are counted each time. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages.
    """
    counts = map_text_batches(
        _count_ngrams,
        docs.select("lang", "text").dropna(),
        "lang string, gram long, count long",
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    order_by = [desc("count"), "gram"]
    # Rank within salted groups first to bound the rows in each language's final task, regardless of input task count.
    salted = totals.withColumn("slice", pmod(xxhash64("gram"), lit(NUM_SLICES)))
    partial_top_n = top_n_per_group(salted, ["lang", "slice"], order_by, profile_size)
    ranked = checkpoint(
        top_n_per_group(partial_top_n, ["lang"], order_by, profile_size).select(
            "lang", "gram", "rank"
        )
    )
    if ranked.where("rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    entries = ranked.toArrow().to_pandas()
    lang_indices, languages = pd.factorize(entries["lang"], sort=True)
    ngram_indices, ngrams = pd.factorize(entries["gram"])
    ranks = np.full(
        (len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_indices, lang_indices] = entries["rank"] - 1
    return LanguageProfiles(list(languages), ngrams, ranks, profile_size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, which ranges from 0 (no shared n-grams) to 1 (all ranks match).

    Each row is classified independently using its full ``text``. Ties go to the first language in code point order.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    if not profiles.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )
    nearest_col = temp_column_name()
    has_letter = col("text").rlike(r"\p{L}")
    prediction_cols = {
        "lang_pred": when(has_letter, col(nearest_col)["lang"]).otherwise(
            UNDETERMINED_LANGUAGE
        ),
        "score": when(has_letter, 1 - col(nearest_col)["distance"]).otherwise(0.0),
    }
    scored = docs.withColumn(
        nearest_col,
        apply_text_kernel(profiles.nearest, "text", "lang string, distance double"),
    )
    return scored.withColumns(prediction_cols).drop(nearest_col)


def _extract_ngrams(texts: pa.Array) -> RaggedArray:
    """Return each text's n-grams, packed into 32-bit integers that preserve bytewise sort order."""
    padded = to_padded_bytes(normalise_texts(texts), ALPHABETIC_TABLE)
    num_bytes = padded.bounds[-1]
    in_word = padded.values != SPACE
    windows = np.ndarray(num_bytes, ">u4", padded.values, strides=(1,)).astype(
        np.uint32
    )
    first, second, third = (in_word[shift : shift + num_bytes] for shift in range(3))
    ngrams = np.empty((num_bytes, MAX_NGRAM_LENGTH), np.uint32)
    is_valid = np.empty((num_bytes, MAX_NGRAM_LENGTH), bool)
    for dropped_bytes, is_ngram in enumerate(
        [second & third, second, first | second, first]
    ):
        ngrams[:, dropped_bytes], is_valid[:, dropped_bytes] = (
            windows >> 8 * dropped_bytes << 8 * dropped_bytes,
            is_ngram,
        )
    return RaggedArray(ngrams.ravel(), padded.bounds * MAX_NGRAM_LENGTH).where(
        is_valid.ravel()
    )


def _build_profile(ngrams: np.ndarray, profile_size: int) -> np.ndarray:
    distinct, counts = value_counts(ngrams)
    return np.sort(-counts << 32 | distinct)[:profile_size] & 0xFFFFFFFF


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = zip(
                *[
                    value_counts(_extract_ngrams(texts[chunk]).values)
                    for chunk in chunk_by_bytes(texts)
                ]
            )
            indices, distinct = pd.factorize(np.concatenate(ngrams, dtype=np.int64))
            totals = np.bincount(indices, np.concatenate(counts)).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(totals)),
                    "gram": distinct,
                    "count": totals,
                }
            )
