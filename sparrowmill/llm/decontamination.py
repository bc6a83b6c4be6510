"""Detect benchmark items in documents to keep evaluation data out of the training set.

Each document is scanned with sliding windows of roughly an item's length, one word at a time. Windows whose SimHash
is close to that of an item window become candidates, which are verified by weighted shingle containment. Window
widths grow in steps of 25 percent, and each item is indexed by all its windows of the largest width that fits. An
edit can move a fingerprint outside any search radius, so a document with enough of an item's shingles is also checked
at each matching shingle to avoid false negatives. Documents are scanned without a shuffle; only the size-bounded
index is sent to executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from sparrowmill.llm.batches import apply_text_kernel, map_text_batches, chunk_by_bytes
from sparrowmill.llm.ragged import RaggedArray, concat_ranges, run_bounds
from sparrowmill.llm.simhash import HammingIndex, window_fingerprints
from sparrowmill.llm.tables import document_digest, document_key, temp_column_name
from sparrowmill.llm.words import HashedWords, tokenize_alphanumeric, build_shingles
from sparrowmill.operators.joins import lookup_join
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import create_literal_df

OVERLAP_SCHEMA = (
    "doc_id long, digest long, item_id long, similarity double, first_word long"
)
WIDTH_GROWTH_FACTOR = 1.25
# Round similarities so that summation order can't push a passage exactly at the threshold below it.
SIMILARITY_DECIMALS = 12
BOUND_TOLERANCE = 1e-9
HIT_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching passages against benchmark items.

    A passage matches an item if it contains at least ``min_similarity`` of the item's distinct shingles by weight.
    Shingles are IDF-weighted across items, so a shared prompt is weak evidence. Items shorter than ``min_item_words``
    match only on their exact word sequence. Windows are candidates if their 64-bit fingerprints are within Hamming
    distance ``radius``; the radius does not affect the result. A passage may be up to 50 percent longer than its item.
    The benchmark is indexed in partitions of about ``part_bytes``, each requiring one pass over the documents.
    """

    shingle_words: int = 3
    min_similarity: float = 0.8
    radius: int = 11
    min_item_words: int = 5
    part_bytes: int = 2 << 20

    def window_width(self, item_words: int) -> int:
        width = self.min_item_words
        while (
            next_width := max(width + 1, int(width * WIDTH_GROWTH_FACTOR))
        ) <= item_words:
            width = next_width
        return width


@dataclass(frozen=True)
class WindowFingerprints:
    """Indexed fingerprints for one window width, with each window's item and starting word offset."""

    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class InvertedIndex:
    """Maps each distinct hash in an array to the positions where it occurs."""

    hashes: pd.Index
    places: RaggedArray

    @classmethod
    def of(cls, hashes: np.ndarray, positions: np.ndarray) -> InvertedIndex:
        """Build an index over only the given ``positions`` of ``hashes``."""
        positions = positions[np.argsort(hashes[positions])]
        bounds = run_bounds(hashes[positions])
        return cls(
            pd.Index(hashes[positions[bounds[:-1]]]), RaggedArray(positions, bounds)
        )

    def search(
        self, texts: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Look up each text's distinct hashes and yield arrays of (text, first position in text, indexed position).

        All hits for a text are yielded in the same batch.
        """
        hash_ids = self.hashes.get_indexer(texts.values)
        hits = np.flatnonzero(hash_ids >= 0)
        hit_texts = np.searchsorted(texts.bounds, hits, "right") - 1
        _, first_indices = np.unique(
            hit_texts * len(self.hashes) + hash_ids[hits], return_index=True
        )
        hits = hits[first_indices]
        hit_texts = hit_texts[first_indices]
        starts = self.places.bounds[hash_ids[hits]]
        sizes = self.places.sizes[hash_ids[hits]]
        text_offsets = (np.cumsum(sizes) - sizes)[np.searchsorted(hit_texts, hit_texts)]
        for start, stop in pairwise(
            run_bounds(text_offsets // HIT_BATCH_SIZE).tolist()
        ):
            batch = slice(start, stop)
            text_indices = np.repeat(hit_texts[batch], sizes[batch])
            positions = self.places.values[concat_ranges(starts[batch], sizes[batch])]
            yield text_indices, np.repeat(hits[batch], sizes[batch]) - texts.bounds[
                text_indices
            ], positions


@dataclass(frozen=True)
class ShingleFilter:
    """Prefilters candidates using an upper bound on an item's similarity to any passage of a text.

    An item's lowest-weight shingles, up to half the required weight, are assumed present and left out of the index,
    so that a shared prompt doesn't retrieve every item that contains it.
    """

    postings: InvertedIndex
    items: np.ndarray
    weights: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(
        cls,
        shingle_sets: RaggedArray,
        weights: RaggedArray,
        is_eligible: np.ndarray,
        min_similarity: float,
    ) -> ShingleFilter:
        items = shingle_sets.owners
        required_weights = min_similarity * weights.sums(weights.values)
        order = np.lexsort((weights.values, items))
        prefix_sums = np.concatenate([[0], np.cumsum(weights.values[order])])
        is_assumed = (
            prefix_sums[1:] - prefix_sums[shingle_sets.bounds[items]]
            <= required_weights[items] / 2
        )
        thresholds = required_weights * (1 - BOUND_TOLERANCE) - weights.sums(
            weights.values[order] * is_assumed
        )
        return cls(
            InvertedIndex.of(
                shingle_sets.values, order[~is_assumed & is_eligible[items]]
            ),
            items,
            weights.values,
            thresholds,
        )

    def pairs(self, text_shingles: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield every (text, item) pair whose upper bound meets the similarity threshold."""
        for texts, _, positions in self.postings.search(text_shingles):
            pair_keys, pair_indices = np.unique(
                texts * len(self.needed) + self.items[positions], return_inverse=True
            )
            texts, items = np.divmod(pair_keys, len(self.needed))
            meets_threshold = (
                np.bincount(pair_indices, self.weights[positions]) >= self.needed[items]
            )
            yield from zip(
                texts[meets_threshold].tolist(), items[meets_threshold].tolist()
            )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for one benchmark partition: item fingerprints by window width, shingle sets and weights."""

    item_ids: pa.Array
    item_words: np.ndarray
    sets: RaggedArray
    weights: RaggedArray
    stretches: dict[int, WindowFingerprints]
    likely: ShingleFilter
    short_items: dict[int, InvertedIndex]
    settings: OverlapSettings

    @classmethod
    def of(
        cls,
        items: pa.Table,
        shared_frequencies: pd.Series,
        item_count: int,
        settings: OverlapSettings,
    ) -> BenchmarkIndex:
        """Build the index for one partition of a benchmark that has ``item_count`` items in total.

        ``shared_frequencies`` maps each shingle found in multiple benchmark items to the number of items containing it.
        """
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        shingle_sets = build_shingles(words, settings.shingle_words).distinct()
        frequencies = shared_frequencies.reindex(
            shingle_sets.values.view(np.int64), fill_value=1
        ).to_numpy()
        widths = np.array(
            [settings.window_width(size) for size in words.sizes.tolist()], np.int64
        )
        is_long_enough = words.sizes >= settings.min_item_words
        windows_by_width = {}
        for width in set(widths[is_long_enough].tolist()):
            item_indices = np.flatnonzero(is_long_enough & (widths == width))
            counts = words.sizes[item_indices] - width + 1
            fingerprints = window_fingerprints(words, [width])[width][
                concat_ranges(words.bounds[item_indices], counts)
            ]
            index = HammingIndex.of(fingerprints, settings.radius)
            windows_by_width[width] = WindowFingerprints(
                index, np.repeat(item_indices, counts), concat_ranges(0, counts)
            )
        weights = RaggedArray(np.log1p(item_count / frequencies), shingle_sets.bounds)
        prefilter = ShingleFilter.of(
            shingle_sets, weights, is_long_enough, settings.min_similarity
        )
        short_items = {}
        for size in set(words.sizes[~is_long_enough].tolist()) - {0}:
            shingles = build_shingles(words, size)
            # An item of this length has exactly one shingle, so the sum equals the hash of its full word sequence.
            short_items[size] = InvertedIndex.of(
                shingles.sums(shingles.values), np.flatnonzero(words.sizes == size)
            )
        return cls(
            items["item_id"].combine_chunks(),
            words.sizes,
            shingle_sets,
            weights,
            windows_by_width,
            prefilter,
            short_items,
            settings,
        )

    def overlaps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in (batch[chunk] for chunk in chunk_by_bytes(batch["text"])):
                words = tokenize_alphanumeric(docs["text"])
                if matches := self._short_copies(words) | (
                    self._best_passages(words) if self.stretches else {}
                ):
                    (texts, items), (similarities, starts) = map(
                        list, zip(*matches)
                    ), zip(*matches.values())
                    match_cols = {
                        "item_id": self.item_ids.take(items),
                        "similarity": similarities,
                        "first_word": starts,
                    }
                    yield pa.record_batch(
                        {name: docs[name].take(texts) for name in ("doc_id", "digest")}
                        | match_cols
                    )

    def _short_copies(
        self, words: HashedWords
    ) -> dict[tuple[int, int], tuple[float, int]]:
        """Find exact matches of short items, mapping (text, item) to (1.0, word offset of the first match)."""
        matches = {}
        for size, postings in self.short_items.items():
            for hits in postings.search(build_shingles(words, size)):
                matches |= {
                    (text, item): (1.0, start)
                    for text, start, item in np.column_stack(hits).tolist()
                }
        return matches

    def _candidates(self, words: HashedWords) -> set[tuple[int, int, int]]:
        """Return (text, item, implied start offset) for each window within the Hamming radius of an item window."""
        candidates = set()
        for width, fingerprints in window_fingerprints(words, self.stretches).items():
            item_windows = self.stretches[width]
            for windows, entries in item_windows.index.search(fingerprints):
                texts = np.searchsorted(words.bounds, windows, "right") - 1
                starts = windows - words.bounds[texts] - item_windows.offsets[entries]
                in_bounds = windows + width <= words.bounds[texts + 1]
                candidates.update(
                    zip(
                        *np.stack([texts, item_windows.items[entries], starts])[
                            :, in_bounds
                        ].tolist()
                    )
                )
        return candidates

    def _edited_candidates(
        self, text_shingles: RaggedArray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, implied start offset) for the first top-scoring passage of each prefiltered pair.

        Shifting a passage forward to its first matching shingle never lowers its score, so only passages that start
        at a match are scored. A shingle counts toward passages that include it but not its previous occurrence.
        """
        for text, item in self.likely.pairs(text_shingles):
            item_shingles = self.sets[item]
            length = int(self.item_words[item])
            margin = _insertion_margin(length)
            lookup_indices = np.searchsorted(item_shingles, text_shingles[text]) % len(
                item_shingles
            )
            positions = np.flatnonzero(
                item_shingles[lookup_indices] == text_shingles[text]
            )
            matched = lookup_indices[positions]
            first_passage = np.searchsorted(
                positions, positions - length - 2 * margin, "right"
            )
            order = np.argsort(matched, kind="stable")
            duplicates = np.flatnonzero(np.diff(matched[order]) == 0)
            np.maximum.at(first_passage, order[duplicates + 1], order[duplicates] + 1)
            contributions = self.weights[item][matched] / self.weights[item].sum()
            scores = (
                np.cumsum(
                    np.bincount(first_passage, contributions, len(positions))
                    - contributions
                )
                + contributions
            )
            yield text, item, int(
                positions[np.argmax(scores >= scores.max() - BOUND_TOLERANCE)]
            ) + margin

    def _best_passages(
        self, words: HashedWords
    ) -> dict[tuple[int, int], tuple[float, int]]:
        """Map each matching (text, item) pair to the similarity and word offset of its best passage."""
        text_shingles = build_shingles(words, self.settings.shingle_words)
        best_matches = {}
        for text, item, start in sorted(
            self._candidates(words).union(self._edited_candidates(text_shingles))
        ):
            best_similarity = best_matches.get((text, item), (0.0,))[0]
            if best_similarity < 1:
                length = int(self.item_words[item])
                margin = _insertion_margin(length)
                passage_start = max(start - margin, 0)
                passage = text_shingles[text][passage_start : start + length + margin]
                weights = self.weights[item]
                _, matched, positions = np.intersect1d(
                    self.sets[item], passage, return_indices=True
                )
                similarity = round(
                    float(weights[matched].sum() / weights.sum()), SIMILARITY_DECIMALS
                )
                if (
                    similarity >= self.settings.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[text, item] = (
                        similarity,
                        passage_start + int(positions.min()),
                    )
        return best_matches


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return (doc_id, digest, item_id, similarity, first_word) for each benchmark item found in each row of ``docs``.

    ``docs`` needs doc_id and text, and ``benchmark`` needs item_id and text. Matching ignores case and punctuation,
    and ties go to the earliest passage. Null and empty texts never match, and long texts are searched in full. Null
    ids are preserved, duplicate rows on either side produce duplicate results, and either table may be empty. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    item_count, total_bytes = items.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    num_partitions = math.ceil(total_bytes / settings.part_bytes)
    items = items.withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(max(num_partitions, 1)))
    )
    shared_shingles = _find_shared_shingles(items, settings.shingle_words)
    texts = docs.select(
        col("doc_id").cast("long"), document_digest().alias("digest"), "text"
    )
    overlap_dfs = [create_literal_df(spark, [], OVERLAP_SCHEMA)]
    for partition in range(num_partitions):
        frequencies = (
            shared_shingles.where(array_contains("parts", partition))
            .drop("parts")
            .toArrow()
            .to_pandas()
        )
        partition_items = items.where(col("part") == partition).toArrow()
        index = BenchmarkIndex.of(
            partition_items,
            frequencies.set_index("shingle")["holders"],
            item_count,
            settings,
        )
        if index.stretches or index.short_items:
            overlap_dfs.append(
                checkpoint(map_text_batches(index.overlaps, texts, OVERLAP_SCHEMA))
            )
    return reduce(DataFrame.union, overlap_dfs)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    output_column: str = "overlap",
) -> DataFrame:
    """Add a struct with the similarity, item_id and first_word of the row's best overlap, or null if it has none.

    Ties go to the smallest item id. See ``find_overlaps`` for how nulls, duplicates and other edge cases are handled.
    """
    join_key = temp_column_name()
    overlap = struct("similarity", "item_id", "first_word")
    by_document = find_overlaps(docs, benchmark, settings).groupBy(
        struct("doc_id", "digest").alias(join_key)
    )
    best_overlaps = checkpoint(
        by_document.agg(
            min_by(overlap, struct(-col("similarity"), "item_id")).alias(output_column)
        )
    )
    return lookup_join(
        docs.withColumn(join_key, document_key()).drop(output_column),
        best_overlaps,
        [join_key],
        "left",
    ).drop(join_key)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop rows in which ``find_overlaps`` finds a benchmark item, leaving the rest unchanged."""
    overlap_column = temp_column_name()
    return (
        mark_contaminated(docs, benchmark, settings, overlap_column)
        .where(isnull(overlap_column))
        .drop(overlap_column)
    )


def _insertion_margin(item_words: int) -> int:
    """Return the number of words by which a passage may extend past its item on either side."""
    return item_words // 4


def _find_shared_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return shingles found in multiple items, with their item count (``holders``) and partitions (``parts``)."""

    def extract_distinct_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingles(
            tokenize_alphanumeric(texts), shingle_words
        ).distinct()
        return RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.bounds
        ).to_arrow()

    shingles = items.select(
        "part",
        explode(
            apply_text_kernel(extract_distinct_shingles, "text", "array<long>")
        ).alias("shingle"),
    )
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), collect_set("part").alias("parts")
    )
    return checkpoint(frequencies.where("holders > 1"))
