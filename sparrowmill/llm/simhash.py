"""SimHash fingerprints of sliding word windows (Charikar, 2002) and Hamming search using multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from sparrowmill.llm.ragged import RaggedArray, concat_ranges
from sparrowmill.llm.words import HashedWords

BITS, BLOCKS, BLOCK_VALUES = 64, 4, 1 << 16
# Short words tend to be frequent and would make fingerprints of texts in the same language too similar.
LONGEST_NEUTRAL_WORD = 3
WINDOWS_AT_ONCE = 8192


def window_fingerprints(
    words: HashedWords, widths: Iterable[int]
) -> dict[int, np.ndarray]:
    """Return the fingerprint of every sliding window for each width, ignoring text boundaries.

    Each word contributes a vote of 2 or 0 per bit according to its hash, or 1 if it is neutral. A bit is set if its
    total exceeds the width. Several vote counters are packed into each 64-bit integer; carries between them cancel
    when two prefix sums are subtracted.
    """
    by_width = {
        width: np.empty(max(len(words.values) - width + 1, 0), np.uint64)
        for width in widths
    }
    max_width = max(by_width)
    counter_dtype = np.min_scalar_type(2 * max_width)
    stride = max(WINDOWS_AT_ONCE, max_width)
    for start in range(0, len(words.values), stride):
        span = slice(start, start + stride + max_width - 1)
        votes = (
            np.unpackbits(words.values[span].view(np.uint8))
            .astype(counter_dtype, copy=False)
            .reshape(-1, BITS)
        )
        votes += votes
        votes[words.lengths[span] <= LONGEST_NEUTRAL_WORD] = 1
        prefix_sums = np.zeros(
            (len(votes) + 1, BITS * counter_dtype.itemsize // 8), np.uint64
        )
        np.cumsum(votes.view(np.uint64), axis=0, out=prefix_sums[1:])
        for width, fingerprints in by_width.items():
            chunk = fingerprints[start : start + stride]
            totals = (
                prefix_sums[width : width + len(chunk)] - prefix_sums[: len(chunk)]
            ).view(counter_dtype)
            chunk[:] = np.packbits(totals.ravel() > width).view(np.uint64)
    return by_width


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all fingerprints within a Hamming radius (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within the radius differ by at most ``radius // BLOCKS`` bits in at least one block. Each block's
    table stores an entry under every value within that distance, so a query needs only one lookup per table.
    """

    fingerprints: np.ndarray
    tables: list[RaggedArray]
    radius: int

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        ).astype(np.uint16)
        tables = []
        for block in _split_blocks(fingerprints):
            buckets = (block[:, None] ^ flip_masks).ravel()
            entry_ids = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            tables.append(
                RaggedArray.of_sizes(
                    entry_ids, np.bincount(buckets, minlength=BLOCK_VALUES)
                )
            )
        return cls(fingerprints, tables, radius)

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, entry) index arrays for pairs within the radius. A pair appears once per matching block."""
        for table, block in zip(self.tables, _split_blocks(queries)):
            sizes = table.sizes
            hits = np.flatnonzero((sizes > 0).take(block))
            batch_size = max(1, (WINDOWS_AT_ONCE << 6) // max(1, int(sizes.max())))
            for start in range(0, len(hits), batch_size):
                query_ids = hits[start : start + batch_size]
                buckets = block[query_ids].astype(np.intp)
                entry_ids = table.values[
                    concat_ranges(table.bounds[buckets], sizes[buckets])
                ]
                query_ids = np.repeat(query_ids, sizes[buckets])
                in_radius = (
                    np.bitwise_count(
                        queries[query_ids] ^ self.fingerprints.take(entry_ids)
                    )
                    <= self.radius
                )
                yield query_ids[in_radius], entry_ids[in_radius]


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
