"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

The leading bits of a hash select a bucket. The bucket's register stores its minimum hash in floating-point form: the
number of leading zeros plus one, followed by a few mantissa bits. An empty bucket's register is 0.
"""

from __future__ import annotations

import numpy as np

from sparrowmill.llm.ragged import RaggedArray, run_bounds
from sparrowmill.llm.words import GOLDEN, mix64

BUCKET_BITS, VALUE_BITS, MANTISSA_BITS = 8, 52, 10
NUM_REGISTERS = 1 << BUCKET_BITS
# At a Jaccard similarity of 0.8, the probability that two sets share no LSH band is about 3e-6.
BANDS, BAND_REGISTERS = 42, 6


def sketch(hash_sets: RaggedArray) -> np.ndarray:
    """Return one row of registers per set. Each set must be sorted."""
    slots = hash_sets.owners * NUM_REGISTERS + (
        hash_sets.values >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = run_bounds(slots)[:-1]
    values = hash_sets.values[min_indices] << BUCKET_BITS >> (64 - VALUE_BITS) | 1
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets), NUM_REGISTERS), np.uint16)
    registers.ravel()[slots[min_indices]] = (
        VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Hash each LSH band of each sketch. All sketches must come from non-empty sets."""
    bands = _densify(registers)[:, : BANDS * BAND_REGISTERS].reshape(
        len(registers), BANDS, BAND_REGISTERS
    )
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_REGISTERS):
        keys = keys * GOLDEN + bands[:, :, i]
    return mix64(keys).view(np.int64)


def count_matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of sketches, count the matching non-empty buckets and the buckets non-empty in either."""
    num_non_empty = ((left | right) != 0).sum(axis=1, dtype=np.int16)
    return num_non_empty - (left != right).sum(axis=1, dtype=np.int16), num_non_empty


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Estimate how many buckets collide for disjoint sets of these sizes, due to limited register precision.

    A bucket's minimum is approximately exponentially distributed. The sum has one term per leading-zero count.
    """
    left_rate = left_sizes / NUM_REGISTERS
    right_rate = right_sizes / NUM_REGISTERS
    total_rate = left_rate + right_rate
    bin_edges = 2.0 ** -np.arange(int(total_rate.max(initial=1)).bit_length() + 8)
    expected_bin_width = (
        np.diff(np.exp(-total_rate[:, None] * bin_edges), axis=1) @ bin_edges[1:]
    )
    return (
        NUM_REGISTERS
        * left_rate
        * right_rate
        / total_rate
        * expected_bin_width
        / (1 << MANTISSA_BITS)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed pseudorandom probe sequence.

    Without densification, short texts would share bands just because of their empty buckets (Shrivastava, 2017).
    """
    dense = registers | np.arange(NUM_REGISTERS, dtype=np.uint32) << 16
    rows, buckets = np.nonzero(registers == 0)
    attempt = 0
    while len(rows):
        attempt += 1
        seeds = np.arange(
            attempt * NUM_REGISTERS, (attempt + 1) * NUM_REGISTERS, dtype=np.uint64
        )
        source_buckets = (mix64(seeds) % NUM_REGISTERS).astype(np.intp)[buckets]
        found = registers[rows, source_buckets] != 0
        dense[rows[found], buckets[found]] = dense[rows[found], source_buckets[found]]
        rows, buckets = rows[~found], buckets[~found]
    return dense
