"""Compare the documents within each tile: screen by sketch, then verify against the full shingle sets.

A tile assignment is a row (tile, band, side, component_id, digest). Two assignments in a tile are compared if they
belong to different components and their sides are opposite (-1 and 1) or both ``BOTH_SIDES``. A pair that also
collides in an earlier band is skipped, since that band's tile handles it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparrowmill.llm import hyperminhash
from sparrowmill.llm.batches import chunk_by_bytes, unpack_rows, rebatch_by_key
from sparrowmill.llm.ragged import RaggedArray, run_bounds
from sparrowmill.llm.words import tokenize_whitespace, build_shingles
from sparrowmill.session import get_task_count

BOTH_SIDES = 0
TILE_ASSIGNMENT_SCHEMA = "tile long, band int, side int, component_id long, digest long"
# Pairs whose sketch estimate is more than this many standard errors below the threshold are dropped unverified.
ESTIMATE_MARGIN = 4.5


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near-duplicates if their word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. The LSH bands are tuned for 70 percent and above.
    """

    shingle_words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        parts = [
            build_shingles(
                tokenize_whitespace(texts[chunk]), self.shingle_words
            ).distinct()
            for chunk in chunk_by_bytes(texts)
        ]
        values, sizes = zip(*[(part.values, part.sizes) for part in parts])
        return RaggedArray.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    @property
    def lowest_estimate(self) -> float:
        threshold = self.percent / 100
        return threshold - ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / hyperminhash.NUM_REGISTERS
        )


def find_verified_edges(
    assignments: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilaritySettings,
) -> DataFrame:
    """Return component pairs linked by near-duplicates. Only rows that pass screening have their text sent to a tile."""

    def map_by_tile(df: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        partitioned = df.repartition(
            get_task_count(df.sparkSession), "tile"
        ).sortWithinPartitions("tile", "digest")
        return partitioned.mapInArrow(partial(kernel, likeness), schema)

    candidates = map_by_tile(
        assignments.join(sketches, "digest"), _screen_candidates, TILE_ASSIGNMENT_SCHEMA
    )
    return map_by_tile(
        candidates.join(texts, "digest"),
        _verify_candidates,
        "component_id long, joined_to long",
    )


def _screen_candidates(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for assignments in rebatch_by_key(batches, "tile"):
        registers, is_candidate = unpack_rows(
            assignments["registers"], np.uint16
        ), np.zeros(len(assignments), bool)
        components, sizes = (
            assignments["component_id"].to_numpy(),
            assignments["n_shingles"].to_numpy(),
        )

        def needs_comparison(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (components[left] != components[right]) & ~(
                is_candidate[left] & is_candidate[right]
            )

        for left, right in _iter_candidate_pairs(
            likeness, assignments, registers, sizes, needs_comparison
        ):
            is_candidate[left] = is_candidate[right] = True
        yield from assignments.select(
            ["tile", "band", "side", "component_id", "digest"]
        ).filter(is_candidate).to_batches()


def _verify_candidates(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for assignments in rebatch_by_key(batches, "tile"):
        shingles = likeness.shingle_sets(assignments["text"].combine_chunks())
        tiles = assignments["tile"].to_numpy()
        initial_components = assignments["component_id"].to_numpy()
        components = initial_components.copy()

        def needs_comparison(
            left: np.ndarray | int, right: np.ndarray | int
        ) -> np.ndarray:
            return components[left] != components[right]

        for pairs in _iter_candidate_pairs(
            likeness,
            assignments,
            hyperminhash.sketch(shingles),
            shingles.sizes,
            needs_comparison,
        ):
            for left, right in zip(*pairs):
                if needs_comparison(left, right) and likeness.holds(
                    shingles[left], shingles[right]
                ):
                    smaller_id, larger_id = sorted(
                        [components[left], components[right]]
                    )
                    tile_components = components[
                        tiles.searchsorted(tiles[left]) : tiles.searchsorted(
                            tiles[left], "right"
                        )
                    ]
                    tile_components[tile_components == larger_id] = smaller_id
        edges = np.unique(
            np.stack([initial_components, components])[
                :, initial_components != components
            ],
            axis=1,
        )
        yield pa.record_batch({"component_id": edges[0], "joined_to": edges[1]})


def _iter_candidate_pairs(
    likeness: SimilaritySettings,
    assignments: pa.Table,
    registers: np.ndarray,
    sizes: np.ndarray,
    needs_comparison: Callable,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unresolved pairs whose collision-corrected similarity estimate is near or above the threshold.

    Vectorised across all tiles: adjacent rows are compared first, then rows two apart, and so on.
    ``needs_comparison`` is re-evaluated at each offset, so pairs the caller has since resolved are skipped.
    """
    bounds = run_bounds(assignments["tile"].to_numpy())
    sides = assignments["side"].to_numpy()
    bands = assignments["band"].to_numpy()
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    band_keys = hyperminhash.band_keys(registers)
    earlier_bands = np.arange(hyperminhash.BANDS) < bands[:, None]
    rows = np.arange(len(assignments))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < tile_ends[rows]]
        left = rows[
            (sides[rows] == -sides[rows + offset])
            & needs_comparison(rows, rows + offset)
        ]
        left_sizes = sizes[left]
        right_sizes = sizes[left + offset]
        left = left[
            100 * np.minimum(left_sizes, right_sizes)
            >= likeness.percent * np.maximum(left_sizes, right_sizes)
        ]
        left = left[
            ~((band_keys[left] == band_keys[left + offset]) & earlier_bands[left]).any(
                axis=1
            )
        ]
        matches, filled = hyperminhash.count_matches(
            registers[left], registers[left + offset]
        )
        # Allow one extra match: in a very small set, two shingles sharing a bucket would lower the estimate too much.
        slack = matches + 1 - likeness.lowest_estimate * filled
        left, slack = left[slack >= 0], slack[slack >= 0]
        if len(left):
            left = left[
                slack
                >= hyperminhash.expected_collisions(sizes[left], sizes[left + offset])
            ]
            yield left, left + offset
