"""Product quantisation of unit vectors with inverted lists (Jégou, Douze and Schmid, 2011).

Each list is identified by a pair of centroids, one per half of the vector (the inverted multi-index of Babenko and
Lempitsky, 2012), so codebooks fitted on a bounded sample can address millions of lists. A vector's residual from its
list centroid is encoded as one byte per subspace.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_WIDTH = 4
NUM_CODEWORDS = 256
KMEANS_ITERATIONS = 8
ROWS_PER_CENTROID = 32
NUM_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser. Axes: ``halves`` (half, centroid, component), ``codebooks`` (subspace, codeword, component)."""

    halves: np.ndarray
    codebooks: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> Quantiser:
        """Fit about ``lists`` lists on ``normalise_and_pad`` output, tuning probes for ``recall`` at ``threshold``."""
        rng = np.random.default_rng(seed)
        num_centroids = math.ceil(math.sqrt(lists))
        coarse = cls(
            np.stack([_kmeans(half, num_centroids) for half in np.hsplit(sample, 2)]),
            np.empty(0),
        )
        sample = sample[: NUM_CODEWORDS * ROWS_PER_CENTROID]
        residuals = sample - coarse.centres(coarse.nearest_lists(sample)[:, 0])
        quantiser = replace(
            coarse,
            codebooks=np.stack(
                [
                    _kmeans(subvectors, NUM_CODEWORDS)
                    for subvectors in _split_subspaces(residuals)
                ]
            ),
        )
        queries = sample[rng.integers(len(sample), size=NUM_CALIBRATION_PAIRS)]
        neighbours = _sample_at_cosine(queries, threshold, rng)
        while quantiser._share_meeting(queries, neighbours) < recall:
            quantiser = replace(quantiser, probes=math.ceil(1.25 * quantiser.probes))
        return quantiser

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the inverted lists to probe for each vector, starting with its own."""
        left_dists, right_dists = (
            _relative_squared_distances(half, centroids)
            for half, centroids in zip(np.hsplit(vectors, 2), self.halves)
        )
        best_left, best_right = (
            np.argsort(dists, axis=1, kind="stable")[:, : self.probes]
            for dists in (left_dists, right_dists)
        )
        # The pair of i-th and j-th nearest centroids ranks behind i * j - 1 other pairs, so most pairs can be pruned.
        ranks = np.arange(1, best_left.shape[1] + 1)
        left_index, right_index = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        left_ids = best_left[:, left_index]
        right_ids = best_right[:, right_index]
        total_dists = np.take_along_axis(left_dists, left_ids, 1) + np.take_along_axis(
            right_dists, right_ids, 1
        )
        nearest = np.argsort(total_dists, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(
            left_ids * self.halves.shape[1] + right_ids, nearest, 1
        )

    def centres(self, lists: np.ndarray | int) -> np.ndarray:
        left_ids, right_ids = np.divmod(lists, self.halves.shape[1])
        return np.hstack([self.halves[0][left_ids], self.halves[1][right_ids]])

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ codes and L2 reconstruction error."""
        subspaces = _split_subspaces(residuals)
        codes = np.stack(
            [
                _relative_squared_distances(subvectors, codebook).argmin(axis=1)
                for subvectors, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(self.codebooks, codes[:, :, None], 1)
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def squared_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute squared distances from encoded vectors to exact query residuals using per-subspace lookup tables."""
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (
                np.square(codebook).sum(axis=1, keepdims=True)
                - 2 * codebook @ subvectors.T
            )
            distances += lookup_table.take(subspace_codes, axis=0)
        return distances

    def _share_meeting(self, queries: np.ndarray, neighbours: np.ndarray) -> float:
        """Estimate recall as the fraction of pairs in which at least one vector probes the other's list."""
        query_lists = self.nearest_lists(queries)
        neighbour_lists = self.nearest_lists(neighbours)
        return float(
            (
                (query_lists == neighbour_lists[:, :1])
                | (neighbour_lists == query_lists[:, :1])
            )
            .any(axis=1)
            .mean()
        )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length as float64. Vectors must be non-zero and finite."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def normalise_and_pad(vectors: np.ndarray) -> np.ndarray:
    """Prepare vectors for the quantiser: L2-normalise, cast to float32 and zero-pad to whole subspaces."""
    return np.pad(
        l2_normalise(vectors).astype(np.float32),
        [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)],
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared point-to-centroid distances minus each point's squared norm."""
    return points @ (-2 * centroids.T) + np.square(centroids).sum(axis=1)


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit ``k`` centroids, capped at the number of points. The points must already be shuffled."""
    points = points[: max(k, NUM_CODEWORDS) * ROWS_PER_CENTROID]
    centroids, chunks = points[:k].copy(), np.array_split(
        points, math.ceil(len(points) / 1024)
    )
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                _relative_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, component, len(centroids)) for component in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            points.dtype
        )
    return centroids


def _sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return (cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal).astype(
        vectors.dtype
    )
