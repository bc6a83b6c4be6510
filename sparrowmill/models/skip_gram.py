"""Skip-gram training with negative sampling (Mikolov et al., 2013) on one tile of the co-occurrence matrix."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

CHUNK_SIZE = 8
CHUNKS_PER_BATCH = 256
NUM_NOISE_SAMPLES = 256
MAX_SCORE = 30.0


class EmbeddingBlock:
    """The word or context vectors of a tile, with the indices they co-occur with in the opposite block.

    Co-occurrences are stored in fixed-size chunks, padded with weight 0, so a pass takes only a few matrix products.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        indices: np.ndarray,
        other: np.ndarray,
        weights: np.ndarray,
    ):
        order = np.lexsort((other, indices))
        indices = indices[order]
        other = other[order]
        weights = weights[order]
        degrees = np.bincount(indices, minlength=len(vectors))
        chunk_counts = degrees // CHUNK_SIZE + 1
        self.vectors = vectors.copy()
        self.mass = np.bincount(indices, weights, len(vectors))
        chunk_offsets = chunk_counts.cumsum() - chunk_counts
        self._owner = np.repeat(np.arange(len(vectors)), chunk_counts)
        self._partners = np.zeros((chunk_counts.sum(), CHUNK_SIZE), np.int32)
        self._shares = np.zeros((chunk_counts.sum(), CHUNK_SIZE), np.float32)
        flat_indices = (chunk_offsets * CHUNK_SIZE + degrees - degrees.cumsum())[
            indices
        ] + np.arange(len(indices))
        self._partners.flat[flat_indices], self._shares.flat[flat_indices] = (
            other,
            weights / self.mass[indices],
        )

    def step(
        self,
        other: EmbeddingBlock,
        num_negatives: int,
        step_size: float,
        rng: np.random.Generator,
    ) -> None:
        """Take a normalised gradient step of ``step_size``, with negative samples drawn by frequency.

        The odds of a pair being positive are exp(dot product) / ``num_negatives``, so unrelated words score 0.
        """
        positive_grad = np.zeros_like(self.vectors)
        for start in range(0, len(self._owner), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            indices = self._owner[batch]
            positives = other.vectors.take(self._partners[batch], axis=0)
            odds = _odds(
                (positives @ self.vectors[indices, :, None])[..., 0], num_negatives
            )
            chunk_grads = ((self._shares[batch] / (1 + odds))[:, None] @ positives)[
                :, 0
            ]
            membership_mask = np.arange(indices[0], indices[-1] + 1)[:, None] == indices
            positive_grad[indices[0] : indices[-1] + 1] += (
                membership_mask.astype(np.float32) @ chunk_grads
            )
        noise = other.vectors[
            rng.choice(
                len(other.mass), NUM_NOISE_SAMPLES, p=other.mass / other.mass.sum()
            )
        ]
        odds = _odds(self.vectors @ noise.T, num_negatives)
        gradient = positive_grad - (odds / (1 + odds)) @ noise * (
            num_negatives / NUM_NOISE_SAMPLES
        )
        self.vectors += (
            step_size
            * gradient
            / (np.linalg.norm(gradient, axis=1, keepdims=True) + 1e-9)
        )


def train_tile(
    words: EmbeddingBlock,
    contexts: EmbeddingBlock,
    num_negatives: int,
    step_sizes: Iterable[float],
    rng: np.random.Generator,
) -> None:
    """Run one training pass over all pairs in the tile for each step size."""
    if not words.mass.any():
        return
    for step_size in step_sizes:
        words.step(contexts, num_negatives, step_size, rng)
        contexts.step(words, num_negatives, step_size, rng)


def _odds(scores: np.ndarray, num_negatives: int) -> np.ndarray:
    return np.exp(np.minimum(scores, MAX_SCORE)) / num_negatives
