"""p-stable locality-sensitive hashing (Datar et al., 2004) for unit vectors.

For unit vectors, cosine similarity maps to Euclidean distance, which Gaussian projections preserve. Each hash table
quantizes a few projections into bins, and nearby vectors are likely to share every bin in at least one table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from trefoil.llm.words import splitmix64_mix

# Number of unrelated vectors per bucket at which comparing them costs about as much as shuffling them.
BUCKET_SIZE = 256
MIN_PROJECTIONS = 4


@dataclass(frozen=True)
class PStableLSH:
    """A set of `tables` hash functions, each quantizing `projections` random projections into bins of `width`."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, n_vectors: int, seed: int = 0
    ) -> PStableLSH:
        """Choose enough projections to keep buckets small for `n_vectors`, then enough tables to reach `recall`."""
        max_distance = max(math.sqrt(2 - 2 * threshold), 1e-2)
        width = 4 * max_distance
        required_projections = math.log(max(n_vectors, 1) / BUCKET_SIZE) / -math.log(
            _collision_probability(math.sqrt(2), width)
        )
        projections = max(math.ceil(required_projections), MIN_PROJECTIONS)
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-(_collision_probability(max_distance, width) ** projections))
        )
        return cls(tables, projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        total_projections = self.tables * self.projections
        # Rounding to integers makes the matrix product exact, so buckets are deterministic across machines.
        directions = (
            rng.standard_normal((unit_vectors.shape[1], total_projections)) * 2**16
        ).round()
        projected = (unit_vectors * 2**20).round() @ directions / 2**36
        bins = np.floor(projected / self.width + rng.random(total_projections)).astype(
            np.int64
        )
        salted_hashes = splitmix64_mix(
            bins.view(np.uint64)
            + rng.integers(2**64, size=total_projections, dtype=np.uint64)
        )
        return (
            salted_hashes.reshape(-1, self.tables, self.projections)
            .sum(axis=2)
            .view(np.int64)
        )


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart fall into the same bin of a Gaussian projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-ratio * ratio / 2) / ratio
    )
