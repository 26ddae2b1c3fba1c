"""Locality-sensitive hashing (LSH) for unit vectors.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantizes
a few Gaussian projections into cells, and nearby vectors are likely to collide in all of them
(Datar et al., "Locality-sensitive hashing scheme based on p-stable distributions", 2004).

The *signs* of additional projections form a SimHash signature, used where the full vector would be
costly to shuffle. Two vectors differ in each bit with probability angle / pi (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002).
"""

import math
from typing import NamedTuple

import numpy as np

SIGN_BITS = 256

# This width best separates nearby unit vectors from unrelated ones, which are sqrt(2) apart.
_CELL_WIDTH = 2.0
_FALSE_POSITIVES_PER_BUCKET = 512
_MIN_PROJECTIONS = 3


class Hashing(NamedTuple):
    """LSH parameters: the number of hash tables and the number of projections per table."""

    tables: int
    projections: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "Hashing":
        """Choose enough projections to keep buckets small and enough tables to meet ``miss_rate``."""
        reduction_factor = max(num_vectors / _FALSE_POSITIVES_PER_BUCKET, 1)
        required_projections = math.ceil(
            math.log(reduction_factor) / -math.log(_collision_probability(math.sqrt(2)))
        )
        projections = max(required_projections, _MIN_PROJECTIONS)
        table_miss_rate = (
            1
            - _collision_probability(max(math.sqrt(2 - 2 * threshold), 1e-6))
            ** projections
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log(table_miss_rate)),
            projections,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every table, as a 32-bit hash of its cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((unit_vectors.shape[1], *shape))
        cells = np.floor(
            np.tensordot(unit_vectors, directions, 1) / _CELL_WIDTH + rng.random(shape)
        )
        hashes = (cells.astype(np.int64) * rng.integers(2**63, size=shape)).sum(axis=2)
        return (hashes >> 32).astype(np.int32)

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's sign bits as 64-bit words, independent of its buckets."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1], SIGN_BITS])
        directions = rng.standard_normal((unit_vectors.shape[1], SIGN_BITS))
        return np.packbits(unit_vectors @ directions > 0, axis=1).view(np.uint64)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of Hamming distances between the rows of ``left`` and ``right``."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T.copy(), right.T.copy()):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the smallest Hamming cutoff that meets ``miss_rate`` at the cosine ``threshold``."""
    p_mismatch = math.acos(threshold) / math.pi
    tail_prob = 0.0
    for distance in range(SIGN_BITS, 0, -1):
        tail_prob += (
            math.comb(SIGN_BITS, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (SIGN_BITS - distance)
        )
        if tail_prob > miss_rate:
            return distance
    return 0


def _collision_probability(distance: float) -> float:
    """Return the probability that two points ``distance`` apart share a cell in one projection."""
    ratio = _CELL_WIDTH / distance
    boundary_split_prob = -math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    return math.erf(ratio / math.sqrt(2)) - boundary_split_prob
