"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element generates exponentially spaced points and assigns them to random registers. A register
stores the quantized logarithm of its minimum point: floor(1 - log(point) / log(BASE)). The sketch
of a union is therefore the element-wise maximum, and the probability that two sets match in a
register approximates their Jaccard similarity. Functions take and return one sketch per row.
"""

import math

import numpy as np

# With this base and rate, 16 bits cover sets of 1 to 10^18 elements.
BASE = 1.001
_RATE = 20.0
_REGISTER_DTYPE = np.dtype("<u2")

# Limits the probability of wrongly rejecting a similar pair to e^-16, about one in nine million.
_EVIDENCE_THRESHOLD = 16.0
_SEARCH_STEPS = 12
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sketch(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Build a sketch for each set of 64-bit hashes. An empty set has all-zero registers.

    An element draws points only while they could still lower one of its set's minima, so the
    elements of a large set draw about one point each, regardless of the number of registers.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    state = np.concatenate(sets)
    last_points, total_draws = np.zeros(len(state)), 0
    while len(state):
        num_draws = total_draws // 4 + 1
        states = (
            state
            + _GOLDEN_GAMMA * np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
        )
        random_bits = _splitmix64(states)
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) / 2**40
        points = last_points - np.log(uniform).cumsum(axis=0) / (_RATE * num_registers)
        register_ids = (random_bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * num_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        state = states[-1, active]
        last_points = points[-1, active]
        total_draws += num_draws
    levels = np.floor(1 - np.log(minima) / math.log(BASE))
    return levels.clip(0, np.iinfo(_REGISTER_DTYPE).max).astype(_REGISTER_DTYPE)


def from_bytes(serialized: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(serialized), _REGISTER_DTYPE).reshape(
        len(serialized), -1
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union for each pair of sketches."""
    return np.maximum(left, right)


class JaccardEstimator:
    """Estimates Jaccard similarity for pairs of sets from their sketches and exact sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = left_size / (left_size + right_size)
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def estimate(self) -> np.ndarray:
        """Return maximum-likelihood estimates, found by bisection on the concave log-likelihood."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(_SEARCH_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 64
            is_increasing = self._log_likelihood(mid + delta) > self._log_likelihood(
                mid - delta
            )
            low = np.where(is_increasing, mid - delta, low)
            high = np.where(is_increasing, high, mid + delta)
        return (low + high) / 2

    def allows(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs that may reach the threshold, by a likelihood-ratio test."""
        mle = self.estimate()
        constrained_mle = np.maximum(mle, np.minimum(threshold, self._ceiling))
        log_likelihood_ratio = self._log_likelihood(mle) - self._log_likelihood(
            constrained_mle
        )
        return (self._ceiling >= threshold) & (
            log_likelihood_ratio <= _EVIDENCE_THRESHOLD
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_above = _greater_register_probability(left - right * similarity)
        p_below = _greater_register_probability(right - left * similarity)
        outcomes = [
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        ]
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)


def min_equal_registers(num_registers: int, threshold: float) -> float:
    """Return the Hoeffding bound on equal registers below which a pair is rejected outright."""
    return num_registers * threshold - math.sqrt(
        num_registers * _EVIDENCE_THRESHOLD / 2
    )


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union unique to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    mixed = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
