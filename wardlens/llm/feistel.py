"""Keyed permutation over an arbitrary integer range, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002.
"""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class Permutation:
    """Format-preserving permutation with no fixed points.

    The Feistel network defines a secret ordering of the domain. Each value maps to its successor
    in that ordering, or to its predecessor if ``backward`` is set.
    """

    def __init__(self, key: bytes, backward: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._step = -1 if backward else 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``. Each ``tweak`` gives an independent mapping."""
        hasher = hashlib.blake2b(f"{tweak}|{size}|".encode(), key=self._key)
        position = _cycle_walk(value, size, hasher, inverse=False)
        return _cycle_walk((position + self._step) % size, size, hasher, inverse=True)

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each symbol in its alphabet."""
        value, size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value += size * alphabet.index(symbol)
            size *= len(alphabet)
        value = self.number(value, size, tweak)
        permuted = []
        for alphabet in alphabets:
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted


def _cycle_walk(value: int, size: int, hasher: hashlib.blake2b, inverse: bool) -> int:
    """Apply the Feistel network repeatedly until the result is below ``size``.

    The network's domain is ``size`` rounded up to a perfect square.
    """
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        round_hasher = hasher.copy()
        round_hasher.update(b"%d|%d" % (round_index, half))
        return int.from_bytes(round_hasher.digest())

    while True:
        left, right = divmod(value, modulus)
        if inverse:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        value = left * modulus + right
        if value < size:
            return value
