"""Keyed permutations over an integer range of any size, computed one value at a time."""

from __future__ import annotations

import hashlib
import hmac
import math

PASSES = 10


class FeistelPermutation:
    """A Feistel network over two halves modulo the square root of ``size``.

    Uses cycle walking: an out-of-range result is re-encrypted until it is in range (Black and
    Rogaway, "Ciphers with arbitrary finite domains", 2002). Each ``tweak`` selects a different
    permutation.
    """

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._half = math.isqrt(size - 1) + 1
        self._key = hmac.digest(key, f"{size} {tweak}".encode(), "sha256")
        self._noise_bytes = self._half.bit_length() // 8 + 16

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_index in range(PASSES):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._half,
                )
            if (value := left * self._half + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_index in reversed(range(PASSES)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._half, left
            if (value := left * self._half + right) < self._size:
                return value

    def move(self, value: int, offset: int) -> int:
        """Return the value ``offset`` positions ahead in the permuted order.

        An offset of 1 has no fixed points.
        """
        return self.backward((self.forward(value) + offset) % self._size)

    def _noise(self, round_index: int, half_block: int) -> int:
        digest = hashlib.shake_256(b"%b%d %d" % (self._key, round_index, half_block))
        return int.from_bytes(digest.digest(self._noise_bytes))
