"""A keyed permutation of 0 .. size - 1 that needs no lookup table.

Uses a balanced Feistel network with cycle-walking (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002). Intended for shuffling training data, not for cryptographic use.
"""

import hashlib

import numpy as np

_ROUNDS = 8


class FeistelPermutation:
    """A pseudorandom permutation of the integers in [0, `size`), determined by `key`."""

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        digest = hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest()
        self._round_keys = np.frombuffer(digest, "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to `indices`."""
        return self._walk(indices, self._round_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to `indices`."""
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk each value into range. At least a quarter of all outputs are in range."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix_bits(right + round_key) & mask)
        return (right << self._half_bits) | left


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so each bit of a uint64 depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
