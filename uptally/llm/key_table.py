"""Vectorized lookup of 64-bit keys, using less memory than a pandas index."""

from __future__ import annotations

import numpy as np

# Fibonacci hashing multiplier: distributes even small keys uniformly over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Maps distinct keys to values. Missing keys map to zero.

    Collisions are resolved by chaining entry indices. Index 0 is the end-of-chain sentinel.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._keys = np.insert(keys, 0, 0)
        self._values = np.insert(values, 0, 0)
        self._bits = (3 * len(self._keys) // 2).bit_length()
        self._first = np.zeros(1 << self._bits, np.uint32)
        self._next = np.zeros(len(self._keys), np.uint32)
        indices = np.arange(1, len(self._keys), dtype=np.uint32)
        slots = self._slots(keys)
        while len(indices):
            self._first[slots] = indices
            collisions = np.flatnonzero(self._first.take(slots) != indices)
            indices = indices[collisions]
            slots = slots[collisions]
            self._next[indices] = self._first.take(slots)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key and a boolean mask of the missing keys."""
        indices = self._first.take(self._slots(keys)).astype(np.int64)
        pending = self._mismatches(indices, keys)
        while len(pending):
            indices[pending] = next_indices = self._next.take(indices[pending])
            pending = pending[self._mismatches(next_indices, keys[pending])]
        return self._values.take(indices), indices == 0

    def _mismatches(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero((self._keys.take(indices) != keys) & (indices != 0))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * _HASH_MULTIPLIER
        slots >>= 64 - self._bits
        return slots.view(np.int64)
