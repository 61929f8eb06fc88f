"""A vectorized hash table for tasks that look up every word or character in a batch."""

import numpy as np


class IntHashTable:
    """An open-addressing hash table with batched lookups and inserts. Keys and values are non-negative int64."""

    def __init__(self):
        self.size = 0
        self._allocate(bits=16)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._values.take(self._slots(keys))

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            occupied = self._keys >= 0
            keys = np.concatenate([self._keys[occupied], keys])
            values = np.concatenate([self._values[occupied], values])
            self._allocate(bits=self.size.bit_length() + 1)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._shift = 64 - bits
        self._keys, self._values = np.full((2, 1 << bits), -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is missing."""
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift
        ).view(np.int64)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending):
            probed_keys = self._keys.take(slots[pending])
            pending = pending[(probed_keys >= 0) & (probed_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
        return slots
