"""A hash table from 64-bit keys to positions, with whole-array lookups."""

from __future__ import annotations

import numpy as np

from flightlens.llm.texts import BASE


class KeyTable:
    """Numbers distinct keys in the order they came; holds up to half its slots."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.mask = 2**bits - 1
        self.room = 2**(bits - 1)
        self.keys = np.zeros(2**bits, dtype=np.uint64)
        self.values = np.full(2**bits, -1, dtype=np.int32)
        self.size = 0

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * BASE) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or -1."""
        at = self.slots(keys)
        values = self.values[at]
        open_ = np.flatnonzero((self.keys[at] != keys) & (values >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            values[open_] = self.values[at[open_]]
            open_ = open_[(self.keys[at[open_]] != keys[open_]) & (values[open_] >= 0)]
        return values

    def add(self, keys: np.ndarray) -> None:
        """Number new keys; none may be known yet or come twice."""
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        at = self.slots(keys)
        while len(keys):
            free = self.values[at] < 0
            self.values[at[free]] = numbers[free]
            self.keys[at[free]] = keys[free]
            lost = self.values[at] != numbers
            keys, numbers, at = keys[lost], numbers[lost], (at[lost] + 1) & self.mask
