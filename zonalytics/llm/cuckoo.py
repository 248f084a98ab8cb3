"""Cuckoo filter over 64-bit hashes: approximate sets that support deletion."""

from __future__ import annotations

import numpy as np

from .text import U64, mix

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints.  A hash has two possible buckets.
    No inserted hash is ever missed; about 1 in 10,000 others is taken for one.
    A filter that finds no room marks itself full and then answers yes to all."""

    def __init__(self, capacity: int = 0, state: bytes | None = None):
        if state is not None:
            self.full = state[0] == 1
            self.table = np.frombuffer(state, np.uint16, offset=2).reshape(-1, SLOTS).copy()
        else:
            self.full = False
            self.table = np.zeros((1 << max(int(np.ceil(np.log2(max(capacity, 1) / 2))), 2), SLOTS), np.uint16)

    def to_bytes(self) -> bytes:
        return bytes([int(self.full), 0]) + self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = ((hashes >> U64(48)).astype(np.uint16) | np.uint16(1)).astype(np.uint16)
        first = (hashes & U64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(U64)) & U64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(hashes), bool)
        prints, first, second = self._places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        prints, first, second = self._places(hashes)
        left = self._fill(prints, first)
        prints, second = prints[left], second[left]
        left = self._fill(prints, second)
        for p, b in zip(prints[left], second[left], strict=True):
            self._kick(p, int(b))

    def _fill(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Puts prints into free slots of their buckets; which found none."""
        order = np.argsort(buckets, kind="stable")
        b = buckets[order]
        rank = np.arange(len(b)) - np.searchsorted(b, b)
        free = self.table[b] == 0
        slot = np.argmax(np.cumsum(free, axis=1) == (rank + 1)[:, None], axis=1)
        fits = rank < free.sum(axis=1)
        self.table[b[fits], slot[fits]] = prints[order[fits]]
        return np.sort(order[~fits])

    def _kick(self, fingerprint: np.uint16, bucket: int) -> None:
        for turn in range(MAX_KICKS):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = fingerprint
                return
            slot = turn % SLOTS
            fingerprint, self.table[bucket, slot] = self.table[bucket, slot], fingerprint
            bucket = int(self._other(np.array([bucket]), np.array([fingerprint]))[0])
        self.full = True

    def delete(self, hashes: np.ndarray) -> None:
        """Takes one copy of each hash out; each must have been inserted."""
        for p, *places in zip(*self._places(hashes), strict=True):
            for bucket in places:
                at = np.flatnonzero(self.table[bucket] == p)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break
