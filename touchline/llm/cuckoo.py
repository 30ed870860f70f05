"""A cuckoo filter over 64-bit hashes: compact, and items can be deleted again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500
SPREAD = 0x5BD1E9955BD1E995


class FilterFull(Exception):
    """No free slot was found; build a larger filter from the exact keys."""


class CuckooFilter:
    """Each hash leaves a 16-bit mark in one of two buckets of four slots.

    ``contains`` never misses an inserted hash and wrongly reports about one
    in 8,000 others.  Only hashes that were inserted may be deleted.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, items: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(items, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.int64).view(np.uint64)
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1  # 0 means an empty slot
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, first ^ self._step(marks)

    def _step(self, marks: np.ndarray) -> np.ndarray:
        return ((marks.astype(np.uint64) * np.uint64(SPREAD) >> np.uint64(20)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        wanted = marks[:, None]
        return (self.table[first] == wanted).any(axis=1) | (self.table[second] == wanted).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        marks, first, second = self._places(hashes)
        for mark, a, b in zip(marks, first.tolist(), second.tolist(), strict=True):
            if not (self._put(a, mark) or self._put(b, mark)):
                self._displace(b, mark)

    def _put(self, bucket: int, mark: np.uint16) -> bool:
        free = np.flatnonzero(self.table[bucket] == 0)
        if len(free):
            self.table[bucket, free[0]] = mark
        return bool(len(free))

    def _displace(self, bucket: int, mark: np.uint16) -> None:
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket ^= int(self._step(np.array([mark]))[0])
            if self._put(bucket, mark):
                return
        raise FilterFull(f"{len(self.table)} buckets are full")

    def delete(self, hashes: np.ndarray) -> None:
        marks, first, second = self._places(hashes)
        for mark, *buckets in zip(marks, first.tolist(), second.tolist(), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
