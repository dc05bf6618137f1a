"""A cuckoo filter: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

from migrawatch.llm.arrays import mix

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Holds 64-bit key hashes as 16-bit marks, each in one of two buckets.

    Lookups never miss a key that was inserted. They accept about one other key
    in eight thousand. Delete only keys that were inserted.
    """

    def __init__(self, buckets: int = 1 << 14, table: bytes | None = None):
        if table is None:
            self.marks = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.marks = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()
        self.mask = len(self.marks) - 1
        if len(self.marks) & self.mask:
            raise ValueError("the number of buckets must be a power of two")

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark of each key, which is never zero, and its two buckets."""
        keys = np.asarray(keys, np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        return marks, first, self.other(first, marks)

    def other(self, bucket, mark):
        return bucket ^ (mix(np.atleast_1d(mark)).astype(np.int64) & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        return (self.marks[first] == marks[:, None]).any(1) | (self.marks[second] == marks[:, None]).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; false if they no longer fit, after which the filter is unusable."""
        for mark, first, second in zip(*self.places(keys)):
            bucket = first if (self.marks[first] == 0).any() else second
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.marks[bucket, slot] = self.marks[bucket, slot], mark
                bucket = self.other(bucket, mark)[0]
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*self.places(keys)):
            for bucket in (first, second):
                found = np.flatnonzero(self.marks[bucket] == mark)
                if len(found):
                    self.marks[bucket, found[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()
