"""A cuckoo filter over 64-bit hashes: a compact set that also forgets."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Holds a 32-bit mark of each hash in one of two buckets.

    An added hash is always found; another is found by mistake with a
    probability of about 2e-9.  Remove only hashes that were added.
    """

    def __init__(self, marks: np.ndarray):
        self.marks = marks

    @classmethod
    def sized_for(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` hashes at a load of at most four fifths."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.asarray(hashes, np.uint64)
        mark = np.maximum((hashes >> np.uint64(32)).astype(np.uint32), np.uint32(1))
        first = (hashes & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        """The second bucket of a mark; from there, the first."""
        spread = (np.asarray(mark, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        return bucket ^ (spread & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hashes)
        wanted = mark[:, None]
        return (self.marks[first] == wanted).any(axis=1) | (self.marks[second] == wanted).any(axis=1)

    def add(self, hashes: np.ndarray) -> list[int]:
        """Adds hashes; returns those for which there was no room, if any."""
        left = []
        for value, mark, first, second in zip(hashes, *self._places(hashes), strict=True):
            if not self._settle(mark, first, second):
                left.append(int(value))
        return left

    def _settle(self, mark, first, second) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(self.marks[bucket] == 0)
            if len(free):
                self.marks[bucket, free[0]] = mark
                return True
        bucket, moved = second, []
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            moved.append((bucket, slot, self.marks[bucket, slot]))
            self.marks[bucket, slot], mark = mark, self.marks[bucket, slot]
            bucket = int(self._other(bucket, mark))
            free = np.flatnonzero(self.marks[bucket] == 0)
            if len(free):
                self.marks[bucket, free[0]] = mark
                return True
        for bucket, slot, before in reversed(moved):
            self.marks[bucket, slot] = before
        return False

    def remove(self, hashes: np.ndarray) -> None:
        for mark, *buckets in zip(*self._places(hashes), strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self.marks[bucket] == mark)
                if len(found):
                    self.marks[bucket, found[0]] = 0
                    break
