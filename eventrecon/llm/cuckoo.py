"""Cuckoo filters: approximate sets of 64-bit keys that support deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """A chain of tables of 16-bit fingerprints; a full table is followed by one twice its size.

    A key that was added is always found.  A key that was not is found with a
    chance of about ``2 * SLOTS / 65535`` per table.  Only keys that were added
    may be removed.
    """

    def __init__(self, tables: list[np.ndarray] | None = None, capacity: int = 256):
        self.tables = tables or [self._empty(capacity)]

    @staticmethod
    def _empty(capacity: int) -> np.ndarray:
        buckets = 1 << max(2, int(np.ceil(np.log2(capacity / SLOTS / 0.9))))
        return np.zeros((buckets, SLOTS), np.uint16)

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        marks = (keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        one = keys % np.uint64(buckets)
        return marks.astype(np.uint16), one, one ^ CuckooFilter._step(marks, buckets)

    @staticmethod
    def _step(marks, buckets: int):
        return (marks * np.uint64(0x5BD1E995)) % np.uint64(buckets)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            marks, one, two = self._places(keys, len(table))
            found |= (table[one] == marks[:, None]).any(1) | (table[two] == marks[:, None]).any(1)
        return found

    def add(self, keys: np.ndarray) -> None:
        pending = [int(k) for k in keys]
        while pending:
            table = self.tables[-1]
            marks, one, two = self._places(np.array(pending, np.uint64), len(table))
            for i, (mark, a, b) in enumerate(zip(marks.tolist(), one.tolist(), two.tolist())):
                if not self._place(table, mark, a, b):
                    self.tables.append(self._empty(2 * table.size))
                    pending = pending[i:]
                    break
            else:
                pending = []

    def _place(self, table: np.ndarray, mark: int, a: int, b: int) -> bool:
        """Store one fingerprint, moving others aside; undo the moves when the table is full."""
        moves = []
        for bucket in (a, b):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        bucket = b
        for kick in range(MAX_KICKS):
            slot = (mark + kick) % SLOTS
            moves.append((bucket, slot, int(table[bucket, slot])))
            table[bucket, slot], mark = mark, moves[-1][2]
            bucket ^= int(self._step(np.uint64(mark), len(table)))
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        for bucket, slot, old in reversed(moves):
            table[bucket, slot] = old
        return False

    def remove(self, keys: np.ndarray) -> None:
        for key in keys:
            for table in reversed(self.tables):
                mark, one, two = self._places(np.array([key], np.uint64), len(table))
                at = [(int(bucket[0]), slot) for bucket in (one, two) for slot in range(SLOTS)
                      if table[int(bucket[0]), slot] == mark[0]]
                if at:
                    table[at[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], np.int64)
        return sizes.tobytes() + b"".join(t.tobytes() for t in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        at, tables = 8 * (n + 1), []
        for buckets in np.frombuffer(data, np.int64, n, 8).tolist():
            tables.append(np.frombuffer(data, np.uint16, buckets * SLOTS, at).reshape(buckets, SLOTS).copy())
            at += buckets * SLOTS * 2
        return cls(tables)
