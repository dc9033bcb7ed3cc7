"""Sorting suffixes of integer sequences, and a compressed full-text index over them."""

from __future__ import annotations

import numpy as np


def rank_levels(codes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until no two tie.

    ``ends`` says where the sequence of each position ends.  A rank counts the
    suffixes that sort before its group, so a group can be split in place, and
    only suffixes that still tie take part in the next step.
    """
    n = len(codes)
    _, group, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    levels, step = [(np.cumsum(sizes) - sizes)[group]], 1
    while True:
        rank = levels[-1]
        tied = np.flatnonzero((np.bincount(rank, minlength=n) > 1)[rank])
        if not len(tied):
            return levels
        ahead = tied + step
        follow = np.where(ahead < ends[tied], rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[tied]))
        group, follow, at = rank[tied][order], follow[order], np.arange(len(order))
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new_rank = new_group | np.concatenate([[True], follow[1:] != follow[:-1]])
        first = np.maximum.accumulate(np.where(new_group, at, 0))
        refined = rank.copy()
        refined[tied[order]] = group + np.maximum.accumulate(np.where(new_rank, at, 0)) - first
        levels.append(refined)
        step *= 2


class WaveletTree:
    """Rank queries on a sequence of codes, stored as one bit vector per binary digit.

    Each level keeps the codes with digit 0 before those with digit 1, in
    order; bits are packed, with a running count for every 64 of them.
    """

    def __init__(self, codes: np.ndarray):
        self.digits = max(1, int(codes.max()).bit_length())
        self.levels = []
        for k in reversed(range(self.digits)):
            bits = (codes >> k) & 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, np.int64)).astype(np.uint8), bitorder="little")
            words = packed.view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, counts, len(bits) - int(bits.sum())))
            codes = np.concatenate([codes[bits == 0], codes[bits == 1]])

    def place(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` falls among equal codes after all levels; differences of places are ranks."""
        for k, (words, counts, zeros) in zip(reversed(range(self.digits)), self.levels):
            below = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[at >> 6] + np.bitwise_count(below)
            at = np.where((codes >> k) & 1, zeros + ones, at - ones)
        return at


class FullTextIndex:
    """An FM-index: finds all places of a pattern by extending it backwards, one code at a time.

    The sequence itself is not kept, only the wavelet tree over the codes that
    precede the sorted suffixes.  Code 0 is reserved for separators.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.rank = rank_levels(codes, np.full(n, n))[-1]
        self.order = np.argsort(self.rank)
        self.tree = WaveletTree(codes[self.order - 1])
        present = np.arange(int(codes.max()) + 1)
        self.starts = np.searchsorted(np.sort(codes), present) - self.tree.place(present, np.zeros(len(present), np.int64))

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one code before each pattern, given the ranges of suffixes that begin with the patterns."""
        return tuple(self.starts[codes] + self.tree.place(codes, x) for x in (low, high))

    def repeated(self, codes: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics up to ``length``: which of the passages that end at ``ends`` occur at least twice.

        Returns the indexes into ``ends`` and the range of suffixes of each.  A
        passage is given up as soon as its last words occur only once.
        """
        live = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order))
        for back in range(1, length + 1):
            low, high = self.extend(codes[ends[live] - back], low, high)
            several = high - low > 1
            live, low, high = live[several], low[several], high[several]
        return live, low, high
