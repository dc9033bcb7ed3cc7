"""Words, lines and hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  All of those are ASCII, so the UTF-8 bytes of a
column can be split without decoding them.  Batches are handled in blocks of a
few megabytes, which bounds a task's memory whatever the number of rows in a
batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[list(SEPARATORS)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@cache
def _usual_powers(base: int) -> np.ndarray:
    return powers(base, BLOCK_BYTES + 1)


def _known_powers(base: int, n: int) -> np.ndarray:
    """Like :func:`powers`, but computed only once for up to a block's bytes; not to be changed."""
    return _usual_powers(base)[:n] if n <= BLOCK_BYTES + 1 else powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of one sequence of 64-bit codes, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _known_powers(_BASE, n), out=self.sums[1:])
        self.back = _known_powers(_INVERSE_BASE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


class Block:
    """The bytes of consecutive texts and where each text begins.

    ``first`` is the row of the first text within its batch, ``data`` holds the
    texts' bytes end to end, and text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.n = len(bounds) - 1

    def words(self, separators: np.ndarray = IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the first word of each text (``n + 1`` bounds).

        ``separators`` says for each byte whether it separates words; only ASCII characters can.
        """
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A text's first byte begins a word and its last byte ends one, even where texts touch.
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        begins[filled] = inside[1:-1][filled]
        lasts = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        ends[lasts] = inside[1:-1][lasts]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)

    def byte_hasher(self, lower: bool = False) -> SpanHasher:
        return SpanHasher((_BYTE_CODES[LOWER] if lower else _BYTE_CODES)[self.data])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a column of texts into blocks of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, n)
        yield Block(row, data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row])
        row = end


def owner(bounds: np.ndarray) -> np.ndarray:
    """For each item, the index of the text whose bounds hold it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A list column from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
