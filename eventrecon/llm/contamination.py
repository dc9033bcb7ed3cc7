"""Find benchmark passages in documents, also when they were slightly edited.

A passage with u different runs of q characters and at most k edits still shares u - k*q
of them with the original, and they lie on at most k + 1 neighbouring
diagonals.  So shared runs are counted per passage in overlapping
bands of diagonals, and only bands with enough of them are aligned.  Short passages
leave no room for edits; they must occur as they are, between other words.

Text is compared in UTF-8 with A-Z in lower case, any white space as one space
and more than three of the same character as three, so indentation and rules
of dashes neither match everything nor hide a match.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrecon.llm.tokens import IS_SEPARATOR, LOWER, Block, blocks

Q = 8
WINDOW = 128
# Passages are searched in groups of at most about this many bytes; each task holds one group's index.
GROUP_BYTES = 1 << 20
# Shorter passages are common enough in part that an edited one proves nothing.
EDITED_BYTES = 40
# Runs are paired with the passages that hold them in steps of about this many pairs.
STEP = 1 << 22
# Places that hold enough of a passage's runs are aligned this many at a time.
ALIGNED = 1 << 12
NORMAL = np.where(IS_SEPARATOR, 32, LOWER).astype(np.uint8)
LEAKS = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:bigint>>"
_LEAK_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]))
# Letters, digits and all bytes of characters beyond ASCII.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | (x[width:] << np.uint64(8 * width)) if len(x) > width else x[:0]
    return x


def normal(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as they are compared: their bytes, where each begins, and which of the given bytes they are."""
    data = NORMAL[data]
    same = np.zeros(len(data) + 2, bool)
    same[3:] = data[1:] == data[:-1]
    same[bounds[:-1][bounds[:-1] < len(data)] + 2] = False
    kept = np.flatnonzero(~(same[2:] & ((data == 32) | same[1:-1] & same[:-2])))
    return data[kept], np.searchsorted(kept, bounds), kept


def _normal_passage(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.strip(), np.uint8)
    return normal(data, np.array([0, len(data)]))[0]


class ShortPassages:
    """Passages that must occur unchanged, from one word's beginning to another's end."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.found = ahocorasick.Automaton()
        texts: dict[str, list[int]] = {}
        for i, text in items:
            texts.setdefault(text.tobytes().decode("latin-1"), []).append(i)
        for text, ids in texts.items():
            self.found.add_word(text, (len(text), ids))
        self.found.make_automaton()

    def search(self, data: np.ndarray) -> dict[int, dict]:
        """The first occurrence of each passage in one text."""
        best: dict[int, dict] = {}
        inside = np.pad(IN_WORD[data], 1)
        for last, (length, ids) in self.found.iter(data.tobytes().decode("latin-1")):
            start, end = last + 1 - length, last + 1
            if not (inside[start] and inside[start + 1] or inside[end] and inside[end + 1]):
                for i in ids:
                    best.setdefault(i, {"item_id": i, "start": start, "end": end, "edits": 0})
        return best


class PassageIndex:
    """The runs of a group of passages, and each passage's edit budget and least number of shared runs."""

    def __init__(self, items: list[tuple[int, np.ndarray]], edit_rate: float):
        self.ids = [i for i, _ in items]
        self.texts = [text for _, text in items]
        lengths = np.array([len(t) for t in self.texts])
        # A run that a passage repeats counts where it first stands, so no text can pair with all its repeats.
        first = [np.sort(np.unique(grams(t), return_index=True)[1]) for t in self.texts]
        different = np.array([len(x) for x in first])
        self.budget = np.minimum((edit_rate * lengths).astype(np.int64), (different - 1) // Q)
        self.least = different - self.budget * Q
        found = [grams(t)[x] for t, x in zip(self.texts, first)]
        codes = np.concatenate(found)
        order = np.argsort(codes, kind="stable")
        self.codes, starts = np.unique(codes[order], return_index=True)
        self.bounds = np.append(starts, len(codes))
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in found])[order]
        self.at = np.concatenate(first)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.codes * _SPREAD) >> np.uint64(64 - _FILTER_BITS)] = True
        # An occurrence spreads its shared runs over this many positions, so some window holds a good part of them.
        reach = lengths + self.budget - Q + 1
        self.dense = int(np.maximum(-(-self.least // -(-reach // WINDOW)), self.least - np.maximum(reach - WINDOW, 0)).min())
        self.reach = int(reach.max())

    def _hits(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known runs where they are dense enough, and their codes' indexes."""
        codes = grams(data)
        at = np.flatnonzero(self.filter[(codes * _SPREAD) >> np.uint64(64 - _FILTER_BITS)])
        index = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[index] == codes[at]
        at, index = at[real], index[real]
        text = np.searchsorted(bounds, at, "right")
        inside = at + Q <= bounds[text]
        at, index = at[inside], index[inside]
        # A hit counts if it is within reach of a window of WINDOW positions, beginning at a hit, with enough hits.
        full = np.flatnonzero(np.searchsorted(at, at + WINDOW) - np.arange(len(at)) >= self.dense)
        near = np.zeros(len(at) + 1, np.int64)
        np.add.at(near, np.searchsorted(at, at[full] - self.reach), 1)
        np.add.at(near, np.searchsorted(at, at[full] + WINDOW + self.reach), -1)
        keep = np.cumsum(near)[:-1] > 0
        return at[keep], index[keep]

    def search(self, data: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, dict]]:
        """The best occurrence of each passage in each text."""
        at, index = self._hits(data, bounds)
        longest = max(map(len, self.texts))
        span = len(data) + longest + 2
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = np.append(0, np.cumsum(self.bounds[index + 1] - self.bounds[index]))
        for begin, end in itertools.pairwise(np.unique(np.append(np.searchsorted(pairs, np.arange(0, pairs[-1], STEP)), len(at)))):
            i = index[begin:end]
            n = self.bounds[i + 1] - self.bounds[i]
            entry = np.repeat(self.bounds[i] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, place = self.item[entry], np.repeat(at[begin:end], n)
            band = (place - self.at[entry] + longest) // (self.budget[item] + 1)
            text = np.searchsorted(bounds, place, "right") - 1
            new = (text * len(self.ids) + item) * span + band + 1
            keys, where = np.unique(np.concatenate([keys, new, new - 1]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, np.ones(2 * len(new), np.int64)]), len(keys)).astype(np.int64)
        item = keys // span % len(self.ids)
        enough = counts >= self.least[item]
        pair, band = np.divmod(keys[enough], span)
        pair, first = np.unique(pair, return_index=True)
        found: dict[int, dict[int, dict]] = {}
        for pair, bands in zip(pair.tolist(), np.split(band - 1, first[1:])):
            text, item = divmod(pair, len(self.ids))
            low = bands * (int(self.budget[item]) + 1) - longest - int(bounds[text])
            hit = self._aligned(item, data[bounds[text]: bounds[text + 1]], low)
            if hit:
                found.setdefault(text, {})[item] = hit
        return found

    def _aligned(self, item: int, text: np.ndarray, low: np.ndarray) -> dict | None:
        """The best alignment within the budget that begins near one of the diagonals ``low`` to ``low + 2 * budget + 1``."""
        passage, budget = self.texts[item], int(self.budget[item])
        exact = text.tobytes().find(passage.tobytes())
        if exact >= 0:
            return {"item_id": self.ids[item], "start": exact, "end": exact + len(passage), "edits": 0}
        low, width = low - budget, 4 * budget + 3
        # Alignments may begin before the text and end behind it; nothing matches there.
        margin = width + len(passage)
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(text, margin), margin)
        best = (budget + 1, 0, 0)
        for some in np.split(low, range(ALIGNED, len(low), ALIGNED)):
            row, costs = banded_costs(passage, windows[some + margin], np.zeros((len(some), width), np.int32), budget)
            if len(row):
                end = costs.argmin(1)
                best = min(best, min(zip(costs.min(1).tolist(), some[row].tolist(), end.tolist())))
        edits, low, end = best
        if edits > budget:
            return None
        # Aligning backwards from the end that was found gives the beginning.
        back = np.abs(np.arange(width, dtype=np.int32) - (width - 1 - end))[None]
        start = width - 1 - int(banded_costs(passage[::-1], windows[low + margin][None, ::-1], back, len(passage) + width)[1].argmin())
        return {"item_id": self.ids[item], "start": max(0, low + start), "end": min(len(text), low + end + len(passage)), "edits": edits}


def banded_costs(passage: np.ndarray, windows: np.ndarray, costs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Edit distances of the whole passage to each window, by the diagonal on which the alignment ends.

    ``costs`` holds those of beginning on each diagonal; alignments stay within
    them.  Windows that need more than ``most`` edits are given up on the way; returns the places of the others and their costs.
    """
    steps, row = np.arange(costs.shape[1], dtype=np.int32), np.arange(len(windows))
    for i, letter in enumerate(passage):
        above = np.pad(costs[:, 1:], ((0, 0), (0, 1)), constant_values=len(passage))
        costs = np.minimum(costs + (windows[:, i: i + len(steps)] != letter), above + 1)
        costs = np.minimum.accumulate(costs - steps, axis=1) + steps
        if i % 16 == 15 or i == len(passage) - 1:
            near = costs.min(1) <= most
            if not near.all():
                row, costs, windows = row[near], costs[near], windows[near]
            if not len(row):
                break
    return row, costs


def _in_characters(block: Block, text: int, kept: np.ndarray, hit: dict) -> dict:
    """``hit`` with its bounds as code points of the text as it was given."""
    begin = block.bounds[text]
    ends = {"start": kept[hit["start"]] - begin, "end": kept[hit["end"] - 1] + 1 - begin}
    return hit | {k: int(((block.data[begin: begin + at] & 0xC0) != 0x80).sum()) for k, at in ends.items()}


def _searched(items: list[tuple[int, bytes]], edit_rate: float):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = [(i, _normal_passage(text)) for i, text in items]
        long = [x for x in passages if len(x[1]) >= EDITED_BYTES]
        brief = [x for x in passages if 0 < len(x[1]) < EDITED_BYTES]
        index, short = PassageIndex(long, edit_rate) if long else None, ShortPassages(brief) if brief else None
        for batch in batches:
            leaks = batch.column("leaks").to_pylist()
            for block in blocks(batch.column("text")):
                data, bounds, kept = normal(block.data, block.bounds)
                found = {text: list(hits.values()) for text, hits in index.search(data, bounds).items()} if index else {}
                for text in range(block.n) if short else ():
                    found.setdefault(text, []).extend(short.search(data[bounds[text]: bounds[text + 1]]).values())
                for text, hits in found.items():
                    own = kept[bounds[text]: bounds[text + 1]]
                    hits.sort(key=lambda hit: (hit["item_id"] is None, hit["item_id"]))
                    leaks[block.first + text] += [_in_characters(block, text, own, hit) for hit in hits]
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"leaks": pa.array(leaks, _LEAK_TYPE)})
    return of_batches


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark passages each text holds.

    ``benchmark`` has ``item_id`` and ``text``.  Each passage is listed once per
    document, at its occurrence with the fewest edits; ``start`` and ``end``
    count code points.  A passage may differ in up to ``edit_rate`` of its
    bytes, but less if it repeats itself so much that few of its runs are different.  Passages of under
    40 bytes must occur unchanged, between word boundaries.  Null and empty passages are
    nowhere, and null and empty texts hold none.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where(
        F.length("text") > 0)
    groups = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_BYTES)
    found = docs.drop("leaks").withColumn("leaks", F.expr(f"cast(array() as {LEAKS})"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        if part:
            found = found.mapInArrow(_searched([(r.item_id, bytes(r.text)) for r in part], edit_rate), schema)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    return find_leaks(docs, benchmark, edit_rate).where(F.size("leaks") == 0).select(docs.columns)
