"""Quality rules for whole documents, with repetition found by suffix arrays.

The suffix array of a text's words puts equal beginnings next to each other.
The longest common prefix with either neighbour is the longest passage that
starts at a word and occurs again in the text.  The union of those spans is the
repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.suffixes import rank_levels
from eventrecon.llm.tables import with_longs
from eventrecon.llm.tokens import Block, blocks, owner

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
MIN_WORDS = 20
WINDOW = 8
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that also starts elsewhere in its text.

    ``words`` are codes and ``text`` says which text each word belongs to; a
    passage never leaves its text.  The common length of two neighbours in the
    suffix array adds up from the rank levels on which they agree.
    """
    n = len(words)
    lengths = np.zeros(n, np.int64)
    if n < 2:
        return lengths
    ends = np.searchsorted(text, text, "right")
    _, code = np.unique(words, return_inverse=True)
    levels = rank_levels(code + text * np.int64(n), ends)
    order = np.argsort(levels[-1], kind="stable")
    one, other = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][one] == levels[0][other])
    for k in range(len(levels) - 1, -1, -1):
        a, b = one[live] + common[live], other[live] + common[live]
        inside = (a < ends[one[live]]) & (b < ends[other[live]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common[live[same]] += 1 << k
    lengths[one] = common
    np.maximum.at(lengths, other, common)
    return lengths


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a span ``[i, i + lengths[i])`` of at least ``least`` words."""
    reach = np.where(lengths >= least, np.arange(len(lengths)) + lengths, 0)
    return np.maximum.accumulate(reach) > np.arange(len(lengths))


def _sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(block: Block, hasher, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(block.data == 10)
    text = np.concatenate([np.arange(block.n), np.searchsorted(block.bounds, breaks, "right") - 1])
    at = np.concatenate([block.bounds[:-1], breaks + 1])
    order = np.lexsort((at, text))
    starts, text = at[order], text[order]
    last = np.concatenate([text[1:] != text[:-1], [True]])
    ends = np.where(last, block.bounds[text + 1], np.concatenate([starts[1:], [1]]) - 1)
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = hasher(starts, ends)
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    again = text[1:][(keys[1:] == keys[:-1]) & (text[1:] == text[:-1])]
    return np.bincount(again, minlength=block.n)


def measures(block: Block) -> dict[str, np.ndarray]:
    """The counts that the rules rest on, for each text of a block."""
    starts, ends, first = block.words()
    hasher = block.byte_hasher()
    words, text = hasher(starts, ends), owner(first)
    lengths = repeat_lengths(words, text)
    letters = (block.data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(letters, dtype=np.int64)])
    longest = np.zeros(block.n, np.int64)
    np.maximum.at(longest, text, lengths)
    return {
        "n_words": np.diff(first),
        "word_chars": _sum_by(chars[ends] - chars[starts], first),
        "n_symbols": _sum_by(SYMBOLS[block.data], block.bounds),
        "n_dup_lines": _repeated_lines(block, hasher, starts),
        "n_repeat_words": _sum_by(covered(lengths, WINDOW), first),
        "longest_repeat": longest,
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            columns = {name: batch.column(name).slice(block.first, block.n) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v.astype(np.int64)) for k, v in measures(block).items()})


def quality_marks(docs: DataFrame, max_repeat_percent: int = 30, max_repeat_words: int = 100) -> DataFrame:
    """The columns of ``docs`` with the measures, ``base_failed`` and ``kept``.

    A document fails at once with fewer than 20 words, or with more than 30% of
    its words in eight-word windows that occur again in it.  It is kept if it
    passes and its repeated passages cover at most ``max_repeat_percent`` of
    its words and none is longer than ``max_repeat_words``.

    Null and empty texts have no words and fail.  Columns of ``docs`` named
    like a result are replaced.
    """
    results = {*COLUMNS, "base_failed", "kept"}
    docs = docs.select(*[c for c in docs.columns if c not in results])
    marked = docs.mapInArrow(_measured, with_longs(docs, *COLUMNS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    repetitive = ((100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
                  | (F.col("longest_repeat") > max_repeat_words))
    return marked.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)
