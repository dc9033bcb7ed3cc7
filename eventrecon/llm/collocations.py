"""Find phrases whose words occur together far more often than apart.

Frequent phrases are mined by set-oriented joins.  An occurrence relation lists
where each frequent phrase of some length stands, sorted by text and position.
Joining it with itself at adjacent positions gives the phrases that are one word
longer; these are counted in groups, and only the occurrences of frequent groups
go on to the next length.  No phrase can be more frequent than its parts, so
nothing is missed.  Adjacent occurrences share a text, so the tasks that read the
texts join them there, and only the counts are shuffled.

Words are told apart by 64-bit hashes that include the language; a phrase is
known by its two parts, each one word shorter.  Positions skip a number where
punctuation or a line end separates words, so phrases never cross it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.llm.key_filters import FILTER_BITS, key_filter, may_hold
from eventrecon.llm.tables import saved
from eventrecon.llm.tokens import LOWER, Block, blocks, mix, owner

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[list(b"\x20\x09")] = True
SCALE = 2_000_000
# The filters of frequent phrases have at least 8 bits for each, up to this size (32 MB); above that they let more rare ones through.
MAX_FILTER_BITS = 1 << 28


class Spoken:
    """The words of a block: a key for each, where it stands, and whether the next one follows it directly."""

    def __init__(self, block: Block, tongues: np.ndarray):
        self.starts, self.ends, first = block.words(ENDS_WORD)
        self.text = owner(first)
        tongue = tongues[block.first: block.first + block.n][self.text].view(np.uint64)
        self.keys = mix(block.byte_hasher(lower=True)(self.starts, self.ends) ^ tongue)
        breaks = np.append(0, np.cumsum(ENDS_PIECE[block.data]))
        between = breaks[self.starts[1:]] - breaks[self.ends[:-1]]
        self.joined = np.append((between == 0) & (self.text[1:] == self.text[:-1]), False)[: len(self.starts)]
        self.at = np.arange(len(self.starts)) + np.append(0, np.cumsum(~self.joined))[: len(self.starts)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The words that another one follows directly, and a key for each such pair."""
        left = np.flatnonzero(self.joined)
        return left, pair_key(self.keys[left], self.keys[left + 1])


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A key from which, with the left word's, that of the right word can be had again (see :func:`_right_word`)."""
    return (left << np.uint64(21) | left >> np.uint64(43)) ^ right


def _right_word(pair: str, left: str) -> Column:
    return F.shiftleft(left, 21).bitwiseOR(F.shiftrightunsigned(left, 43)).bitwiseXOR(F.col(pair))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in a block, with its text."""
    for batch in batches:
        tongues = batch.column("tongue").to_numpy()
        for block in blocks(batch.column("text")):
            spoken = Spoken(block, tongues)
            keys, one, counts = np.unique(spoken.keys, return_index=True, return_counts=True)
            # The words' bytes alternate with the bytes between them.
            order = np.sort(one)
            cuts = np.stack([spoken.starts[order], spoken.ends[order]], 1).ravel()
            offsets = pa.py_buffer(np.append(cuts, len(block.data)).astype(np.int64))
            cut = pa.Array.from_buffers(pa.large_string(), len(cuts), [None, offsets, pa.py_buffer(LOWER[block.data])])
            words = cut.take(pa.array(2 * np.searchsorted(order, one))).cast(pa.string())
            langs = batch.column("lang").take(pa.array(block.first + spoken.text[one]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), langs, words, pa.array(counts)],
                                             ["key", "lang", "word", "n"])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tongues = batch.column("tongue").to_numpy()
        for block in blocks(batch.column("text")):
            keys, counts = np.unique(Spoken(block, tongues).pairs()[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _pair_places(bits: np.ndarray):
    """Every pair of words that the filter lets through, with its place and, once a block, its left word."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tongues, rows = batch.column("tongue").to_numpy(), batch.column("row").to_numpy()
            for block in blocks(batch.column("text")):
                spoken = Spoken(block, tongues)
                left, keys = spoken.pairs()
                known = may_hold(bits, keys)
                left, keys = left[known], keys[known]
                again = np.ones(len(keys), bool)
                again[np.unique(keys, return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[block.first + spoken.text[left]]), pa.array(spoken.at[left].astype(np.int64)),
                     pa.array(keys.view(np.int64)), pa.array(spoken.keys[left].view(np.int64), mask=again)], ["row", "at", "key", "word"])
    return of_batches


def _longer(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join each occurrence with the one at the next position: positions, and the keys of both parts."""
    follows = np.flatnonzero(at[1:] == at[:-1] + 1)
    return at[follows], keys[follows], keys[follows + 1]


def _phrase_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A key for two overlapping parts; turned by other bits than in a pair, so that the words they share do not cancel out."""
    return (left << np.uint64(13) | left >> np.uint64(51)) ^ right


def _right_part(phrase: str, left: str) -> Column:
    return F.shiftleft(left, 13).bitwiseOR(F.shiftrightunsigned(left, 51)).bitwiseXOR(F.col(phrase))


def _phrase_counts(filters: list[np.ndarray]):
    """Occurrences in a block of each phrase whose parts the filters let through, with its left part.

    There is a filter for each length from 2 on; the phrases are one word longer than those of the last.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _pair_places(filters[0])(batches):
            at, left, right = _longer(places["at"].to_numpy(), places["key"].to_numpy().view(np.uint64))
            for bits in filters[1:]:
                keys = _phrase_key(left, right)
                known = may_hold(bits, keys)
                at, left, right = _longer(at[known], keys[known])
            keys, one, counts = np.unique(_phrase_key(left, right), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(left[one].view(np.int64)), pa.array(counts)], ["key", "left", "n"])
    return of_batches


def _left_words(bits: np.ndarray):
    """The left word of each pair that the filter lets through, once a block."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _pair_places(bits)(batches):
            yield places.filter(places["word"].is_valid()).select(["key", "word"])
    return of_batches


def _filter(keys: DataFrame) -> np.ndarray:
    """Most places are of rare phrases; the filter keeps them out of the joins."""
    return key_filter(keys, min(MAX_FILTER_BITS, max(FILTER_BITS, 1 << (8 * keys.count()).bit_length())))


def _described(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Frequent groups of two overlapping parts as phrases.

    ``heads`` and ``tails`` hold how often the phrase's first 1, 2, ... and last
    1, 2, ... words occur, up to the whole phrase.
    """
    left = parts.select(F.col("key").alias("left"), "lang", "phrase", "heads")
    right = parts.select(F.col("key").alias("right"), "last", "tails")
    return groups.join(left, "left").join(right, "right").select(
        "key", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
        F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails"))


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Occurrences of all words per language, and the phrases of 2 to ``longest`` words that occur ``least`` times."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("tongue"))
    words = saved(texts.mapInArrow(_words, "key long, lang string, word string, n long")
                  .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where(F.col("n") >= least).select(
        "key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    frequent = F.col("n") >= least
    pairs = saved(texts.mapInArrow(_pair_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(frequent),
                  "phrase-pairs")
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    filters = [_filter(pairs)]
    parts = (numbered.mapInArrow(_left_words(filters[0]), "key long, word long").groupBy("key").agg(F.min("word").alias("left"))
             .withColumn("right", _right_word("key", "left")))
    found = [saved(_described(pairs.join(parts, "key"), known), "phrases-2")]
    for length in range(3, longest + 1):
        groups = saved(numbered.mapInArrow(_phrase_counts(filters), "key long, left long, n long")
                       .groupBy("key").agg(F.min("left").alias("left"), F.sum("n").alias("n")).where(frequent)
                       .withColumn("right", _right_part("key", "left")), f"phrase-groups-{length}")
        found.append(saved(_described(groups, found[-1]), f"phrases-{length}"))
        if length < longest:
            filters.append(_filter(groups))
    return totals, found


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, cover: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts attract each other.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``).  A-Z count as lower case;
    words are separated by spaces and tabs, and phrases do not cross ``. , ; : ! ?`` or line ends.
    Phrases have 2 to ``longest`` words and occur at least ``least`` times (``a``).
    Cutting one in two parts, which occur ``l`` and ``r`` times, scores it 2,000,000 * a / (l + r), rounded
    down; its lowest score counts, at the earliest cut.  A phrase is dropped if a longer one that
    holds it occurs at least ``cover`` percent as often.  Returns ``lang, rank,
    phrase, a, l, r, n, score``, where ``n`` is the number of words in the language; ties in
    score go to the more frequent phrase, then by the phrase's bytes.  Repeated rows
    count each; null and empty texts hold no words.
    """
    totals, found = frequent_phrases(docs, least, longest)
    kept = []
    for i, phrases in enumerate(found):
        # Whatever longer phrase covers this one, the part of it that is one word longer than this one does too.
        if i + 1 < len(found):
            covering = found[i + 1].select(F.explode(F.array_distinct(F.array("left", "right"))).alias("key"), F.col("n").alias("longer"))
            phrases = phrases.join(covering.groupBy("key").agg(F.max("longer").alias("longer")), "key", "left").where(
                F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < F.col("n").cast("decimal(38,0)") * cover))
        words = i + 2
        cuts = []
        for k in range(1, words):
            l, r = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
            score = F.call_function("div", F.col("n").cast("decimal(20,0)") * SCALE, l.cast("decimal(20,0)") + r)
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
        best = F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]
        kept.append(phrases.select("lang", "phrase", F.col("n").alias("a"), best.alias("best")))
    every = kept[0]
    for more in kept[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = every.select("lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
