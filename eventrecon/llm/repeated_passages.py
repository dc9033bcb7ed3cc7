"""Remove passages that an earlier document already holds, exactly and across the whole corpus.

A window of ``length`` words is dropped if the same words also begin somewhere
in a document with a smaller id.  Every window has an anchor, the smallest hash
among its short word runs, so equal windows have equal anchors, and neighbouring
windows that share one form a segment.  Only segments whose anchor occurs in
more than one document can hold a repeat; the others end here.

Segments with the same words are reduced to the first document that has them,
and drop out of all later ones.  What remains are segments that share an anchor
but differ.  They are dealt to shards by anchor, each shard builds a compressed
full-text index over its segments, and every segment is streamed backwards
through it to find the windows that an earlier document holds.  An anchor with
too many different segments for one shard is settled by grouping its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.suffixes import FullTextIndex
from eventrecon.llm.tables import saved, with_longs
from eventrecon.llm.tokens import SEPARATORS, Block, SpanHasher, blocks, list_array, owner

RUN = 16
SHARD_WORDS = 300_000
# An anchor with more different segments than this is split into single windows.
MAX_SEGMENTS = 2_000


def _windows(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """First word, text and anchor of every window, and a hasher of word spans."""
    starts, ends, first = block.words()
    words = block.byte_hasher()(starts, ends)
    spans, run = SpanHasher(words), min(RUN, length)
    at = np.arange(max(0, len(words) - run + 1))
    least, size, runs = spans(at, at + run), 1, length - run + 1
    while 2 * size <= runs:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < runs:
        least = np.minimum(least[:size - runs], least[runs - size:])
    text = owner(first)
    begin = np.arange(max(0, len(words) - length + 1))
    begin = begin[text[begin] == text[begin + length - 1]] if len(begin) else begin
    return begin, text, least, spans


def _segments(length: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                begin, text, least, spans = _windows(block, length)
                if not len(begin):
                    continue
                anchor, mine = least[begin], text[begin]
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (mine[1:] != mine[:-1])])
                head = np.flatnonzero(new)
                count = np.diff(np.append(head, len(begin)))
                first = np.searchsorted(text, mine[head])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(mine[head] + block.first)), pa.array(anchor[head].view(np.int64)),
                     pa.array(spans(begin[head], begin[head] + count + length - 1).view(np.int64)),
                     pa.array((begin[head] - first).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["doc_id", "anchor", "content", "start", "windows"])
    return of_batches


def _words_of(length: int):
    """Word hashes of the segments asked for in each document."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends, first = block.words()
                words = block.byte_hasher()(starts, ends)
                wanted = batch.column("wanted").slice(block.first, block.n)
                parts = wanted.flatten()
                asked = np.diff(wanted.offsets.to_numpy())
                if not len(parts):
                    continue
                begin = parts.field("start").to_numpy() + np.repeat(first[:-1], asked)
                n = parts.field("windows").to_numpy().astype(np.int64) + length - 1
                bounds = np.append(0, np.cumsum(n))
                at = np.repeat(begin - bounds[:-1], n) + np.arange(bounds[-1])
                ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(block.n), asked) + block.first))
                for a in range(0, len(n), 2000):
                    b = min(a + 2000, len(n))
                    yield pa.RecordBatch.from_arrays(
                        [parts.field("anchor").slice(a, b - a), parts.field("content").slice(a, b - a), ids.slice(a, b - a),
                         list_array(words[at[bounds[a]: bounds[b]]].view(np.int64), bounds[a: b + 1] - bounds[a])],
                        ["anchor", "content", "doc_id", "words"])
    return of_batches


def _spans(repeated: np.ndarray, length: int) -> list[dict]:
    """Word spans covered by runs of neighbouring windows."""
    if not len(repeated):
        return []
    breaks = np.flatnonzero(np.diff(repeated) > 1)
    heads, tails = repeated[np.append(0, breaks + 1)], repeated[np.append(breaks, len(repeated) - 1)]
    return [{"from": int(a), "to": int(b) + length} for a, b in zip(heads, tails)]


SPANS = "anchor long, content long, spans array<struct<from:int,to:int>>"


def _indexed(length: int):
    """Spans of each segment of a shard that a segment of an earlier document holds."""
    def of_shard(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = np.array([len(w) for w in rows["words"]])
        _, codes = np.unique(np.concatenate(rows["words"].to_list()), return_inverse=True)
        bounds = np.append(0, np.cumsum(sizes + 1))
        text = np.zeros(bounds[-1], np.int64)
        inside = np.ones(bounds[-1], bool)
        inside[bounds[1:] - 1] = False
        text[inside] = codes + 1
        segment = np.repeat(np.arange(len(rows)), sizes + 1)
        index = FullTextIndex(text)
        ends = np.flatnonzero(np.arange(len(text)) - bounds[segment] >= length)
        found, low, high = index.repeated(text, ends, length)
        docs = rows["doc_id"].to_numpy()
        # Ranges of different windows do not overlap, so their smallest documents come from one pass.
        firsts, which = np.unique(low, return_inverse=True)
        lasts = np.zeros(len(firsts), np.int64)
        lasts[which] = high
        earliest = docs[segment[index.order]]
        cuts = np.stack([firsts, lasts], 1).ravel()
        least = np.minimum.reduceat(np.append(earliest, docs.max()), cuts)[::2] if len(cuts) else cuts
        mine = segment[ends[found]]
        dropped = least[which] < docs[mine]
        start = ends[found][dropped] - length - bounds[mine[dropped]]
        by_segment = np.searchsorted(mine[dropped], np.arange(len(rows) + 1))
        spans = [_spans(start[a:b], length) for a, b in zip(by_segment[:-1], by_segment[1:])]
        return pd.DataFrame({"anchor": rows["anchor"], "content": rows["content"], "spans": spans})
    return of_shard


def _single_windows(length: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            for i in range(batch.num_rows):
                codes = words[i].values.to_numpy().view(np.uint64)
                at = np.arange(len(codes) - length + 1)
                keys = SpanHasher(codes)(at, at + length).view(np.int64)
                row = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays([batch.column(c).take(row) for c in ("anchor", "content", "doc_id")]
                                                 + [pa.array(at.astype(np.int32)), pa.array(keys)],
                                                 ["anchor", "content", "doc_id", "at", "key"])
    return of_batches


def _grouped(segments: DataFrame, length: int) -> DataFrame:
    """The same spans as :func:`_indexed`, for anchors with any number of segments."""
    windows = segments.mapInArrow(_single_windows(length), "anchor long, content long, doc_id long, at int, key long")
    earliest = windows.groupBy("anchor", "key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    hits = windows.join(earliest.where("least < most").drop("most"), ["anchor", "key"]).where("least < doc_id")
    span = F.struct(F.col("at").alias("from"), (F.col("at") + length).alias("to"))
    return hits.groupBy("anchor", "content").agg(F.collect_list(span).alias("spans"))


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, spans)``: words ``[from, to)`` of each document that an earlier document holds."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    segments = saved(texts.mapInArrow(_segments(length), "doc_id long, anchor long, content long, start int, windows int"),
                     "segments")
    shared = (segments.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("anchor"))
    segments = saved(segments.join(shared, "anchor"), "shared-segments")
    contents = saved(segments.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first")),
                     "contents")
    variants = contents.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = (contents.join(variants, "anchor").select("anchor", "content", "variants", "first.*"))
    asked = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("wanted"))
    words = (texts.join(asked, "doc_id").mapInArrow(_words_of(length), "anchor long, content long, doc_id long, words array<long>")
             .join(variants, "anchor"))
    words = saved(words, "segment-words")
    small = words.where(F.col("variants") <= MAX_SEGMENTS)
    total = small.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = total // SHARD_WORDS + 1
    found = (small.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
             .applyInPandas(_indexed(length), SPANS))
    found = found.union(_grouped(words.where(F.col("variants") > MAX_SEGMENTS), length))
    found = saved(found.where(F.size("spans") > 0), "repeats")
    placed = segments.join(contents.select("anchor", "content", F.col("first.doc_id").alias("holder")), ["anchor", "content"])
    whole = placed.where("doc_id > holder").select(
        "doc_id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + length - 1).alias("to"))
    part = placed.where("doc_id = holder").join(found, ["anchor", "content"]).select(
        "doc_id", "start", F.explode("spans").alias("span")).select(
        "doc_id", (F.col("start") + F.col("span.from")).alias("from"), (F.col("start") + F.col("span.to")).alias("to"))
    return whole.union(part).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blanks = {c: " " for c in SEPARATORS}
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("_spans")):
            words = [w for w in (text.as_py() or "").translate(blanks).split(" ") if w]
            keep = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                keep[span["from"]: span["to"]] = False
            left = words if keep.all() else [w for w, k in zip(words, keep) if k]
            texts.append(" ".join(left))
            counts.append(len(words))
            removed.append(len(words) - len(left))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_spans"}
        columns["text"] = pa.array(texts, batch.schema.field("text").type)
        yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop every word that lies in a window of ``length`` words which an earlier document also holds.

    Returns the columns of ``docs`` with ``text`` as the kept words joined by
    single spaces, plus ``n_words`` (before) and ``n_removed``.  Windows are
    judged on the input.  Null text has no words and comes back empty.  Rows
    that repeat an id count as one document; documents without an id stay whole
    and take nothing from others.
    """
    docs = docs.drop("n_words", "n_removed")
    spans = repeated_spans(docs, length).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").select(*docs.columns, "_spans")
    return joined.mapInArrow(_cut, with_longs(docs, "n_words", "n_removed"))
