"""Line deduplication across documents with a reversible index.

The index keeps, exactly, which documents hold which long lines.  From that
follow the repeated lines: those found in at least ``min_docs`` documents.
Sharded cuckoo filters hold the keys of the repeated lines.  While documents
are filtered, the filters rule out nearly all of their lines inside the scan,
and only the rest is looked up in the exact table.  Inserting or deleting
documents touches only the lines they hold, and deleting what was inserted
restores the former state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.cuckoo import CuckooFilter
from eventrecon.llm.tables import saved, with_longs

SPACE = " \t\n\x0b\x0c\r"
SHARDS = 64
# Filters above this total size are not sent to the executors; lines are then looked up exactly.
MAX_FILTER_BYTES = 64 << 20


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case; none if it is short."""
    line = line.strip(SPACE)
    if len(line) < min_chars:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest()


def _long_lines(min_chars: int, filters: dict[int, bytes] | None = None):
    """Distinct keys of the long lines of each document, or of those the filters let through."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {k: CuckooFilter.from_bytes(v) for k, v in (filters or {}).items()}
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(found)
                keys += found
            if filters is not None and keys:
                codes = np.frombuffer(b"".join(keys), np.uint64)[::2]
                keep = np.zeros(len(codes), bool)
                shard = codes % np.uint64(SHARDS)
                for k in np.unique(shard):
                    if int(k) in shards:
                        mine = shard == k
                        keep[mine] = shards[int(k)].contains(codes[mine] // np.uint64(SHARDS) * np.uint64(0x9E3779B97F4A7C15))
                ids = [x for x, y in zip(ids, keep) if y]
                keys = [x for x, y in zip(keys, keep) if y]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])
    return of_batches


def _updated_filter(changes: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    if not len(changes):
        return old[["shard", "filter"]]
    codes = np.frombuffer(b"".join(changes["key"]), np.uint64)[::2]
    keys = codes // np.uint64(SHARDS) * np.uint64(0x9E3779B97F4A7C15)
    added = changes["added"].to_numpy(bool)
    current = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter(capacity=max(256, added.sum()))
    current.remove(keys[~added])
    current.add(keys[added])
    return pd.DataFrame({"shard": [changes["shard"].iloc[0]], "filter": [current.to_bytes()]})


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which long lines, and filters over the repeated ones.

    ``references(key, doc_id, copies)`` is a log: 1 for an insertion, -1 for a
    deletion.  ``repeated(key, last_doc)`` holds the lines found in at least
    ``min_docs`` documents and the largest id among them.
    """

    references: DataFrame | None = None
    repeated: DataFrame | None = None
    filters: DataFrame | None = None
    min_docs: int = 3
    min_chars: int = 20

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents; a document inserted twice must be deleted twice."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Take back documents inserted before, given with their texts."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, copies: int) -> LineIndex:
        keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        delta = saved(keyed.mapInArrow(_long_lines(self.min_chars), "key binary, doc_id long")
                      .distinct().withColumn("copies", F.lit(copies)), "references")
        if self.references is None:
            references = affected = delta
        else:
            references = self.references.union(delta)
            touched = delta.select("key").distinct()
            affected = references.join(touched, "key", "left_semi")
        held = affected.groupBy("key", "doc_id").agg(F.sum("copies").alias("copies")).where("copies > 0")
        now = (held.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
               .where(F.col("n") >= self.min_docs).select("key", "last_doc"))
        if self.repeated is None:
            repeated = saved(now, "repeated-lines")
            changes = repeated.select("key", F.lit(True).alias("added"))
        else:
            repeated = saved(self.repeated.join(touched, "key", "left_anti").union(now), "repeated-lines")
            changes = (repeated.join(self.repeated, "key", "left_anti").select("key", F.lit(True).alias("added"))
                       .union(self.repeated.join(repeated, "key", "left_anti").select("key", F.lit(False))))
        return replace(self, references=references, repeated=repeated, filters=self._refiltered(changes))

    def _refiltered(self, changes: DataFrame) -> DataFrame:
        schema = "shard long, filter binary"
        old = self.filters if self.filters is not None else changes.sparkSession.createDataFrame([], schema)
        # The first eight bytes of a key, as a little-endian number, decide its shard: its lowest bits.
        low_byte = F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("long")
        sharded = changes.withColumn("shard", low_byte % SHARDS)
        return saved(sharded.groupBy("shard").cogroup(old.groupBy("shard"))
                     .applyInPandas(_updated_filter, schema), "line-filters")

    def without_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines everywhere but in the largest document id that holds them.

        Returns the columns of ``docs`` with the shortened ``text``, plus
        ``n_lines`` (before dropping) and ``n_dropped``.  Null text counts as
        one empty line and comes back empty; documents without an id stay whole.
        """
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        filters = {r.shard: bytes(r["filter"]) for r in self.filters.collect()} if size <= MAX_FILTER_BYTES else None
        keyed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        maybe = keyed.mapInArrow(_long_lines(self.min_chars, filters), "key binary, doc_id long")
        drops = (maybe.join(self.repeated, "key").where("doc_id <> last_doc")
                 .groupBy("doc_id").agg(F.collect_set("key").alias("_drop")))
        docs = docs.drop("n_lines", "n_dropped")
        joined = docs.join(drops.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").drop("_id")
        return joined.select(*docs.columns, "_drop").mapInArrow(
            _shortened(self.min_chars), with_longs(docs, "n_lines", "n_dropped"))


def _shortened(min_chars: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("_drop")):
                text, drop = text.as_py() or "", set(drop.as_py() or ())
                parts = text.split("\n")
                kept = [x for x in parts if line_key(x, min_chars) not in drop] if drop else parts
                texts.append("\n".join(kept) if drop else text)
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "_drop"}
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(lines, pa.int64()),
                                                        "n_dropped": pa.array(dropped, pa.int64())})
    return of_batches


def index_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
    """An index over ``docs``; an empty table gives an empty index."""
    return LineIndex(min_docs=min_docs, min_chars=min_chars).insert(docs)
