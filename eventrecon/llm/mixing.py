"""Mix document sources to target weights, measured in words.

Every document gets a random key from a hash of its id.  Sorted by that key,
each source is cut where the running sum of its words meets the source's
budget exactly; a budget above the source's size takes whole epochs first.
The running sums are built in two levels, per slice of the key range and then
within each slice, so no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the words of all sources by them.  A target stops at ``max_epochs``
    times its source; what is cut off is shared again by weight.  Going through
    the sources by ascending size per weight, a source is cut exactly when its
    share of what is left exceeds its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighted = weighted.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", left / weight_left)
    free = F.col("level") * F.col("weight") < F.col("most")
    level = F.min(F.when(free, F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(),
                                        F.col("source"), F.col("level").alias("level")))).over(everything)["level"]
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def _taken(rows: DataFrame, weights: Sequence[float], max_epochs: int, seed: int) -> DataFrame:
    """``rows(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``taken``."""
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = saved(rows.withColumns({"key": key, "slice": F.shiftright(key, 64 - SLICE_BITS)}), "sizes")
    slices = saved(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    plan = (slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "slice_size"))
    placed = sized.join(plan.withColumnsRenamed({"source": "s", "slice": "b"}),
                        F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("b")))
    within = (Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select(*rows.columns, "source_size", "target", taken.cast("long").alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; null is a source of its
    own.  Returns one row per row of ``docs``: ``doc_id, source, size,
    source_size, target, taken``.  ``taken`` counts repeats and is at most
    ``max_epochs`` times the size; the document at the cut gives only the words
    up to it.  Reruns agree, except that rows equal in id and size may swap.
    An empty table gives an empty result.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _taken(sizes, weights, max_epochs, seed)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``epoch``, one row for each time a document is taken.

    The document at a source's cut ends there after its last whole word.
    Documents that the mix leaves out, and those without words, give no row.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    repeats = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    taken = _taken(rows, weights, max_epochs, seed).where("taken > 0").withColumn("epoch", F.explode(repeats))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    start = F.concat(F.lit(r"^[\x20\x09-\x0D]*(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){"), words - 1, F.lit(r"}+[^\x20\x09-\x0D]++"))
    text = F.when(words < F.col("size"), F.call_function("regexp_extract", F.col("row.text"), start, F.lit(0))).otherwise(F.col("row.text"))
    return taken.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], "epoch")
