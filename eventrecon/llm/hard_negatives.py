"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Each positive asks for the best negatives within a window that ends at its own
score.  The windows of one anchor overlap, so they are not searched one by one.
The positives' scores cut the scores into disjoint slots; each slot keeps its best few
negatives, in every block of rows and again when blocks are merged.  The best below a
positive are then the best over its slot and all lower ones.

Anchors meet all rows in blocks of bounded size: rows are dealt over parts by
their id, anchors over groups, and every pair of a part and a group is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.llm.tables import saved
from eventrecon.llm.tokens import owner

ROWS_PER_PART = 1 << 15
ANCHORS_PER_GROUP = 1 << 12
# Anchors are multiplied this many at a time, which bounds the matrix of scores.
STEP = 256


def _scaled(scale: float):
    """Whole components, floor(scale * x); rows that have none or whose scores would pass 64 bits are left out."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("vector").is_valid())
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            row = owner(np.append(0, np.cumsum(sizes)))
            values = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
            with np.errstate(over="ignore", invalid="ignore"):
                length = np.bincount(row, values * values, minlength=len(batch))
            good = length < 2.0**62
            values = values[good[row]].astype(np.int64)
            whole = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes[good])).astype(np.int32)), pa.array(values))
            batch = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), whole], ["id", "label", "vector"])
    return of_batches


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    row = owner(bounds)
    out[row, np.arange(bounds[-1]) - bounds[row]] = vectors.flatten().to_numpy()
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its exact scores with all rows."""
    width = max(t.column("vector").combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (anchors, rows))
    a, b = _matrix(anchors.column("vector"), width), _matrix(rows.column("vector"), width).T
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2.0**53:  # sums of such products are exact as floating-point numbers, which multiply faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    for begin in range(0, len(a), STEP):
        block = a[begin: begin + STEP] @ b
        for i, scores in enumerate(block):
            yield begin + i, scores.astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones, those that come first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        return np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
    return np.arange(len(scores))


def _found(anchor: list[np.ndarray], ids: list[np.ndarray], scores: list[np.ndarray], slots: list[np.ndarray]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64))
                     for name, x in (("anchor", anchor), ("id", ids), ("score", scores), ("slot", slots))})


FOUND = "anchor long, id long, score long, slot long"


def _positives(k: int):
    """The best ``k`` rows of each anchor's label, without the anchor."""
    def of_block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        own, ids, out = anchors.column("id").to_numpy(), rows.column("id").to_numpy(), ([], [], [], [])
        for i, scores in _scores(anchors, rows):
            others = np.flatnonzero(ids != own[i])
            best = others[_best(scores[others], k)]
            for column, x in zip(out, (np.full(len(best), own[i]), ids[best], scores[best], np.zeros(len(best)))):
                column.append(x)
        return _found(*out)
    return of_block


def _negatives(k: int, percent: int):
    """The best ``k`` rows of other labels in each slot between an anchor's ``limits`` (its positives' scores, falling)."""
    def of_block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        own, label, limits = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), anchors.column("limits").to_pylist()
        ids, labels, out = rows.column("id").to_numpy(), rows.column("label").to_numpy(), ([], [], [], [])
        for i, scores in _scores(anchors, rows):
            # No window reaches below its share of the lowest score, and only those of scores from 0 hold anything.
            asked = [limit for limit in limits[i] if limit >= 0]
            if not asked:
                continue
            lowest = -(-percent * asked[-1] // 100)
            fitting = np.flatnonzero((scores <= asked[0]) & (scores >= lowest) & (labels != label[i]))
            slot = len(asked) - np.searchsorted(np.array(asked[::-1]), scores[fitting])
            for s in np.unique(slot):
                inside = fitting[slot == s]
                best = inside[_best(scores[inside], k)]
                for column, x in zip(out, (np.full(len(best), own[i]), ids[best], scores[best], np.full(len(best), s))):
                    column.append(x)
        return _found(*out)
    return of_block


def _in_blocks(anchors: DataFrame, rows: DataFrame, groups: int, parts: int, by: list[str], function) -> DataFrame:
    """Apply ``function`` to every block of anchors and rows (that agree in ``by``)."""
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(salt: int, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    left = anchors.withColumn("group", dealt(1, groups)).withColumn("part", every(parts))
    # Anchors are some of the rows; the renamed columns keep both sides apart.
    right = rows.toDF(*rows.columns).withColumn("part", dealt(2, parts)).withColumn("group", every(groups))
    keys = ["group", "part", *by]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(function, FOUND)


def _top(found: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the best rows of other labels at ``percent`` to 100% of the positive's score.

    ``vectors`` needs ``id``, ``label`` and ``vector`` (an array of numbers);
    ``is_anchor`` is a condition on ``id``.  Components become floor(scale * x), and a score is the
    inner product of two rows, exactly.  Higher scores come first, then smaller ids.  An anchor's positives are the
    best ``n_positives`` other rows of its label.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part, nor do vectors so long that their scores could pass 64 bits.
    Where an id repeats, the row with the smallest label and vector stands for it.  Shorter vectors count as ended
    by zeros.
    """
    whole = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").where(
        "id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = saved(whole.mapInArrow(_scaled(scale), "id long, label long, vector array<long>").groupBy("id")
                 .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"), "vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    parts, groups = max(1, -(-n_rows // ROWS_PER_PART)), max(1, -(-n_anchors // ANCHORS_PER_GROUP))
    found = _in_blocks(anchors, rows, groups, parts, ["label"], _positives(n_positives))
    positives = saved(_top(found, n_positives, "anchor").select("anchor", "id", "score", "place"), "positives")
    limits = positives.groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    slots = _top(_in_blocks(anchors.join(limits, "id"), rows, groups, parts, [], _negatives(n_negatives, percent)),
                 n_negatives, "anchor", "slot")
    ranked = slots.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("fall"), "id", "slot"))).alias("best"))
    below = F.slice(F.filter("best", lambda x: x["slot"] >= F.col("place")), 1, n_negatives)
    near = F.filter(below, lambda x: -x["fall"].cast("decimal(38,0)") * 100 >= F.col("score").cast("decimal(38,0)") * percent)
    return positives.join(ranked, "anchor").select("anchor", "id", "score", F.posexplode(near).alias("rank", "negative")).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("score").alias("positive_score"), (-F.col("negative.fall")).alias("negative_score"))
