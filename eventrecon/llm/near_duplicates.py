"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle space gives two signature values, the smallest
and the largest shingle, so 126 hash evaluations fill a signature of 252
values.  Bands of six values send similar documents to common buckets (two
documents at the similarity bound miss each other with a chance of about three
in a million), and every link is confirmed on the full shingle sets.

Documents with equal shingle sets are first reduced to one representative.
Within a bucket the members are compared with a few pivots at a time, and only
while they are not yet connected to them, so a large group of near copies costs
a few comparisons per member instead of one per pair.

Texts are compared only where two sketches allow the similarity: one bit of each
signature value, and the parities of the shingle counts in 512 bins.  Bins whose
parities differ hold a shingle that only one of the two sets has, so they count
the difference of two short sets almost exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.components import components
from eventrecon.llm.tables import saved
from eventrecon.llm.tokens import Block, blocks, list_array, mix

PERMUTATIONS = 126
BAND_MINIMA = 3
SKETCH_BITS = 252
PARITY_BITS = 512
PIVOTS = 4
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW_MULTIPLIERS = np.random.default_rng(12).integers(0, 1 << 63, 2 * BAND_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, with bounds.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    starts, ends, first = block.words()
    words = block.byte_hasher(lower=True)(starts, ends)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        n = min(width, b - a)
        if n == 0:
            sets.append(words[:0])
            continue
        grams = words[a: b - n + 1]
        for k in range(1, n):
            grams = mix(grams + words[a + k: b - n + 1 + k] * np.uint64(2 * k + 1))
        sets.append(np.unique(grams + np.uint64(n)))
    bounds = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return np.concatenate(sets), bounds


def _parities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, whether each of its bins holds an odd number of shingles, as packed bits."""
    bins = (mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(PARITY_BITS)).astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(len(sizes)) * PARITY_BITS, sizes) + bins, minlength=len(sizes) * PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(width: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK):
                hashes, bounds = shingle_sets(block, width)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                low = np.zeros((PERMUTATIONS, block.n), np.uint64)
                high = np.zeros((PERMUTATIONS, block.n), np.uint64)
                sums = np.zeros((2, block.n), np.uint64)
                if len(filled):
                    at = bounds[:-1][filled]
                    sums[0, filled] = np.add.reduceat(mix(hashes), at)
                    sums[1, filled] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), at)
                    for k, m in enumerate(_MULTIPLIERS):
                        ranked = hashes * m
                        low[k, filled] = np.minimum.reduceat(ranked, at)
                        high[k, filled] = np.maximum.reduceat(ranked, at)
                bands = []
                for j in range(0, PERMUTATIONS, BAND_MINIMA):
                    rows = [low[j + i] for i in range(BAND_MINIMA)]
                    rows += [high[(j + BAND_MINIMA + i) % PERMUTATIONS] for i in range(BAND_MINIMA)]
                    key = np.full(block.n, j + 1, np.uint64)
                    for row, m in zip(rows, _ROW_MULTIPLIERS):
                        key = mix(key + row * m)
                    bands.append(key)
                bits = (np.concatenate([low, high]) >> np.uint64(40)) & np.uint64(1)
                packed = np.packbits(np.pad(bits.astype(np.uint8), ((0, 256 - SKETCH_BITS), (0, 0))), axis=0)
                sketch = np.ascontiguousarray(packed.T).view(np.int64)
                every = np.arange(block.n + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(block.first, block.n),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_a": pa.array(sums[0].view(np.int64)),
                    "set_b": pa.array(sums[1].view(np.int64)),
                    "sketch": list_array(sketch.ravel(), every * sketch.shape[1]),
                    "parities": list_array(_parities(hashes, sizes), every * (PARITY_BITS // 64)),
                    "bands": list_array(np.stack(bands, 1).ravel().view(np.int64), every * len(bands)),
                })
    return of_batches


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint, bit sketches and band keys of each document."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures(width),
        "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, parities array<long>, bands array<long>")


def _similar_sets(width: int, percent: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            others = blocks(batch.column("text_b"), _BLOCK)
            pivots = batch.column("a").to_pylist()
            texts_a = batch.column("text_a")
            known: tuple[object, np.ndarray | None] = (None, None)
            for block in others:
                hashes, bounds = shingle_sets(block, width)
                for i in range(block.n):
                    row = block.first + i
                    text = texts_a[row]
                    if known[1] is None or known[0] != (pivots[row], text):
                        known = ((pivots[row], text), shingle_sets(next(blocks(texts_a.slice(row, 1))), width)[0])
                    mine, other = known[1], hashes[bounds[i]: bounds[i + 1]]
                    common = len(np.intersect1d(mine, other, assume_unique=True))
                    linked[row] = common and 100 * common >= percent * (len(mine) + len(other) - common)
            keep = pa.array(linked)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])
    return of_batches


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    right = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = right.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar_sets(width, percent), "a long, b long")


def _differing(one: str, other: str, sketch: str, bits: int) -> Column:
    """Number of bits in which two sketches differ."""
    words = [F.bit_count(F.col(f"{one}.{sketch}")[i].bitwiseXOR(F.col(f"{other}.{sketch}")[i])) for i in range(-(-bits // 64))]
    return sum(words[1:], words[0])


def _close(one: str, other: str, percent: int) -> Column:
    """Whether the sketches of two documents allow the similarity.

    Two documents of similarity s agree in a signature bit with chance
    (1 + s) / 2; four and a half standard deviations are allowed on top.  Their
    sets differ in at most (1 - s) / (1 + s) of the sum of their sizes, and in no
    fewer shingles than parities.  Where the difference is large, several of its
    shingles meet in a bin; then five standard deviations above the expected
    number of differing parities are allowed.
    """
    miss = (1 - percent / 100) / 2
    signature_bits = int(SKETCH_BITS * miss + 4.5 * (SKETCH_BITS * miss * (1 - miss)) ** 0.5) + 1
    most = (F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")) * F.lit((100 - percent) / (100 + percent)) + F.lit(1e-6)
    fade = F.exp(most * F.lit(-2 / PARITY_BITS))
    spread = F.sqrt(F.greatest(F.lit(0.0), (1 - F.pow(fade, 2)) * (PARITY_BITS / 4) - most * F.pow(fade, 2)))
    parity_bits = F.least(most, (1 - fade) * (PARITY_BITS / 2) + spread * 5 + 1)
    return ((_differing(one, other, "sketch", SKETCH_BITS) <= signature_bits)
            & (_differing(one, other, "parities", PARITY_BITS) <= parity_bits))


def _by_bucket(members: DataFrame, *more: str) -> DataFrame:
    return members.select(F.explode("buckets").alias("bucket"), "id", "component", *more)


def _pivot_pairs(members: DataFrame, first_order: int, percent: int) -> DataFrame:
    """Members paired with a few pivots of their buckets to which they are not connected yet.

    The first pivot is the smallest id and the others follow hashes of the id.
    Of all its buckets' pivots, a member takes the closest in each order.
    """
    orders = [F.xxhash64("id", F.lit(k)) if k else F.col("id") for k in range(first_order, first_order + PIVOTS)]
    placed = _by_bucket(members, "marks")
    pivots = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.array(*[
        F.min(F.struct(order.alias("o"), F.lit(k).alias("k"), F.struct("id", "component", "marks").alias("pivot")))
        for k, order in enumerate(orders)]).alias("pivots")).where("low < high")
    paired = placed.join(pivots, "bucket").select("id", "component", "marks", F.inline("pivots"))
    near = paired.where((F.col("pivot.component") != F.col("component")) & _close("pivot.marks", "marks", percent))
    first = near.groupBy("id", "k").agg(F.min(F.struct(_differing("pivot.marks", "marks", "parities", PARITY_BITS), F.col("pivot.id").alias("a")))["a"].alias("a"))
    return first.select("a", F.col("id").alias("b")).distinct()


def _all_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each pair of members that share a bucket and are not connected, once: in the first bucket they share."""
    placed = _by_bucket(members)
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    full = saved(placed.join(open_buckets, "bucket", "left_semi").select("bucket", "id")
                 .join(members, "id"), "open-members")
    one, other = full.alias("x"), full.alias("y")
    pairs = one.join(other, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") < F.col("y.id"))
                     & (F.col("x.component") != F.col("y.component")) & _close("x.marks", "y.marks", percent)
                     & (F.get(F.array_intersect("x.buckets", "y.buckets"), F.lit(0)) == F.col("x.bucket")))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame | None:
    """``(id, component)`` of bucket members, from confirmed links only.

    ``members(id, buckets, marks)``.  Every two members of a bucket are either
    compared or already connected through others when this returns.  Rounds of
    comparing with a few pivots go on while they link at least one in fifty of the
    members outside their bucket's largest group; what they leave apart is then
    compared in pairs.  A bucket whose members are all connected takes no part in
    later rounds.
    """
    labels, links, rounds, stalled = None, None, 0, False
    current = members.withColumn("component", F.col("id"))
    while True:
        sizes = _by_bucket(current).groupBy("bucket", "component").agg(F.count("*").alias("n"))
        open_buckets = (sizes.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("n").alias("n"),
                                                    (F.sum("n") - F.max("n")).alias("apart"),
                                                    F.sum(F.col("n") * F.col("n")).alias("within"))
                        .where("parts > 1"))
        rows, apart, cross = open_buckets.agg(F.sum("n"), F.sum("apart"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
        if not rows:
            return labels
        last = stalled or cross <= 2 * PIVOTS * rows
        pairs = _all_pairs(current, percent) if last else _pivot_pairs(current, rounds * PIVOTS, percent)
        found = saved(_confirmed(pairs, texts, width, percent), "links")
        n_found = found.count()
        stalled = 50 * n_found < apart
        if n_found:
            labels = components(found if links is None else links.union(found))
            links = labels.select(F.col("component").alias("a"), F.col("id").alias("b"))
        if last:
            return labels
        if n_found:
            current = saved(members.join(labels, "id", "left")
                            .withColumn("component", F.coalesce("component", "id")), "labelled-members")
        rounds += 1


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id, kept`` for every row:
    ``component_id`` is the smallest id reachable through links, and ``kept``
    marks the rows that hold it.  Words are lower-cased (A-Z).

    Null and empty texts have no shingles and link with nothing.  Rows that
    repeat an id are one document.  A row without an id belongs to no group: it
    has no ``component_id`` and is kept.  An empty table gives an empty result.
    """
    marks = saved(signatures(docs, width), "signatures")
    usable = marks.where("doc_id is not null and n_shingles > 0")
    key = ["n_shingles", "set_a", "set_b"]
    classes = saved(usable.groupBy(*key).agg(F.min(F.struct("doc_id", "sketch", "parities", "bands")).alias("one"))
                    .select(*key, "one.*"), "classes")
    placed = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = placed.join(shared, "bucket").groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    traits = classes.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "sketch", "parities").alias("marks"))
    members = saved(buckets.join(traits, "id"), "members")
    texts = saved(docs.select(F.col("doc_id").cast("long"), "text")
                  .join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "candidates")
    labels = _links(members, texts, width, percent)
    groups = classes.select(*key, F.col("doc_id").alias("id"))
    if labels is None:
        groups = groups.withColumn("component", F.col("id"))
    else:
        groups = groups.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return _placed(marks, groups.select(*key, "component"), key)


def _placed(marks: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    found = marks.drop("sketch", "parities", "bands").join(groups, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    Rows that repeat an id leave one row; rows without an id all stay.
    """
    kept = near_duplicates(docs, width, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.select(docs.columns).unionByName(docs.where("doc_id is null"))
