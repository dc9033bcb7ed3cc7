"""Score texts for toxicity with one language model per class.

Both classes follow interpolated Kneser-Ney estimates over pairs of successive
words.  At the upper level, every pair that the class's texts hold has its count,
less a discount.  The freed mass goes to the next level, where a word counts by how
many different words it follows in the class, again less a discount.  The lowest level is
shared by the classes: there a word has its share of all texts that hold it, labelled or not.

A text is judged by the ratio of its likelihoods per word, together with how much
of it stems from words and pairs that clearly belong to the toxic class; a logistic
fit on a sample of the labelled texts turns both into a probability.  All texts
count for the shared backoff, and all labels that are not held out for the classes.

The counts are Spark tables with a row for each word or pair, keyed by 64-bit
hashes, so the model grows with the corpus and words never share counts.  Sorting and
joining all pairs at once takes far more disk than the texts, so keys are handled in
parts, and what one part needed is deleted before the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.key_filters import FILTER_BITS, key_filter, may_hold
from eventrecon.llm.tables import briefly_saved, hash_joins, saved, short_lived_shuffles
from eventrecon.llm.tokens import Block, blocks, list_array, owner

# At most this many words, and as many pairs, count as common; their ratios are sent to every task, 16 bytes each.
# Real texts have far fewer that are so frequent, about 200,000, whatever the size of the corpus.
COMMON = 1 << 22
DISCOUNT = 0.75
BOUNDARY = np.uint64(0x5851F42D4C957F2D)
STRONG = 2.5
# The classifier learns from a quarter of the labelled documents, chosen by hash, but from no more than about this many.
MAX_LABELS = 1_000_000
# Labelled texts are counted by class, and those of the sample that the classifier learns from apart from the others.
LABELS = ("ordinary", "toxic", "sampled_ordinary", "sampled_toxic")
FEATURES = ("ratio", "strong", "excess", "order")
# Up to so many labels (about 80 MB) are sent to every task; with more, the texts are shuffled to them.
MAX_SENT_LABELS = 1 << 21
# The filter of known words and pairs has at least 8 bits for each, up to this size (32 MB); above that it lets more unknown ones through.
MAX_FILTER_BITS = 1 << 28
# Keys are divided in up to so many parts.  More parts need less disk, but read the texts more often.
PARTS = 3
# The keys of each part are joined in so many steps, which need no further look at the texts.
STEPS = 3
# Up to so many pairs of words (about 12 MB) are handled at once.
FEW_PAIRS = 1 << 20


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every lower-cased word and of the word before it, and the word's text.

    The end of a text with words counts as a word, BOUNDARY, which also precedes its first word.
    """
    starts, ends, first = block.words()
    filled = np.flatnonzero(np.diff(first))
    words = np.insert(block.byte_hasher(lower=True)(starts, ends), first[filled + 1], BOUNDARY)
    return words, np.append(BOUNDARY, words[:-1])[: len(words)], np.insert(owner(first), first[filled + 1], filled)


def _pair_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for a pair: the word's, combined with that of the word before it turned by 21 bits."""
    return (before << np.uint64(21) | before >> np.uint64(43)) ^ words


def _pair_key() -> Column:
    """The same from the columns of a table of pairs."""
    return F.shiftleft("before", 21).bitwiseOR(F.shiftrightunsigned("before", 43)).bitwiseXOR(F.col("word"))


def _in_part(keys: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Which keys are in one of ``parts`` parts, told by their first bits."""
    return (keys >> np.uint64(48)) % np.uint64(parts) == part


def _of_part(part: int, parts: int) -> Column:
    """The same for a table with the column ``key``."""
    return F.shiftrightunsigned("key", 48) % parts == part


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    n = len(columns[0])
    return np.flatnonzero(np.append(True, np.logical_or.reduce([x[1:] != x[:-1] for x in columns]))[:n])


def _texts_with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts that hold each word."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            words, _, text = _words(block)
            order = np.argsort(words, kind="stable")
            words = words[order][_starts(words[order], text[order])]
            first = _starts(words)
            yield pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(np.diff(np.append(first, len(words))))], ["key", "n"])


def _pairs(part: int, parts: int):
    """How often each pair of successive words occurs, by label; pairs of one part."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for block in blocks(batch.column("text")):
                words, before, text = _words(block)
                keys = _pair_keys(words, before)
                chosen = np.flatnonzero(_in_part(keys, part, parts))
                order = chosen[np.argsort(keys[chosen])]
                words, before, label = words[order], before[order], labels[block.first + text[order]]
                first = _starts(words, before)
                ends = np.append(first[1:], len(words))
                counts = [np.append(0, np.cumsum(label == k)) for k in range(len(LABELS))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words[first].view(np.int64), before[first].view(np.int64), *[c[ends] - c[first] for c in counts])],
                                                 ["word", "before", *LABELS])
    return of_batches


def _class_pairs(texts: DataFrame, parts: int = 2) -> DataFrame:
    """``(word, before)`` and counts by label of all pairs of successive words in labelled texts."""
    schema = "word long, before long, " + ", ".join(f"{c} long" for c in LABELS)
    return reduce(DataFrame.union, [
        saved(texts.where("label >= 0").mapInArrow(_pairs(part, parts), schema).groupBy("word", "before").agg(*[F.sum(c).alias(c) for c in LABELS]), "class-pairs")
        for part in range(parts)])


def _class_words(words: DataFrame, pairs: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    """The words of ``pairs`` with their number of texts, ``n``, and for each class how many different words
    come before and after them, and how many pairs they begin.

    One aggregation takes the rows of both tables, so that they need not be joined.
    """
    names = ["n", *[f"{c}_{what}" for c in classes for what in ("before", "after", "first")]]

    def counted(table: DataFrame, key: str, **values: Column) -> DataFrame:
        return table.select(F.col(key).alias("key"), *[values.get(name, F.lit(0)).cast("long").alias(name) for name in names])

    # Every word of a text is the second of a pair and the first of another, since the text's end counts as a word.
    rows = [counted(words, "key", n=F.col("n")),
            counted(pairs, "word", **{f"{c}_before": F.col(c) > 0 for c in classes}),
            counted(pairs, "before", **{f"{c}_after": F.col(c) > 0 for c in classes}, **{f"{c}_first": F.col(c) for c in classes})]
    return reduce(DataFrame.union, rows).groupBy("key").agg(*[F.sum(name).alias(name) for name in names]).where(
        sum(F.col(f"{c}_first") for c in classes) > 0)


def _with_counts(pairs: DataFrame, side: str, seen: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """``pairs`` with counts from ``seen`` for one of their words; ``counts`` has those of words that ``seen`` lacks."""
    found = seen.select(F.col("key").alias(side), *[F.col(name).alias(f"its_{name}") for name in counts])
    return pairs.join(found, side, "left").select(*pairs.columns, *[F.coalesce(f"its_{name}", alone).alias(name) for name, alone in counts.items()])


def _evidence(words: DataFrame, pairs: DataFrame, needed: Column, classes: tuple[str, str] = LABELS[:2], seen: DataFrame | None = None) -> tuple[DataFrame, float]:
    """``(key, ratio, order, common)``: how much each word and pair of words speaks for toxic text.

    The log of a text's likelihood ratio is the sum of ``ratio`` and ``order``
    over its words and pairs.  ``ratio`` is what a word says wherever it stands,
    less the ratio of a word that neither class has seen, which is returned too.  For a pair it is 0.
    ``order`` is what its place says: how much a word leaves to the lower level, and what a pair adds.
    Words and pairs are common if they make up so much of the corpus that at most COMMON of each can.
    ``needed`` tells the pairs that the texts to be judged can hold, ``classes`` the columns with the counts of
    ordinary and toxic texts.  ``seen`` is what :func:`_class_words` returns for them, if it is at hand.
    """
    ordinary, toxic = classes
    pairs = pairs.where(F.col(ordinary) + F.col(toxic) > 0)
    seen = (seen or saved(_class_words(words, pairs, classes), "class-words")).where(F.col(f"{ordinary}_first") + F.col(f"{toxic}_first") > 0)
    n_texts = float(words.agg(F.sum("n")).first()[0] or 1)
    totals = seen.agg(F.sum(sum(F.col(f"{c}_first") for c in classes)).alias("pairs"), *[F.sum(f"{c}_before").alias(c) for c in classes],
                      *[F.count_if(F.col(f"{c}_before") > 0).alias(f"{c}_words") for c in classes]).first()
    chance, spread, unseen = {}, {}, {}
    for c in classes:
        # A class without any words follows the shared counts alone, and so does what follows a word that the class lacks.
        total = float(totals[c] or 1)
        unseen[c] = DISCOUNT * totals[f"{c}_words"] / total if totals[c] else 1.0
        chance[c] = F.greatest(F.col(f"{c}_before") - DISCOUNT, F.lit(0.0)) / total + F.col("n") / n_texts * unseen[c]
        spread[c] = F.when(F.col(f"{c}_first") > 0, DISCOUNT * F.col(f"{c}_after") / F.col(f"{c}_first")).otherwise(1.0)
    unknown = float(np.log(unseen[toxic] / unseen[ordinary]))
    alone = seen.select("key", (F.log(chance[toxic] / chance[ordinary]) - unknown).alias("ratio"),
                        F.log(spread[toxic] / spread[ordinary]).alias("order"), (F.col("n") * COMMON >= n_texts).alias("common"))
    # What a class's count adds to a pair's chance, as a multiple of what the lower level gives it.
    # A word that occurs only once, as many do, has the counts of the pair that holds it, and need not be looked up.
    repeated = seen.where((F.col("n") > 1) | (F.col(f"{ordinary}_first") + F.col(f"{toxic}_first") > 1))
    known = _with_counts(pairs.where(needed).select("word", "before", *classes), "word", repeated,
                         {"n": F.lit(1).cast("long"), **{f"{c}_before": F.col(c) for c in classes}})
    known = _with_counts(known, "before", repeated, {f"{c}_after": F.col(c) for c in classes})
    more = {c: F.when(F.col(c) > 0, F.log1p((F.col(c) - DISCOUNT) / (DISCOUNT * F.col(f"{c}_after") * chance[c]))).otherwise(0.0) for c in classes}
    often = (F.col(ordinary) + F.col(toxic)) * COMMON >= float(totals["pairs"] or 0)
    found = alone.union(known.select(_pair_key(), F.lit(0.0), more[toxic] - more[ordinary], often))
    return found.select("key", *[F.col(c).cast("float").alias(c) for c in ("ratio", "order")], "common"), unknown


def _sums() -> list[Column]:
    ratio = F.col("ratio").cast("double")
    return [F.sum(ratio), F.sum((ratio > STRONG).cast("double")), F.sum(F.greatest(ratio - STRONG, F.lit(0.0))), F.sum("order")]


def _measured(part: int, parts: int, sent: Broadcast):
    """Sums over the common words and pairs of each text, and the keys of the others that the filter lets through; keys of one part.

    ``sent`` holds the sorted common keys, their ratios and orders, and the filter.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ratios, orders, bits = sent.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, before, text = _words(block)
                n = np.bincount(text, minlength=block.n)
                found = np.append(words, _pair_keys(words, before))
                chosen = np.flatnonzero(_in_part(found, part, parts))
                found, text = found[chosen].view(np.int64), np.append(text, text)[chosen]
                at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                known = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                ratio = ratios[at[known]].astype(np.float64)
                sums = [np.bincount(text[known], x, minlength=block.n) for x in (ratio, ratio > STRONG, np.maximum(ratio - STRONG, 0), orders[at[known]])]
                other = np.flatnonzero(~known & may_hold(bits, found))
                other = other[np.argsort(text[other], kind="stable")]
                bounds = np.append(0, np.cumsum(np.bincount(text[other], minlength=block.n)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("content").slice(block.first, block.n), pa.array(n),
                     *[pa.array(x.astype(np.float64)) for x in sums], list_array(found[other], bounds)],
                    ["content", "n", *FEATURES, "others"])
    return of_batches


def _sums_of_part(texts: DataFrame, evidence: DataFrame, part: int, parts: int) -> DataFrame:
    """What the words and pairs of one part add to the features, by the hash of the text, over all ``copies`` of it.

    The ratios of common words and pairs, whose number is bounded, travel with
    the tasks; all others are joined to the table.
    """
    schema = "content long, n long, " + ", ".join(f"{name} double" for name in FEATURES) + ", others array<long>"
    n_steps = STEPS if parts > 1 else 1
    with ExitStack() as stack:
        def kept(df: DataFrame, name: str) -> DataFrame:
            return stack.enter_context(briefly_saved(df, name))

        halves = range(2 if parts > 1 else 1)
        evidence = reduce(DataFrame.union, [kept(evidence.where(_of_part(part + parts * i, parts * len(halves))), "toxicity-evidence") for i in halves])
        common = evidence.where("common").toArrow()
        order = np.argsort(common["key"].to_numpy())
        rare = evidence.where("not common")
        bits = key_filter(rare, min(MAX_FILTER_BITS, max(FILTER_BITS, 1 << (8 * rare.count()).bit_length())))
        sent = texts.sparkSession.sparkContext.broadcast((*[common[c].to_numpy()[order] for c in ("key", "ratio", "order")], bits))
        try:
            partly = kept(texts.mapInArrow(_measured(part, parts, sent), schema), "partly-scored")
        finally:
            sent.destroy()
        sums = [partly.select("content", F.lit(1).alias("copies"), "n", *FEATURES)]
        for i in range(n_steps):
            step = _of_part(part + parts * i, parts * n_steps)
            found = partly.select("content", F.explode("others").alias("key")).where(step).join(rare.where(step), "key")
            sums.append(kept(found.groupBy("content").agg(F.lit(0).alias("copies"), F.lit(0).cast("long").alias("n"), *[x.alias(name) for name, x in zip(FEATURES, _sums())]), "rare-sums"))
        return saved(reduce(DataFrame.union, sums).groupBy("content").agg(*[F.sum(c).alias(c) for c in ("copies", "n", *FEATURES)]), "text-sums")


def _features(texts: DataFrame, evidence: DataFrame, unknown: float, parts: int = PARTS) -> DataFrame:
    """``doc_id`` and the features of each text.

    Equal texts have equal features, so these are summed by the texts' hashes.
    What no class has seen is not in ``evidence``; of that, each word adds the ratio ``unknown``.
    """
    texts = texts.withColumn("content", F.xxhash64("text"))
    sums = reduce(DataFrame.union, [_sums_of_part(texts.select("content", "text"), evidence, part, parts) for part in range(parts)])
    # Every part has counted all copies and all words.
    sums = sums.groupBy("content").agg(*[(F.sum(c) / parts).alias(c) for c in ("copies", "n")], *[F.sum(c).alias(c) for c in FEATURES])
    n = F.greatest("n", F.lit(1))
    return texts.select("doc_id", "content").join(sums, "content").select(
        "doc_id", (F.col("ratio") / n + F.when(F.col("n") > 0, unknown).otherwise(0.0)).alias("ratio"), F.log1p(F.col("strong") / F.col("copies")).alias("strong"),
        (F.col("excess") / n).alias("excess"), (F.col("order") / n).alias("order"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights and, last, the constant of a ridge logistic regression; damped Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    shrink = np.diag([penalty] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + w @ shrink @ w / 2)

    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))
        slope = x.T @ (chance - labels) + shrink @ weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + shrink
        step, scale = np.linalg.solve(curve, slope), 1.0
        while loss(weights - scale * step) > loss(weights) and scale > 1e-6:
            scale /= 2
        weights = weights - scale * step
        if np.abs(scale * step).max() < 1e-8:
            break
    return weights


def _learned(texts: DataFrame, labels: DataFrame, max_labels: int) -> tuple[DataFrame, np.ndarray]:
    """The features of all texts, and the weights of the classifier that learned from ``labels``."""
    known = saved(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")), "labels")
    n_labels = known.count()
    share = min(0.25, max_labels / max(1, n_labels))
    if n_labels <= MAX_SENT_LABELS:
        known = F.broadcast(known)
    sampled = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30))
    counted = texts.join(known.withColumn("label", F.col("toxic") + F.when(sampled, 2).otherwise(0)), "doc_id").select("text", "label")
    words = texts.mapInArrow(_texts_with_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = _class_pairs(counted)
    others, every = LABELS[:2], tuple(f"every_{c}" for c in LABELS[:2])
    pairs = pairs.withColumns({e: F.col(c) + F.col(f"sampled_{c}") for e, c in zip(every, others)})
    with briefly_saved(words, "toxicity-words") as words:
        seen = saved(_class_words(words, pairs, others + every), "class-words")
        # The classifier must see its sample as it will see new texts, so the sample is judged by the other texts' counts.
        of_others = _evidence(words, pairs, F.expr("sampled_ordinary + sampled_toxic > 0"), others, seen)
        of_all = _evidence(words, pairs, F.lit(True), every, seen)
    sample = known.where(sampled)
    unbiased = _features(texts.join(sample, "doc_id", "left_semi"), *of_others, parts=1)
    rows = unbiased.join(sample, "doc_id").select(*FEATURES, "toxic").toArrow()
    measured = saved(_features(texts, *of_all, parts=PARTS if pairs.count() > FEW_PAIRS else 1), "toxicity-features")
    return measured, fit_logistic(np.stack([rows[c].to_numpy() for c in FEATURES], 1), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, max_labels: int = MAX_LABELS) -> DataFrame:
    """The chance that each document is toxic.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` holds ``doc_id`` and
    ``toxic`` (0 or 1, null is ignored; of conflicting labels 1 counts).
    ``held_out`` is a condition on ``doc_id``: labels of those documents are
    never used.  Returns ``doc_id, held_out, score, predicted`` for every row.
    Null and empty texts get the score of a text without evidence.  Without
    labels every score is 0.5.
    """
    held = F.coalesce(held_out, F.lit(False))
    with short_lived_shuffles(docs.sparkSession), hash_joins(docs.sparkSession):
        measured, weights = _learned(docs.select("doc_id", "text"), labels.where(~held), max_labels)
    odds = F.lit(float(weights[-1]))
    for name, weight in zip(FEATURES, weights):
        odds = odds + F.col(name) * float(weight)
    score = 1 / (1 + F.exp(-odds))
    return measured.select("doc_id", held.alias("held_out"), score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted"))

