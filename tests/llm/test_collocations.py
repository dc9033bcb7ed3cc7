"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from eventrecon.llm import collocations as C
from eventrecon.llm.collocations import collocations
from eventrecon.llm.key_filters import key_filter

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, least, cover, top, longest=4):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = tuple(w for w in re.split(r"[ \t]+", piece) if w)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(words[i:i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= cover * n[p[i:i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def compared(spark, docs, **more):
    got = collocations(spark.createDataFrame(docs, "text string, lang string"), **more)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(tuple(r) for r in got.collect())


def test_phrases_equal_a_plain_count(spark):
    choose = random.Random(3)
    words = ["New", "york", "city", "is", "big", "ÄB", "äb", "a", "a", "a", "日本"]
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", " \x0b", "! "]
    docs = [("".join(choose.choice(words) + choose.choice(marks) for _ in range(choose.randint(0, 60))),
             choose.choice(["en", "de", None, "und", ""])) for _ in range(400)]
    docs += [(None, "en"), ("", None), ("   ", "de"), ("new york city is " * 5_000, "en")] + [docs[0]] * 30
    for least, top in ((2, 7), (30, 2000)):
        want = plain(docs, least, 80, top)
        assert want and compared(spark, docs, least=least, top=top) == want


def test_nothing_to_count(spark):
    assert compared(spark, []) == [] == compared(spark, [("one, two", "en"), (None, None)], least=1)


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([("b c d", "x", 1, "k")] * 3, "text string, lang string, row long, key string")
    assert [r.phrase for r in collocations(docs, least=3).collect()] == ["b c d"]


def test_places_of_rare_pairs_stay_in_their_task(spark):
    text = "often seen " * 40 + " ".join(f"rare{i}" for i in range(2000))
    batch = pa.RecordBatch.from_pydict({"text": [text], "row": [7], "tongue": [1]})
    counts = pa.Table.from_batches(C._pair_counts([batch])).to_pylist()
    frequent = [(r["key"],) for r in counts if r["n"] >= 30]
    bits = key_filter(spark.createDataFrame(frequent, "key long"))
    places = pa.Table.from_batches(C._pair_places(bits)([batch])).to_pylist()
    assert {k for k, in frequent} <= {r["key"] for r in places}
    assert 79 <= len(places) < 100


def test_only_counts_of_longer_phrases_leave_their_task(spark):
    text = "one two three four. " * 500 + "two three, four one two. " * 100
    batch = pa.RecordBatch.from_pydict({"text": [text, text], "row": [7, 8], "tongue": [1, 1]})
    everything = np.full(1 << 12, 255, np.uint8)
    for filters, want in (([everything], [200, 1000, 1000]), ([everything] * 2, [1000])):
        counts = pa.Table.from_batches(C._phrase_counts(filters)([batch])).to_pylist()
        assert sorted(r["n"] for r in counts) == want
