"""Hard negatives against sorting all scores of an anchor."""

import math

import numpy as np
from pyspark.sql import functions as F

from eventrecon.llm import hard_negatives as H

SCHEMA = "id long, label int, vector array<double>"


def plain(rows, anchor, percent=80, k=5, scale=256):
    best = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(scale * x) for x in vector]
            best[i] = min(best.get(i, row), row)
    out = []
    for a in filter(anchor, best):
        def score(i):
            return sum(x * y for x, y in zip(best[i][1], best[a][1]))
        order = sorted((i for i in best if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in order if best[i][0] == best[a][0]][:k]:
            near = [i for i in order if best[i][0] != best[a][0] and percent * score(p) <= 100 * score(i) <= 100 * score(p)]
            out += [(a, p, rank, n, score(p), score(n)) for rank, n in enumerate(near[:k], 1)]
    return sorted(out)


def mined(spark, rows, **more):
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, **more)
    return sorted(tuple(r) for r in found.collect())


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    """Small blocks, so that results of several are merged; many rows share a vector and so tie."""
    monkeypatch.setattr(H, "ROWS_PER_PART", 70)
    monkeypatch.setattr(H, "ANCHORS_PER_GROUP", 9)
    choose = np.random.default_rng(8)
    rows = [(i, int(choose.integers(3)), (choose.normal(size=4) + [2, 0, 0, 0]).round(1).tolist()) for i in range(300)]
    rows += [(i, i % 3, [2.0, 0.5, 0.0, 0.0]) for i in range(300, 400)]
    nan, inf = float("nan"), float("inf")
    rows += [(500, None, [1.0] * 4), (510, 1, None), (520, 1, [1.0, None, 1.0, 1.0]), (530, 1, [nan, 1.0, 1.0, 1.0]),
             (540, 1, [inf, 1.0, 1.0, 1.0]), (None, 1, [1.0] * 4), (550, 1, []), (560, 2, [3.0]), (570, 0, [-1.0] * 4),
             rows[10], (20, 0, [1.0] * 4)]
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and mined(spark, rows) == want


def test_scores_beyond_floating_point(spark):
    rows = [(i, i % 2, [float(2**22 + i), float(2**21 - 3 * i)]) for i in range(40)] + [(40, 0, [1e30, 1.0])]
    assert mined(spark, rows) == plain(rows[:-1], lambda i: i % 10 == 0) != []


def test_nothing_to_mine(spark):
    assert mined(spark, []) == mined(spark, [(10, 1, [1.0])]) == mined(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []
