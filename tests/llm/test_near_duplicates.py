import numpy as np
import plain
import pyarrow as pa
import pytest

from eventrecon.llm import near_duplicates as module
from eventrecon.llm.components import components
from eventrecon.llm.near_duplicates import near_duplicates, shingle_sets, without_near_duplicates
from eventrecon.llm.tokens import blocks


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_comparing_all_pairs(docs, made_up, width):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width).collect()}
    assert found == plain.near_duplicates(made_up, width, 80)


def test_pairs_are_compared_when_pivots_stall(spark, monkeypatch):
    """Many texts share a bucket with the first one, but only some are near copies of each other."""
    import random

    rng = random.Random(3)
    bases = [plain.prose(rng, 120) for _ in range(3)]
    rows = [(i, plain.edited(rng, bases[i % 3], 0.02)) for i in range(60)]
    monkeypatch.setattr(module, "PIVOTS", 1)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert found == plain.near_duplicates(rows, 2, 80)


def test_shingle_sets_count_distinct_word_runs():
    texts = ["a b a b", "A B", "one", "", None, " \t\n"]
    sets = [shingle_sets(block, 2) for block in blocks(pa.array(texts))]
    assert np.diff(sets[0][1]).tolist() == [len(plain.shingles(t, 2)) for t in texts]


def test_parities_differ_in_at_most_the_shingles_that_differ():
    base = "the quick brown fox jumps over the lazy dog while seven tired cats look on from a low wall"
    texts = [base, base.replace("fox", "hare"), base.replace("seven tired", "some"), "", "other words"]
    (hashes, bounds), = (shingle_sets(block, 2) for block in blocks(pa.array(texts)))
    sets = [set(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    bits = np.unpackbits(module._parities(hashes, np.diff(bounds)).view(np.uint8)).reshape(len(texts), module.PARITY_BITS)
    for one, x in zip(sets, bits):
        for other, y in zip(sets, bits):
            differing = int((x != y).sum())
            assert differing <= len(one ^ other) and (differing - len(one ^ other)) % 2 == 0


def test_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs, 2).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    kept = without_near_duplicates(odd_docs, 2)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 2, 3, 4] and ids.count(None) == 2


def test_empty_table(docs):
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_reach_the_smallest_id_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 99), (99, 100), (7, 7), (None, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {99: 99, 100: 99}
