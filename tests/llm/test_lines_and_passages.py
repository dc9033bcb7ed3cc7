import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from eventrecon.llm import repeated_passages as passages
from eventrecon.llm.cuckoo import CuckooFilter
from eventrecon.llm.repeated_lines import index_lines
from eventrecon.llm.repeated_passages import without_repeated_passages


def _lines(index, docs) -> dict:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in index.without_repeated_lines(docs).collect()}


def test_repeated_lines_stay_only_in_the_last_document(docs, made_up):
    assert _lines(index_lines(docs), docs) == plain.without_repeated_lines(made_up)


def test_deleting_documents_restores_the_lines(docs, made_up):
    """After half the documents were inserted and deleted again, results are those of the other half."""
    half, rest = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = index_lines(rest).insert(half)
    assert _lines(index, docs) == plain.without_repeated_lines(made_up)
    left = [(i, text) for i, text in made_up if i % 2]
    assert _lines(index.delete(half), rest) == plain.without_repeated_lines(left)


def test_lines_of_odd_rows(odd_docs):
    found = index_lines(odd_docs, min_docs=2).without_repeated_lines(odd_docs)
    assert found.columns == [*(c for c in odd_docs.columns if c != "n_lines"), "n_lines", "n_dropped"]
    rows = found.orderBy("doc_id", "n_lines", "text").collect()
    assert [(r.doc_id, r.n_lines, r.n_dropped) for r in rows] == [
        (None, 1, 0), (None, 2, 0), (1, 1, 0), (1, 2, 1), (1, 2, 1), (2, 1, 0), (3, 1, 0), (4, 2, 0)]
    assert index_lines(odd_docs.limit(0)).without_repeated_lines(odd_docs.limit(0)).collect() == []


def test_cuckoo_filter_keeps_what_was_added_and_forgets_what_was_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 6000, dtype=np.uint64) * np.uint64(2)
    kept, removed, other = keys[:2000], keys[2000:4000], keys[4000:]
    index = CuckooFilter(capacity=256)
    index.add(kept)
    index.add(removed)
    assert index.contains(kept).all() and index.contains(removed).all() and index.contains(other).mean() < 0.01
    index.remove(removed)
    index = CuckooFilter.from_bytes(index.to_bytes())
    assert index.contains(kept).all() and index.contains(removed).mean() < 0.01


@pytest.mark.parametrize("length", [5, 50])
@pytest.mark.parametrize("most_segments", [2000, 1])
def test_repeated_passages_go_from_all_but_the_first_document(docs, made_up, monkeypatch, length, most_segments):
    monkeypatch.setattr(passages, "MAX_SEGMENTS", most_segments)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(docs, length).collect()}
    assert found == plain.without_repeated_passages(made_up, length)


def test_passages_of_odd_rows(odd_docs):
    found = without_repeated_passages(odd_docs.withColumn("n_removed", F.lit(0)), length=9)
    assert found.columns == [*(c for c in odd_docs.columns if c != "n_words"), "n_words", "n_removed"]
    rows = found.orderBy("doc_id", "n_words", "text").collect()
    assert [(r.doc_id, r.n_words, r.n_removed) for r in rows] == [
        (None, 0, 0), (None, 12, 0), (1, 6, 0), (1, 12, 0), (1, 12, 0), (2, 0, 0), (3, 0, 0), (4, 20, 20)]
    assert without_repeated_passages(odd_docs.limit(0)).collect() == []
