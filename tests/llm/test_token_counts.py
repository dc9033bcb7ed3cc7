"""Token counts equal those of the library for whole texts."""

import os
import random

import pytest
import sentencepiece

from eventrecon.llm.token_counts import count_tokens

PIECES = [" ", "  ", "▁", "▁▁", "\n", "\r", "\t", "a", "the", "Hello", "ing", "Zürich", "<s>", "</s>", "<unk>", "<0x0A>", ".", ",",
          "...", "'s", "(", "$", '"', "é", "日本", "\x00", "　", "\xa0", "😀", "1", "2024"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_the_library(spark, library):
    choose = random.Random(5)
    texts = ["".join(choose.choices(PIECES, k=choose.randint(0, 14))) for _ in range(20_000)]
    texts += [None, "", " ", "x" * 100_000, "Some words, again and again.\n" * 20_000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect()}
    want = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert got == want


def test_other_columns_stay_and_results_replace_theirs(spark):
    docs = spark.createDataFrame([(1, "x", "a b", 7)], "doc_id long, n_tokens string, text string, word long")
    counted = count_tokens(docs)
    assert counted.columns == ["doc_id", "word", "n_bytes", "n_tokens"]
    assert [tuple(r) for r in counted.collect()] == [(1, 7, 3, 2)]
    assert count_tokens(docs.limit(0)).collect() == []
