"""The packaged corpus jobs and the pipeline on made-up tables."""

import random

import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventrecon.llm import queries


@pytest.fixture()
def tables(docs, scratch_dir):
    docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"),
                F.length("text").cast("long").alias("n_chars")).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def _by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_digests_equal_plain_results(spark, tables, made_up):
    lines, passages = plain.without_repeated_lines(made_up), plain.without_repeated_passages(made_up, 50)
    assert _by_id(queries.repeated_line_digests(spark, tables)) == {i: (n, m, plain.sha256(text)) for i, (n, m, text) in lines.items()}
    assert _by_id(queries.repeated_passage_digests(spark, tables)) == {i: (n, m, plain.sha256(text)) for i, (n, m, text) in passages.items()}
    tokens = _by_id(queries.token_counts(spark, tables, limit=500))
    assert {i: t[0] for i, t in tokens.items()} == {i: len((text or "").encode()) for i, text in made_up}
    assert {over for _, n, over in tokens.values()} == {True, False} and all((n > 500) == over for _, n, over in tokens.values())


def test_pipeline_keeps_clean_documents_only(spark, scratch_dir):
    choose = random.Random(9)
    texts = [plain.prose(choose, 200, 10**5) for _ in range(40)]
    passage = plain.prose(choose, 30, 10**5)
    notice = "All rights reserved, whatever the text above may say"
    rows = [(i, f"{text}\n{notice}" if i < 5 else text) for i, text in enumerate(texts)]
    rows += [(50, texts[10]), (51, f"{texts[11]} more"), (52, f"{plain.prose(choose, 100, 10**5)} {passage} {plain.prose(choose, 100, 10**5)}"),
             (53, "too short"), (54, None), (55, "again and again and " * 60)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages, left = dict(corpus_pipeline.STAGES), docs
    for name in ("quality rules", "line dedup", "near-duplicate removal", "benchmark decontamination"):
        left = stages[name](spark, left, scratch_dir)
        assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert len(kept.keys() & {10, 50}) == len(kept.keys() & {11, 51}) == 1
    assert kept.keys() - {10, 11, 50, 51} == set(range(40)) - {10, 11}
    assert [i for i, text in kept.items() if notice in text] == [4]
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= kept.keys() and mixed.count() > 0
