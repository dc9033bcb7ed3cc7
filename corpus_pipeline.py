"""Prepare a training corpus from the documents table.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns the documents that go on.  Between stages the
documents are written to the shared folder, so a lost executor costs only its
own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrecon.llm.contamination import without_leaks
from eventrecon.llm.mixing import mixed_documents
from eventrecon.llm.near_duplicates import without_near_duplicates
from eventrecon.llm.quality import quality_marks
from eventrecon.llm.repeated_lines import index_lines
from eventrecon.llm.tables import documents, read_table, saved


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_marks(docs).where("kept").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that several of them repeat."""
    shortened = index_lines(docs).without_repeated_lines(docs).select(docs.columns)
    return shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs, width=5, percent=80)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the amounts of the mix, one row for each time one is taken."""
    return mixed_documents(docs, weights=(5, 2, 1), max_epochs=3)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
