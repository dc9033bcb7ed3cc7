"""The packaged corpus jobs: each takes ``(spark, tables_dir)`` and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrecon.llm.archives import read_archives, write_archives
from eventrecon.llm.collocations import collocations
from eventrecon.llm.contamination import find_leaks
from eventrecon.llm.mixing import mix_sources
from eventrecon.llm.near_duplicates import near_duplicates
from eventrecon.llm.personal_data import find_personal_data
from eventrecon.llm.quality import quality_marks
from eventrecon.llm.repeated_lines import index_lines
from eventrecon.llm.repeated_passages import without_repeated_passages
from eventrecon.llm.secret_scan import find_secrets
from eventrecon.llm.tables import documents, read_table
from eventrecon.llm.token_counts import count_tokens
from eventrecon.llm.toxicity import score_toxicity


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicates(documents(spark, tables_dir), width=2, percent=80)


def repeated_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document as repeats, and a digest of what stays."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = index_lines(docs).without_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighted 5, 2, 1 in turn."""
    mixed = mix_sources(documents(spark, tables_dir), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for each document."""
    return quality_marks(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list their records as read back."""
    return read_archives(*write_archives(read_table(spark, tables_dir, "pages"))).drop("payload", "url")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document, and a digest of those of known form."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "n_random")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document, and a digest of the spans of strict form."""
    found = find_personal_data(documents(spark, tables_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents, by checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_toxicity(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), held_out)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark passage found in it."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words dropped from each document because an earlier one holds the same 50 in a row, and a digest of the rest."""
    kept = without_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(documents(spark, tables_dir).select("doc_id", "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language of the documents."""
    return collocations(documents(spark, tables_dir))
