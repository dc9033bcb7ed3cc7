"""Raw search-API responses: CSV pages stored as bytes, one row per HTTP request.

A response body is headed CSV (``timestamp,source,message``) per RFC 4180:
comma separated, double quotes, doubled quotes inside, line breaks inside
quoted fields, CRLF or LF record ends.  Columns are taken by position whatever
the header says; values are not trimmed; a field that is empty or an NA word
is null.  Invalid UTF-8 bytes become U+FFFD, one per byte.

Splitting a body into records needs a real CSV state machine (quoted line
breaks), which Spark's CSV functions only offer per file or per single record.
Bodies are therefore parsed in Arrow batches with ``mapInPandas``; Spark still
partitions the pages, and everything around the parse (filters, typing,
deduplication, joins) stays in built-in expressions.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrecon.config import NA_WORDS
from eventrecon.functions.times import iso_to_utc

RECORD_FIELDS = ("timestamp", "source", "message")
PAGE_SIZE = 1000

def _record_reader(na_words: tuple[str, ...]):
    """Build the per-body record reader.

    Tasks need only the standard library; the module ships itself to the
    executors by value (``register_pickle_by_value`` below).
    """
    import codecs
    import csv
    import io
    import re

    errors = "eventrecon-byte-replace"
    na = set(na_words)
    # Stands for a lone carriage return while records are split; decoded text never holds it.
    lone_return = "\ud800"

    def replace_each_byte(err):
        return "\ufffd", err.start + 1

    def decode(body):
        try:
            codecs.lookup_error(errors)
        except LookupError:
            codecs.register_error(errors, replace_each_byte)
        return "" if body is None else bytes(body).decode("utf-8", errors=errors)

    def records(body):
        """Data records of one body: (record_no, timestamp, source, message) as written."""
        csv.field_size_limit(2**31 - 1)
        text = re.sub("\r(?!\n)", lone_return, decode(body))
        reader = csv.reader(io.StringIO(text, newline=""), strict=False)
        for i, rec in enumerate(reader):
            if i == 0:
                continue  # the header; names vary between servers, columns go by position
            fields = [f.replace(lone_return, "\r") for f in rec[:3]] + [None] * (3 - len(rec[:3]))
            yield (i, *[None if f is None or f in na else f for f in fields])

    return decode, records


decode_body, body_records = _record_reader(NA_WORDS)

# Code of this module that runs in tasks is shipped to the executors by value,
# so executors need PySpark only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])



def _record_schema(keep: T.StructType) -> T.StructType:
    return T.StructType(
        list(keep.fields)
        + [T.StructField("record_no", T.IntegerType())]
        + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    )


def explode_records(pages: DataFrame, keep: list[str], body: str = "body") -> DataFrame:
    """One row per CSV data record of each page, with the ``keep`` columns of its page."""
    keep_schema = T.StructType([pages.schema[c] for c in keep])
    schema = _record_schema(keep_schema)

    records = body_records

    def parse(batches):
        import pandas as pd

        for pdf in batches:
            out = {c: [] for c in schema.fieldNames()}
            for row in pdf.itertuples(index=False):
                rowd = row._asdict()
                for rec in records(rowd[body]):
                    for c in keep:
                        out[c].append(rowd[c])
                    out["record_no"].append(rec[0])
                    out["timestamp"].append(rec[1])
                    out["source"].append(rec[2])
                    out["message"].append(rec[3])
            if not out["record_no"]:
                continue  # header-only pages; an empty frame would carry no column types
            frame = pd.DataFrame(out, columns=schema.fieldNames())
            frame["record_no"] = frame["record_no"].astype("int32")
            yield frame

    return pages.select(*keep, body).mapInPandas(parse, schema)


def successful(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("http_status") == 200)


def log_csv_scan(pages: DataFrame) -> DataFrame:
    """Raw text records of every successful page, repeated pages included."""
    return explode_records(successful(pages), ["request_id"]).select("request_id", "record_no", *RECORD_FIELDS)


def union_log_batches(pages: DataFrame) -> DataFrame:
    """All records of all successful pages as one three-column text table, no deduplication."""
    return log_csv_scan(pages).select(*RECORD_FIELDS)


def normalize_utc(pages: DataFrame) -> DataFrame:
    """UTC instant of each record's time text and whether it parsed."""
    ts = iso_to_utc("timestamp")
    return log_csv_scan(pages).select("request_id", "record_no", ts.alias("ts"), ts.isNotNull().alias("valid"))


def latest_responses(pages: DataFrame) -> DataFrame:
    """The successful response with the latest ``fetched_at`` for each slice and offset."""
    w = Window.partitionBy("slice_start", "page_offset").orderBy(F.col("fetched_at").desc(), F.col("request_id"))
    return successful(pages).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest_responses(pages: DataFrame) -> DataFrame:
    """The successful response with the earliest ``fetched_at`` for each slice and offset."""
    w = Window.partitionBy("slice_start", "page_offset").orderBy(F.col("fetched_at"), F.col("request_id"))
    return successful(pages).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def typed_records(responses: DataFrame) -> DataFrame:
    """Records of the given responses with the time typed; ``_valid`` flags parsable time."""
    recs = explode_records(responses, ["request_id", "slice_start", "page_offset"])
    ts = iso_to_utc("timestamp")
    return recs.select(
        "request_id", "record_no", "slice_start", "page_offset",
        F.col("timestamp").alias("timestamp_text"), ts.alias("timestamp"), "source", "message",
    )


def ingest_export_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed log rows, quarantined records) from the latest successful response per page.

    Quarantine keeps the request id, record number and the time text that did
    not parse.
    """
    recs = typed_records(latest_responses(pages))
    good = recs.where(F.col("timestamp").isNotNull()).select(
        "timestamp", "source", "message", "slice_start", "page_offset"
    )
    bad = recs.where(F.col("timestamp").isNull()).select(
        "request_id", "record_no", "timestamp_text", "source", "message"
    )
    return good, bad


def record_counts(pages: DataFrame) -> DataFrame:
    """Number of data records in each page body (header excluded), with its page columns."""
    recs = explode_records(pages, ["request_id"]).groupBy("request_id").agg(F.count(F.lit(1)).alias("records"))
    return pages.drop("body").join(recs, "request_id", "left").fillna({"records": 0})


def export_slice_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Whether each searched slice was read from offset 0 to a short last page.

    Per slice: pages with a successful response, their records, failed and
    re-fetched requests, and ``complete`` when offsets run 0, size, 2*size, ...
    with every page full except a short last one.
    """
    counted = record_counts(latest_responses(pages))
    ok = F.col("http_status") == 200
    all_stats = pages.groupBy("slice_start").agg(
        F.count(F.when(~ok, 1)).cast("int").alias("failed_requests"),
        F.count(F.when(ok, 1)).alias("_ok_rows"),
    )
    w = Window.partitionBy("slice_start").orderBy("page_offset")
    ordered = counted.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_last", F.row_number().over(w.orderBy(F.col("page_offset").desc())) == 1
    )
    good_page = (F.col("page_offset") == F.col("_i") * page_size) & F.when(
        F.col("_last"), F.col("records") < page_size
    ).otherwise(F.col("records") == page_size)
    per_slice = ordered.groupBy("slice_start").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("records").cast("long").alias("records"),
        F.bool_and(good_page).alias("complete"),
    )
    return all_stats.join(per_slice, "slice_start", "left").select(
        "slice_start",
        F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "failed_requests",
        (F.col("_ok_rows") - F.coalesce("pages", F.lit(0))).cast("int").alias("refetched"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )
