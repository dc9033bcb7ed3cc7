"""Reconciliation from raw search-API exports, and their comparison with the log table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.config import ReconcileParams
from eventrecon.operators import logs as L
from eventrecon.operators.intervals import join_intervals
from eventrecon.plans.reconcile import Reconciliation
from eventrecon.sources import export_pages as X


def export_window(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(window rows, quarantined records) from the latest successful response of each page.

    The search already applied stream, phrase and time range, so every typed
    record is a window row.
    """
    good, bad = X.ingest_export_pages(pages)
    window = good.select(
        F.lit(None).cast("string").alias("message_id"), "timestamp", "source",
        F.lit(None).cast("string").alias("stream_id"), "message",
    )
    return window, bad


def reconcile_from_exports(pages: DataFrame, warehouse: DataFrame, params: ReconcileParams) -> tuple[Reconciliation, DataFrame]:
    window, quarantine = export_window(pages)
    return Reconciliation(None, warehouse, params, window=window), quarantine


SLICE = ["slice_start", "slice_end"]


def audit_exports(pages: DataFrame, logs: DataFrame, streams, phrase: str, out_dir: str,
                  width: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Compare what each search slice returned with the log rows of its time.

    Per slice: the numbers of different messages ``logged`` and ``exported``, and
    of those that only one side has (``not_exported``, ``not_logged``).  Failed
    responses export nothing; pages fetched twice and redelivered log rows
    change nothing.  The log rows whose message the slice lacks are written to
    ``out_dir/not_exported``.

    The two sides meet as SHA-256 digests, so long messages are not shuffled;
    only the rows to be written are looked up again.  ``width`` is the usual
    length of a slice (see :func:`join_intervals`).
    """
    spark = pages.sparkSession
    slices = pages.select(*SLICE).distinct()
    first, last = slices.agg(F.min("slice_start")).scalar(), slices.agg(F.max("slice_end")).scalar()
    rows = L.filter_phrase(L.filter_streams(logs, streams), phrase).where(F.col("timestamp").between(first, last))
    rows = rows.select("message_id", "timestamp", "source", "message", F.unhex(F.sha2("message", 256)).alias("digest"))
    in_slice = join_intervals(rows, slices, "timestamp", *SLICE, width)
    records = X.explode_records(X.successful(pages), SLICE).where(F.col("message").isNotNull())
    sides = in_slice.select(*SLICE, "digest", F.lit(True).alias("logged"), F.lit(False).alias("exported")).unionByName(
        records.select(*SLICE, F.unhex(F.sha2("message", 256)).alias("digest"), F.lit(False).alias("logged"),
                       F.lit(True).alias("exported")))
    compared = sides.groupBy(*SLICE, "digest").agg(*[F.bool_or(c).alias(c) for c in ("logged", "exported")])
    compared.write.mode("overwrite").parquet(f"{out_dir}/messages")
    compared = spark.read.schema(compared.schema).parquet(f"{out_dir}/messages")
    lacking = compared.where("logged and not exported").select(*SLICE, "digest")
    in_slice.join(lacking, [*SLICE, "digest"], "left_semi").drop("digest").distinct().write.mode("overwrite").parquet(
        f"{out_dir}/not_exported")
    counts = compared.groupBy(*SLICE).agg(*[F.count_if(F.expr(test)).alias(name) for name, test in (
        ("logged", "logged"), ("exported", "exported"), ("not_exported", "logged and not exported"),
        ("not_logged", "exported and not logged"))])
    return slices.join(counts, SLICE, "left").fillna(0)
