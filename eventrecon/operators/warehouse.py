"""Warehouse-side operators: delivered events, lookback bounds and alignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivered_events(warehouse: DataFrame, since: dt.date, event: str, key: str = "payment_account_id",
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """``(datetime, key, *extra)`` of rows of one event type with a positive key since a date.

    No upper bound on ``date``; duplicates stay.  All three predicates reach the
    Parquet scan.
    """
    return warehouse.where(
        (F.col("date") >= F.lit(since)) & (F.col("event") == F.lit(event)) & (F.col(key) > 0)
    ).select("datetime", key, *extra)


def align_to_log_start(delivered: DataFrame, window: DataFrame) -> DataFrame:
    """Drop delivered rows older than the window's earliest timestamp.

    The bound is a scalar subquery over the window, inclusive with no tolerance;
    an empty window (null bound) keeps nothing.
    """
    bound = window.agg(F.min("timestamp")).scalar()
    return delivered.where(F.col("datetime") >= bound)


def lookback_date(runs: DataFrame) -> DataFrame:
    """Window start and first warehouse date of each scheduled run."""
    start = F.col("as_of") - F.make_dt_interval(hours=F.col("hours"))
    return runs.select("run_id", start.alias("window_start"), F.to_date(start).alias("since_date"))


def latest_client(warehouse: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """``(key, platform, app_version)`` of each positive key's latest row, of any event.

    The latest row is the one with the greatest ``datetime``, then
    ``inserted_at``; null times count as oldest.  One aggregation by key, whose
    partial step leaves one row per key and task before the shuffle, so a key
    holding a large share of the rows sends one row from each task.
    """
    latest = F.max(F.struct("datetime", "inserted_at", "platform", "app_version")).alias("_latest")
    return (
        warehouse.where(F.col(key) > 0)
        .groupBy(key)
        .agg(latest)
        .select(key, F.col("_latest.platform").alias("platform"), F.col("_latest.app_version").alias("app_version"))
    )
