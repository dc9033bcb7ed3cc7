"""Reconciliation of many log windows in one job.

Sliding windows, lookback comparisons, scheduled runs and daily partitions all
reconcile many windows over the same tables.  Instead of one job per window,
log rows are tagged with every window they fall in, and all windows are
reconciled together:

* each window's alignment bound is a grouped ``min(timestamp)``;
* the window side is reduced to one row per (window, key) with its node set;
* the warehouse side is reduced to one row per (key, event, date) with the
  latest event time, which is all that "a delivered row with date >= since and
  datetime >= bound exists" needs;
* one anti join on (key, event) with the per-window bounds as a residual
  condition finds the lost (window, key) pairs.

The tagged input is ``(window columns..., source, key, timestamp)``; the
window table has one row per window with ``since_date`` and ``event``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.operators.logs import page_order
from eventrecon.operators.matching import join_key


def _seconds(c: Column) -> Column:
    return F.unix_micros(c)


def tag_periodic_windows(rows: DataFrame, step: dt.timedelta, length: dt.timedelta,
                         first_end: dt.datetime, last_end: dt.datetime, ts: str = "timestamp",
                         out: str = "as_of") -> DataFrame:
    """Tag rows with every window ``[end - length, end]`` they fall in.

    Window ends lie on multiples of ``step`` since the epoch, from ``first_end``
    to ``last_end``.  A row at time t belongs to the ends in
    ``[ceil(t / step), floor((t + length) / step)]``; rows with the same node,
    key and end range are merged before the windows are generated, keeping
    their earliest time for the alignment bound.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    len_us = int(length.total_seconds() * 1_000_000)
    t = F.unix_micros(F.col(ts))
    first = F.greatest(-F.floor(-t / step_us) * step_us, F.lit(_micros(first_end)))
    last = F.least(F.floor((t + len_us) / step_us) * step_us, F.lit(_micros(last_end)))
    keep = (F.col(ts) >= F.lit(first_end - length)) & (F.col(ts) <= F.lit(last_end))
    cols = [c for c in rows.columns if c != ts]
    reduced = (
        rows.where(keep)
        .withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
        .where(F.col("_first") <= F.col("_last"))
        .groupBy("_first", "_last", *cols)
        .agg(F.min(ts).alias(ts))
    )
    ends = F.sequence(F.col("_first"), F.col("_last"), F.lit(step_us))
    return (
        reduced.select("*", F.explode(ends).alias("_end"))
        .withColumn(out, F.timestamp_micros("_end"))
        .drop("_first", "_last", "_end")
    )


def _micros(t: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (t - epoch) // dt.timedelta(microseconds=1)


def tag_lookbacks(rows: DataFrame, as_of: dt.datetime, hours: list[int], ts: str = "timestamp") -> DataFrame:
    """Tag rows with every lookback ``hours`` whose window ``[as_of - h, as_of]`` holds them."""
    longest = max(hours)
    rows = rows.where(F.col(ts).between(F.lit(as_of - dt.timedelta(hours=longest)), F.lit(as_of)))
    tagged = rows.select("*", F.explode(F.array(*[F.lit(h) for h in sorted(hours)])).alias("hours"))
    start = F.lit(as_of) - F.make_dt_interval(hours=F.col("hours"))
    return tagged.where(F.col(ts) >= start)


def cap_per_window(tagged: DataFrame, windows: list[str], cap_col: str, ts: str = "timestamp") -> DataFrame:
    """Keep, per window, the first ``cap`` rows in page order (newest first) where the window has a cap.

    Rows are counted per minute first.  The minutes before the cap is reached
    stay whole, and rows are ranked only within the minute in which it falls,
    so a window's rows never gather in one task.
    """
    minute = F.date_trunc("minute", ts)
    capped = tagged.where(F.col(cap_col).isNotNull()).withColumn("_minute", minute)
    newer = Window.partitionBy(*windows).orderBy(F.col("_minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    minutes = capped.groupBy(*windows, "_minute", cap_col).agg(F.count(F.lit(1)).alias("_n"))
    minutes = (minutes.withColumn("_left", F.col(cap_col) - F.coalesce(F.sum("_n").over(newer), F.lit(0)))
               .where(F.col("_left") > 0).drop(cap_col))
    placed = capped.join(minutes, [*windows, "_minute"])
    whole = placed.where(F.col("_n") <= F.col("_left"))
    rank = F.row_number().over(Window.partitionBy(*windows, "_minute").orderBy(*page_order()))
    cut = placed.where(F.col("_n") > F.col("_left")).withColumn("_rn", rank).where(F.col("_rn") <= F.col("_left"))
    parts = [part.select(*tagged.columns) for part in (tagged.where(F.col(cap_col).isNull()), whole, cut)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reduced_warehouse(warehouse: DataFrame, key: str, events: list[str] | None = None,
                      since: dt.date | None = None) -> DataFrame:
    """One row per (key, event, date): the latest event time of positive-key rows."""
    cond = F.col(key) > 0
    if events is not None:
        cond = cond & F.col("event").isin(list(events))
    if since is not None:
        cond = cond & (F.col("date") >= F.lit(since))
    return (
        warehouse.where(cond)
        .groupBy(key, "event", "date")
        .agg(F.max("datetime").alias("_latest"))
    )


def window_bounds(tagged: DataFrame, windows: list[str], ts: str = "timestamp") -> DataFrame:
    """Alignment bound of each window: the earliest time among all its rows."""
    return tagged.groupBy(*windows).agg(F.min(ts).alias("_bound"))


def lost_pairs(tagged: DataFrame, window_params: DataFrame, warehouse_reduced: DataFrame,
               windows: list[str], key: str) -> DataFrame:
    """(window, key, node set) for keys with no delivered row in that window's bounds.

    The node set holds the non-null sources that logged the key in the window
    (empty when every such row lacks a source).

    ``window_params`` holds ``windows`` columns, ``since_date`` and ``event``.
    Null and non-positive keys never match; they join on spread stand-in keys.
    """
    # One aggregation feeds both the keys and the bounds, so the window rows are
    # scanned and shuffled once (the second use reuses the same exchange).
    # Rows without a node still decide which keys are lost; they add no node.
    reduced = tagged.groupBy(*windows, key).agg(
        F.collect_set("source").alias("_sources"), F.min("timestamp").alias("_kmin")
    )
    bounds = reduced.groupBy(*windows).agg(F.min("_kmin").alias("_bound"))
    params = window_params.join(bounds, windows)
    per_key = reduced.drop("_kmin").join(params, windows)
    wh = warehouse_reduced.select(
        F.col(key).alias("_wk"), F.col("event").alias("_we"), F.col("date").alias("_wd"), "_latest"
    )
    cond = (
        (F.col("_jk") == F.col("_wk"))
        & (F.col("event") == F.col("_we"))
        & (F.col("_wd") >= F.col("since_date"))
        & (F.col("_latest") >= F.col("_bound"))
    )
    return per_key.withColumn("_jk", join_key(per_key, key)).join(wh, cond, "left_anti").drop("_jk")


def window_losses(tagged: DataFrame, window_params: DataFrame, warehouse: DataFrame, windows: list[str],
                  key: str = "payment_account_id", events: list[str] | None = None,
                  since: dt.date | None = None, out: str = "lost_accounts") -> DataFrame:
    """Distinct lost keys per window and node, for every window at once.

    ``events`` and ``since`` optionally narrow the warehouse scan (they are
    pushed into it); the per-window conditions still decide each match.
    """
    wh = reduced_warehouse(warehouse, key, events, since)
    lost = lost_pairs(tagged, window_params, wh, windows, key)
    return (
        lost.select(*windows, key, F.explode("_sources").alias("source"))
        .groupBy(*windows, "source")
        .agg(F.count(key).alias(out))
    )
