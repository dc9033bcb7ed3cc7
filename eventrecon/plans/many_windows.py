"""Reports that reconcile many windows in one job (see ``operators.windows``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrecon.operators import logs as L
from eventrecon.operators import windows as WN
from eventrecon.operators.intervals import join_intervals


def _window_rows(logs: DataFrame, streams, phrase: str, key: str) -> DataFrame:
    rows = L.filter_phrase(L.filter_streams(logs, streams), phrase)
    return L.with_key(rows.select("timestamp", "source", "message"), key).drop("message")


def sliding_window_losses(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, streams,
                          first_end: dt.datetime, last_end: dt.datetime, step: dt.timedelta,
                          hours: int, phrase: str, event: str, key: str = "payment_account_id") -> DataFrame:
    """Loss report of every window ``[end - hours, end]`` with ends every ``step``.

    Each window's warehouse date bound is the UTC date of its start and its
    alignment bound the earliest row of that window.
    """
    length = dt.timedelta(hours=hours)
    rows = _window_rows(logs, streams, phrase, key)
    tagged = WN.tag_periodic_windows(rows, step, length, first_end, last_end, out="as_of")
    ends = spark.range(0, int((last_end - first_end) / step) + 1).select(
        (F.lit(first_end) + F.make_dt_interval(secs=F.col("id") * int(step.total_seconds()))).alias("as_of")
    )
    params = ends.select(
        "as_of",
        F.to_date(F.col("as_of") - F.make_dt_interval(hours=F.lit(hours))).alias("since_date"),
        F.lit(event).alias("event"),
    )
    since = (first_end - length).astimezone(dt.timezone.utc).date()
    return WN.window_losses(tagged, params, warehouse, ["as_of"], key, [event], since)


def lookback_sensitivity(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, streams,
                         as_of: dt.datetime, hours: list[int], phrase: str, event: str,
                         key: str = "payment_account_id") -> DataFrame:
    """Loss report of the same run for several lookback lengths."""
    rows = _window_rows(logs, streams, phrase, key)
    tagged = WN.tag_lookbacks(rows, as_of, hours)
    params = spark.createDataFrame([(int(h),) for h in hours], "hours int").select(
        "hours",
        F.to_date(F.lit(as_of) - F.make_dt_interval(hours=F.col("hours"))).alias("since_date"),
        F.lit(event).alias("event"),
    )
    since = (as_of - dt.timedelta(hours=max(hours))).astimezone(dt.timezone.utc).date()
    return WN.window_losses(tagged, params, warehouse, ["hours"], key, [event], since)


def scheduled_run_windows(logs: DataFrame, runs: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Log rows tagged with every scheduled run whose window holds them.

    Rows and runs are joined on stream and day, then the exact bounds and the
    phrase are checked, so a row never meets the runs of other days.  The span of all runs and their streams
    narrow the log scan.  Runs with ``max_rows`` keep only their newest rows.
    """
    start = F.col("as_of") - F.make_dt_interval(hours=F.col("hours"))
    run_streams = runs.select("run_id", F.explode(F.array_distinct("stream_ids")).alias("stream_id"),
                              start.alias("window_start"), "as_of", "phrase", "max_rows")
    first, last = runs.agg(F.min(start), F.max("as_of")).first()
    ids = [r.stream_id for r in run_streams.select("stream_id").distinct().limit(L.MAX_INLINE_STREAMS + 1).collect()]
    logs = logs.where(F.col("timestamp").between(F.lit(first), F.lit(last)))
    if len(ids) <= L.MAX_INLINE_STREAMS:
        logs = logs.where(F.col("stream_id").isin(ids))
    rows = join_intervals(logs.select("stream_id", "timestamp", "source", "message"), run_streams, "timestamp",
                          "window_start", "as_of", dt.timedelta(days=1), on=["stream_id"], end_included=True)
    rows = rows.where(F.col("message").contains(F.col("phrase")))
    rows = WN.cap_per_window(rows, ["run_id"], "max_rows")
    return L.with_key(rows.select("run_id", "timestamp", "source", "message"), key).drop("message")


def scheduled_run_params(runs: DataFrame) -> DataFrame:
    start = F.col("as_of") - F.make_dt_interval(hours=F.col("hours"))
    return runs.select("run_id", F.to_date(start).alias("since_date"), "event")


# Runs naming more distinct events than this read the warehouse without an event filter.
MAX_PUSHED_EVENTS = 1000


def scheduled_run_scan_filters(runs: DataFrame) -> tuple[list[str] | None, dt.date | None]:
    """Events and earliest date bound of all runs, to narrow the warehouse scan.

    Each run still applies its own event and date; these only let the scan skip
    rows no run can use.  The run table is a schedule, read here once.
    """
    start = F.col("as_of") - F.make_dt_interval(hours=F.col("hours"))
    events = [r.event for r in runs.select("event").distinct().limit(MAX_PUSHED_EVENTS + 1).collect()]
    since = runs.agg(F.min(F.to_date(start))).first()[0]
    return (events if len(events) <= MAX_PUSHED_EVENTS else None), since


def reconcile_scheduled_runs(logs: DataFrame, warehouse: DataFrame, runs: DataFrame,
                             key: str = "payment_account_id") -> DataFrame:
    """Lost accounts per scheduled run and node, every run with its own parameters."""
    tagged = scheduled_run_windows(logs, runs, key)
    events, since = scheduled_run_scan_filters(runs)
    return WN.window_losses(tagged, scheduled_run_params(runs), warehouse, ["run_id"], key, events, since)


def daily_windows(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, streams,
                  days: list[dt.date], phrase: str, event: str, key: str = "payment_account_id") -> DataFrame:
    """Loss report per UTC day d: window ``[d, d + 1 day]``, warehouse dates from d."""
    first = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    last = dt.datetime.combine(max(days), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    out = sliding_window_losses(spark, logs, warehouse, streams, first, last, dt.timedelta(days=1), 24,
                                phrase, event, key)
    out = out.withColumn("day", F.date_sub(F.to_date("as_of"), 1)).drop("as_of")
    wanted = F.col("day").isin(list(days))
    return out.where(wanted).select("day", "source", "lost_accounts")


def periodic_loss_rates(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, streams,
                        first_start: dt.datetime, last_start: dt.datetime, step: dt.timedelta,
                        phrase: str, event: str, key: str = "payment_account_id") -> DataFrame:
    """Logged and lost distinct accounts per window and node, and the lost share.

    Windows are ``[start, start + step]`` for starts every ``step`` from
    ``first_start`` to ``last_start``; each window's warehouse date bound is
    the UTC date of its start.  Every node that logged a row in a window is
    listed, with 0 lost accounts when nothing was lost.
    """
    step_secs = int(step.total_seconds())
    tagged = WN.tag_periodic_windows(_window_rows(logs, streams, phrase, key), step, step,
                                     first_start + step, last_start + step, out="_wend")
    tagged = tagged.withColumn("start", F.col("_wend") - F.make_dt_interval(secs=F.lit(step_secs))).drop("_wend")
    params = tagged.select("start").distinct().select(
        "start", F.to_date("start").alias("since_date"), F.lit(event).alias("event"),
    )
    since = first_start.astimezone(dt.timezone.utc).date()
    lost = WN.window_losses(tagged, params, warehouse, ["start"], key, [event], since)
    logged = tagged.where(F.col("source").isNotNull()).groupBy("start", "source").agg(
        F.count_distinct(key).alias("logged_accounts")
    )
    out = logged.join(lost, ["start", "source"], "left").withColumn(
        "lost_accounts", F.coalesce("lost_accounts", F.lit(0)).cast("long")
    )
    rate = F.when(F.col("logged_accounts") > 0, F.col("lost_accounts") / F.col("logged_accounts"))
    return out.select("start", "source", "logged_accounts", "lost_accounts", rate.alias("loss_rate"))


def daily_loss_rates(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, streams,
                     days: list[dt.date], phrase: str, event: str, key: str = "payment_account_id") -> DataFrame:
    """Logged and lost distinct accounts per UTC day and node, and the lost share.

    Day d's window is ``[d, d + 1 day]`` with warehouse date bound d, as in the
    daily partitions.
    """
    first = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    last = dt.datetime.combine(max(days), dt.time(), dt.timezone.utc)
    rates = periodic_loss_rates(spark, logs, warehouse, streams, first, last, dt.timedelta(days=1),
                                phrase, event, key)
    return rates.select(F.to_date("start").alias("day"), "source", "logged_accounts", "lost_accounts",
                        "loss_rate").where(F.col("day").isin(list(days)))


def loss_streaks(rates: DataFrame, step: dt.timedelta, min_rate: float, min_logged: int = 1) -> DataFrame:
    """Runs of consecutive windows in which a node lost at least ``min_rate`` of its logged accounts.

    ``rates`` has one row per (start, source) as from :func:`periodic_loss_rates`.
    A window counts when the node logged at least ``min_logged`` accounts and
    lost at least ``min_rate`` of them; a window that does not count, or in
    which the node logged nothing, ends a run.  Consecutive counting windows
    share ``window index - rank within the node``, so runs are groups of that
    difference.  The rates are already one row per node and window, so the
    per-node window holds at most the number of windows in the range.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    flagged = rates.where(
        (F.col("source").isNotNull()) & (F.col("logged_accounts") >= F.lit(min_logged))
        & (F.col("loss_rate") >= F.lit(min_rate))
    )
    index = F.floor(F.unix_micros("start") / F.lit(step_us)).cast("long")
    rank = F.row_number().over(Window.partitionBy("source").orderBy("start"))
    runs = flagged.withColumn("_run", index - rank)
    return runs.groupBy("source", "_run").agg(
        F.min("start").alias("streak_start"),
        (F.max("start") + F.make_dt_interval(secs=F.lit(int(step.total_seconds())))).alias("streak_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("logged_accounts").alias("logged_account_windows"),
        F.sum("lost_accounts").alias("lost_account_windows"),
        F.max("loss_rate").alias("max_loss_rate"),
    ).drop("_run")
