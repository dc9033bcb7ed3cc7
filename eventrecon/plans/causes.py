"""Jobs that look for the causes of losses.

:func:`explain_losses` gives every missing row of one run a cause,
:func:`losses_by_device` matches by device instead of account, and
:func:`patterns_by_loss` shows what nodes log while they lose events.  Each
writes the rows behind its report to ``out_dir``, a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrecon.functions.messages import message_pattern
from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.operators.intervals import time_bucket
from eventrecon.plans.reconcile import Reconciliation
from eventrecon.sources.tables import stored
from eventrecon.streaming.undelivered import INSTALL, mark_withdrawn

# The first that holds is a missing row's cause.
OUTSIDE_BOUNDS, BY_DEVICE, UNREADABLE, NEVER = (
    "delivered_outside_bounds", "delivered_by_device", "unreadable_account", "never_delivered")

# Rows without a device are spread over this many join keys.
_NO_DEVICE_SPREAD = 4096


def _window_and_arrivals(run: Reconciliation, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored window rows with key and device, and the run's warehouse rows, whatever their account.

    The window is read from the log once.  Its earliest time is then a literal
    that the warehouse scan can use to skip files.
    """
    window = stored(run.keyed, f"{out_dir}/window")
    start = window.agg(F.min(F.unix_micros("timestamp"))).first()[0]
    arrived = run.warehouse.where(
        (F.col("date") >= F.lit(run.params.date_bound)) & (F.col("event") == F.lit(run.params.event))
        & (F.col("datetime") >= F.timestamp_micros(F.lit(start).cast("bigint"))))
    return window, arrived


def _with_device_arrival(rows: DataFrame, arrived: DataFrame) -> DataFrame:
    """``rows`` with ``_by_device``: whether their device arrived under any account."""
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(_NO_DEVICE_SPREAD)).cast("string")
    known = F.concat(F.lit("="), "device_id")  # no stand-in begins so
    devices = arrived.where("device_id is not null").select("device_id").distinct().select(known.alias("_device"), F.lit(True).alias("_hit"))
    joined = rows.withColumn("_device", F.coalesce(known, spread)).join(devices, "_device", "left")
    return joined.withColumn("_by_device", F.coalesce("_hit", F.lit(False))).drop("_device", "_hit")


def losses_by_device(run: Reconciliation, out_dir: str) -> DataFrame:
    """``(source, lost_devices)``: distinct devices per node that reached the warehouse under no account.

    Rows without a device are missing too, so a node whose missing rows all lack
    one shows 0.  The missing rows are written to ``out_dir/missing``.
    """
    window, arrived = _window_and_arrivals(run, out_dir)
    missing = stored(_with_device_arrival(window, arrived).where("not _by_device").drop("_by_device"), f"{out_dir}/missing")
    return missing.where("source is not null").groupBy("source").agg(F.countDistinct("device_id").alias("lost_devices"))


def explain_losses(run: Reconciliation, out_dir: str) -> DataFrame:
    """``(source, cause, missing_rows, accounts)`` of the rows that the run reports as missing.

    In this order: the account was delivered at a time that the run does not cover; the
    device was delivered, under whatever account; the account cannot be read; the
    install never arrived.  Every missing row is written with its cause to ``out_dir/missing``.
    """
    window, arrived = _window_and_arrivals(run, out_dir)
    missing = M.missing_events(window, M.delivered_keys(arrived, run.key), run.key)
    ever = M.delivered_keys(run.warehouse.where(F.col("event") == F.lit(run.params.event)), run.key)
    marked = _with_device_arrival(M.mark_delivered(missing, ever, run.key), arrived)
    cause = (F.when(F.col("_merge") == M.BOTH, OUTSIDE_BOUNDS).when(F.col("_by_device"), BY_DEVICE)
             .when(F.coalesce(F.col(run.key) > 0, F.lit(False)), NEVER).otherwise(UNREADABLE))
    explained = stored(marked.withColumn("cause", cause).drop("_merge", "_by_device"), f"{out_dir}/missing")
    return explained.groupBy("source", "cause").agg(F.count(F.lit(1)).alias("missing_rows"), F.countDistinct(run.key).alias("accounts"))


def _installs_by_node_hour(logs: DataFrame, warehouse: DataFrame, streams, phrase: str, event: str, key: str,
                           within: dt.timedelta, hour: Column) -> DataFrame:
    """``(source, hour, installs, lost)``: logged installs, and those without a delivery ``within`` reach."""
    rows = L.filter_phrase(L.filter_streams(logs, streams), phrase).where("source is not null")
    installs = L.with_key(rows.select(*INSTALL, "message"), key).where(F.col(key) > 0).select(*INSTALL, key).distinct()
    deliveries = warehouse.where((F.col("event") == F.lit(event)) & (F.col(key) > 0)).groupBy(
        key, time_bucket("datetime", within).alias("bucket")).agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    return mark_withdrawn(installs, deliveries, within, key).groupBy("source", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("installs"), F.count_if(~F.col("withdrawn")).alias("lost"))


def patterns_by_loss(logs: DataFrame, warehouse: DataFrame, streams, phrase: str, event: str, out_dir: str,
                     key: str = "payment_account_id", within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Message patterns of all streams, with the installs logged and lost in the node hours that show them.

    Returns ``pattern, messages, node_hours, installs, lost_installs, loss_rate``.
    Messages without a source are left out and repeated ones count once.  The
    patterns of each node and hour are written to ``out_dir/node_hours``.
    """
    hour = F.date_trunc("hour", "timestamp")
    seen = logs.where("source is not null").select(message_pattern("message").alias("pattern"), "message_id", "source", hour.alias("hour"))
    installs = _installs_by_node_hour(logs, warehouse, streams, phrase, event, key, within, hour)
    hours = stored(seen.select("pattern", "source", "hour").distinct().join(installs, ["source", "hour"], "left"), f"{out_dir}/node_hours")
    totals = hours.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("node_hours"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("installs", "installs"), ("lost", "lost_installs"))])
    rate = F.when(F.col("installs") > 0, F.col("lost_installs") / F.col("installs"))
    return seen.groupBy("pattern").agg(F.countDistinct("message_id").alias("messages")).join(totals, "pattern").select(
        "pattern", "messages", "node_hours", "installs", "lost_installs", rate.alias("loss_rate"))
