"""Data-quality reports on the log and warehouse tables.

These explain why the loss report moves: redelivered or late log messages,
silent nodes, malformed keys, duplicated or late warehouse rows, and accounts
that skew the join.  All are single-pass aggregations with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.functions.messages import field_value, key_class
from eventrecon.operators.matching import APPROX_RSD, _ranked

HOUR_US = 3_600_000_000


def _lag_seconds(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1e6


# --- log table ----------------------------------------------------------------

def duplicate_log_messages(logs: DataFrame) -> DataFrame:
    """Message ids stored more than once, and whether all copies are identical.

    Copies are identical exactly when the smallest and largest row (as structs,
    nulls ordered like values) are equal.
    """
    cols = [c for c in logs.columns if c != "message_id"]
    return (
        logs.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct(*cols)).alias("_lo"),
            F.max(F.struct(*cols)).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("message_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def dedupe_log_messages(logs: DataFrame) -> DataFrame:
    """Each message id once: its earliest-received copy.

    ``min_by`` over a struct is a plain hash aggregate, combined map side, so a
    message id with many copies never gathers in one task.
    """
    cols = ["timestamp", "source", "stream_id", "level", "message"]
    best = F.min_by(F.struct(*cols), F.col("received_at"))
    return (
        logs.groupBy("message_id")
        .agg(F.min("received_at").alias("received_at"), best.alias("_row"))
        .select("message_id", "_row.timestamp", "received_at", "_row.source", "_row.stream_id",
                "_row.level", "_row.message")
    )


def late_log_rows(logs: DataFrame) -> DataFrame:
    """Rows per node and day that reached the log server over an hour late or out of order."""
    lag = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return logs.groupBy("source", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > HOUR_US, 1)).alias("late_rows"),
        F.count(F.when(F.col("received_at") < F.col("timestamp"), 1)).alias("out_of_order"),
    )


def log_volume_by_minute(logs: DataFrame, phrase: str) -> DataFrame:
    """Messages and phrase messages per node and minute."""
    return logs.groupBy("source", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("message").contains(phrase), 1)).alias("phrase_messages"),
    )


def log_gap_detection(logs: DataFrame, minutes: float = 15.0) -> DataFrame:
    """Silences longer than ``minutes`` between consecutive distinct times of each node.

    Two times less than one bucket apart can never be a gap, so it is enough to
    reduce each node to its first and last time per minute (a partial
    aggregation, so a node holding a third of all rows is spread over all
    tasks) and compare each bucket's last time with the next bucket's first.
    The ordered pass per node then runs over at most one row per minute of
    the data's time span, however many rows the node logged.
    """
    unit = "minute" if minutes >= 1 else "second"
    per_bucket = (
        logs.where(F.col("source").isNotNull())
        .groupBy("source", F.date_trunc(unit, "timestamp").alias("_b"))
        .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    )
    w = Window.partitionBy("source").orderBy("_b")
    gaps = per_bucket.select(
        "source", F.col("_last").alias("gap_start"), F.lead("_first").over(w).alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    gap_minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 60e6
    return gaps.select("source", "gap_start", "gap_end", gap_minutes.alias("gap_minutes")).where(
        F.col("gap_minutes") > minutes
    )


def message_key_inventory(logs: DataFrame) -> DataFrame:
    """Every ``key=`` found in messages: rows, occurrences, repeats and empty values.

    A row's tokens are sorted by key, so its first and second token of each key
    show from their neighbours.  The counts then add up by key alone, and the
    shuffle carries one row per key and task.
    """
    tokens = F.filter(F.split("message", r"(?U)[\s\x1c-\x1f]+"), lambda t: t.contains("="))
    keyed = F.array_sort(F.transform(tokens, lambda t: F.struct(
        F.substring_index(t, "=", 1).alias("key"), F.length(t).alias("length"))))

    def marked(s: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            def same(back: int) -> Column:
                return F.coalesce(F.get(s, i - back)["key"] == x["key"], F.lit(False))

            empty = x["length"] == F.length(x["key"]) + 1
            return F.struct(x["key"].alias("key"), empty.alias("empty"), (~same(1)).alias("first"), (same(1) & ~same(2)).alias("second"))

        return F.transform(s, one)

    # The sorted tokens are a lambda's argument, so they are computed once per row.
    return logs.select(F.inline(F.transform(F.array(keyed), marked)[0])).groupBy("key").agg(
        F.count_if("first").alias("rows"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if("second").alias("repeated_rows"),
        F.count_if("empty").alias("empty_values"),
    )


def key_quality_by_source(window: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Window rows per node and class of their account token."""
    cls = key_class(field_value("message", key))
    return window.groupBy("source", cls.alias("class")).agg(F.count(F.lit(1)).alias("rows"))


def unknown_streams_and_sources(logs: DataFrame, streams: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stream ids and node names of log rows that the catalogues do not list."""
    by_stream = logs.groupBy(F.col("stream_id").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    by_source = (
        logs.where(F.col("source").isNotNull())
        .groupBy(F.col("source").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    s = by_stream.join(streams.select(F.col("stream_id").alias("value")), "value", "left_anti")
    n = by_source.join(nodes.select(F.col("source").alias("value")), "value", "left_anti")
    return s.select(F.lit("stream").alias("kind"), "value", "rows").unionByName(
        n.select(F.lit("source").alias("kind"), "value", "rows")
    )


# --- warehouse table ----------------------------------------------------------

def warehouse_duplicate_rows(warehouse: DataFrame) -> DataFrame:
    """Rows stored more than once (all columns equal, nulls equal) with their copy count."""
    cols = warehouse.columns
    return warehouse.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def warehouse_date_mismatch(warehouse: DataFrame) -> DataFrame:
    """Rows whose partition date differs from the UTC date of their event time."""
    ev = F.to_date("datetime")
    return (
        warehouse.where(F.col("date") != ev)
        .groupBy("date", ev.alias("event_date"), "event")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("payment_account_id").alias("accounts"))
    )


def late_inserted_rows(warehouse: DataFrame) -> DataFrame:
    """Rows written over an hour after their event time, per event and event day."""
    lag_us = F.unix_micros("inserted_at") - F.unix_micros("datetime")
    return warehouse.groupBy("event", F.to_date("datetime").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us > HOUR_US, 1)).alias("late_rows"),
        (F.max(lag_us) / 1e6).alias("max_lag_seconds"),
    )


def event_volume_by_hour(warehouse: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Rows and distinct positive accounts per event type and UTC hour."""
    return warehouse.groupBy(F.date_trunc("hour", "datetime").alias("hour"), "event").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col(key) > 0, F.col(key))).alias("accounts"),
    )


def delivered_accounts_by_day(warehouse: DataFrame, event: str, key: str = "payment_account_id") -> DataFrame:
    """Installs, distinct accounts and distinct devices per warehouse date and platform."""
    return (
        warehouse.where((F.col("event") == F.lit(event)) & (F.col(key) > 0))
        .groupBy("date", "platform")
        .agg(
            F.count(F.lit(1)).alias("installs"),
            F.count_distinct(key).alias("accounts"),
            F.count_distinct("device_id").alias("devices"),
        )
    )


def device_account_conflicts(warehouse: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Devices seen with two or more positive accounts."""
    per_pair = (
        warehouse.where(F.col("device_id").isNotNull() & (F.col(key) > 0))
        .groupBy("device_id", key)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_pair.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("_rows").alias("rows"))
        .where(F.col("accounts") >= 2)
    )


def top_warehouse_accounts(warehouse: DataFrame, n: int = 10, key: str = "payment_account_id") -> DataFrame:
    """The ``n`` accounts with most rows and their share of all rows."""
    total = warehouse.agg(F.count(F.lit(1))).scalar()
    per_key = warehouse.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(key).asc()]
    top = per_key.orderBy(*order).limit(n).withColumn("share", F.col("rows") / total)
    return _ranked(top, order, [key, "rows", "share"])


# --- approximate aggregates ---------------------------------------------------

def approx_distinct_accounts_by_day(warehouse: DataFrame, key: str = "payment_account_id",
                                    rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ distinct positive accounts per date and event."""
    return (
        warehouse.where(F.col(key) > 0)
        .groupBy("date", "event")
        .agg(F.approx_count_distinct(key, rsd).alias("accounts"))
    )


def ingest_lag_quantiles(warehouse: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of insert lag in seconds per event type."""
    lag = (F.unix_micros("inserted_at") - F.unix_micros("datetime")) / 1e6
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        warehouse.groupBy("event")
        .agg(q.alias("_q"))
        .select("event", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )
