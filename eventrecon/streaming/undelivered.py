"""Continuous alerts for logged installs that no delivery follows.

Log and warehouse are read as streams by one query.  An install is delivered if
its account has a delivery at most ``within`` before or after it.  Deliveries may
come before the install or long after it, so neither side can be dropped at
a watermark.  What is kept of the deliveries is small: the first and last time per
account and time bucket of length ``within``.  That is enough for an exact answer: any
delivery in an install's own bucket is near enough, and of the buckets beside it
the nearest delivery decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.operators.intervals import time_bucket
from eventrecon.streaming.monitors import start_query, write_batch
from eventrecon.streaming.runs import RunTable

INSTALL = ["message_id", "timestamp", "source"]


def _deliveries(out_dir: str, key: str) -> RunTable:
    def merge(rows: DataFrame, oldest: bool) -> DataFrame:
        return rows.groupBy(key, "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    return RunTable(f"{out_dir}/deliveries", f"`{key}` bigint, bucket bigint, first timestamp, last timestamp", merge)


def _alerts(out_dir: str, key: str) -> RunTable:
    def merge(rows: DataFrame, oldest: bool) -> DataFrame:
        # A delivered install stays delivered, so a withdrawal outweighs every alert for it.
        merged = rows.groupBy(*INSTALL, key).agg(F.bool_or("withdrawn").alias("withdrawn"))
        return merged.where("not withdrawn") if oldest else merged

    return RunTable(f"{out_dir}/open_alerts",
                    f"message_id string, timestamp timestamp, source string, `{key}` bigint, withdrawn boolean", merge)


def mark_withdrawn(installs: DataFrame, deliveries: DataFrame, within: dt.timedelta, key: str) -> DataFrame:
    """``installs`` with ``withdrawn``: whether one of the deliveries is near enough."""
    span = F.make_dt_interval(secs=F.lit(within.total_seconds()))
    def side(step: int, **known) -> Column:
        """What the deliveries of a bucket say about installs ``step`` buckets later."""
        none = {"_same": F.lit(False), "_before": F.lit(None).cast("timestamp"), "_after": F.lit(None).cast("timestamp")}
        return F.struct((F.col("bucket") + step).alias("_bucket"), *[c.alias(name) for name, c in (none | known).items()])

    sides = F.inline(F.array(side(0, _same=F.lit(True)), side(1, _before=F.col("last")), side(-1, _after=F.col("first"))))
    near = deliveries.select(F.col(key).alias("_jk"), sides).groupBy("_jk", "_bucket").agg(
        F.bool_or("_same").alias("_same"), F.max("_before").alias("_before"), F.min("_after").alias("_after"))
    joined = installs.withColumns({"_jk": M.join_key(installs, key), "_bucket": time_bucket("timestamp", within)}).join(
        near, ["_jk", "_bucket"], "left")
    hit = F.col("_same") | (F.col("_before") >= F.col("timestamp") - span) | (F.col("_after") <= F.col("timestamp") + span)
    return joined.select(*INSTALL, key, F.coalesce(hit, F.lit(False)).alias("withdrawn"))


def undelivered_installs_stream(logs: DataFrame, warehouse: DataFrame, out_dir: str, streams, phrase: str, event: str,
                                key: str = "payment_account_id", within: dt.timedelta = dt.timedelta(hours=24),
                                once: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the list of undelivered installs current as log and warehouse rows arrive.

    Every batch writes what it changes to ``out_dir/alerts/batch_id=N``: new
    alerts, and alerts ``withdrawn`` because a delivery came after all.
    :func:`read_undelivered_installs` returns those that stand.  Installs whose
    account is null, zero or negative can never be matched and stay.  The order
    and batching of either stream, repeated rows and restarts do not matter:
    deliveries only ever withdraw alerts, and a replayed batch writes the same again.
    """
    rows = L.filter_phrase(L.filter_streams(logs, streams), phrase)
    installs = L.with_key(rows.select(*INSTALL, "message"), key).select(*INSTALL, key, F.lit(False).alias("delivery"))
    arrived = warehouse.where((F.col("event") == F.lit(event)) & (F.col(key) > 0)).select(
        F.lit(None).cast("string").alias("message_id"), F.col("datetime").alias("timestamp"),
        F.lit(None).cast("string").alias("source"), key, F.lit(True).alias("delivery"))
    deliveries, alerts = _deliveries(out_dir, key), _alerts(out_dir, key)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            bucket = time_bucket("timestamp", within).alias("bucket")
            new = batch.where("delivery").groupBy(key, bucket).agg(
                F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            deliveries.add(new, batch_id)
            logged = batch.where("not delivery").select(*INSTALL, key).distinct()
            known = deliveries.rows(spark, batch_id + 1, among=logged.select(key))
            opened = mark_withdrawn(logged, known, within, key).where("not withdrawn")
            concerned = alerts.rows(spark, batch_id, among=new.select(key)).drop("withdrawn")
            withdrawn = mark_withdrawn(concerned, new, within, key).where("withdrawn")
            write_batch(opened.unionByName(withdrawn), f"{out_dir}/alerts", batch_id)
        finally:
            batch.unpersist()
        alerts.add(spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts/batch_id={batch_id}"), batch_id)

    writer = installs.unionByName(arrived).writeStream.foreachBatch(apply)
    return start_query(writer, out_dir, once, processing_time)


def read_undelivered_installs(spark: SparkSession, out_dir: str, key: str = "payment_account_id") -> DataFrame:
    """The installs that no delivery has matched so far, each once."""
    return _alerts(out_dir, key).rows(spark).drop("withdrawn")
