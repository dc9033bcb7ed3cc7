"""Pairing each logged event with a delivery of its own.

Matching by account alone hides a lost event behind any other delivery of the
account.  Here each delivery, in order of time, takes the latest logged event
that is still free, so events and deliveries pair up like opening and closing
brackets.  That needs no loop over an account's rows: with +1 for an event and -1
for a delivery, the two partners cross the same level of the running sum, one
right after the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.operators.intervals import time_bucket
from eventrecon.sources.tables import stored

EVENT = ("message_id", "timestamp", "source")

# The running sum is taken per account and bucket of this length, so an account with very many rows is many groups.
BUCKET = dt.timedelta(minutes=10)


def pair_with_deliveries(events: DataFrame, deliveries: DataFrame, out_dir: str, key: str = "payment_account_id",
                         within: dt.timedelta = dt.timedelta(hours=24),
                         ahead: dt.timedelta = dt.timedelta(seconds=5)) -> DataFrame:
    """The distinct ``events`` with ``delivered_at``, the time of the delivery that took them.

    ``events`` hold :data:`EVENT` and ``key``, ``deliveries`` a ``datetime`` and
    ``key``; repeated rows on either side count once.  A delivery can take an
    event logged at most ``within`` before and at most ``ahead`` after it.  Among
    events of the same time the greatest message id, then source, is the latest.
    Events without a positive key are never taken.  Intermediate rows are kept in
    ``out_dir``, a new folder.

    An event too old for the delivery that reaches it is too old for all later
    ones, so it may be paired first and its age tested afterwards.
    """
    def span(length: dt.timedelta):
        return F.make_dt_interval(secs=F.lit(length.total_seconds()))

    usable = F.coalesce(F.col(key) > 0, F.lit(False))
    events = events.select(*EVENT, key).distinct()
    opening = events.withColumns({"at": F.col("timestamp") - span(ahead), "closing": F.lit(0)})
    closing = deliveries.where(F.col(key) > 0).select(key, F.col("datetime").alias("at")).distinct().withColumn("closing", F.lit(1))
    rows = opening.unionByName(closing, allowMissingColumns=True).withColumn("bucket", time_bucket("at", BUCKET))
    rows = stored(rows, f"{out_dir}/events_and_deliveries")

    step = 1 - 2 * F.col("closing")
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = rows.where(usable).groupBy(key, "bucket").agg(F.sum(step).alias("sum")).select(
        key, "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    order = ["at", "closing", F.col("message_id").asc_nulls_first(), F.col("source").asc_nulls_first()]
    here = Window.partitionBy(key, "bucket").orderBy(*order)
    level = F.col("base") + F.sum(step).over(here.rowsBetween(Window.unboundedPreceding, 0)) + F.col("closing")
    same_level = Window.partitionBy(key, "bucket", "level").orderBy(*order)
    crossed = stored(
        rows.where(usable).join(base, [key, "bucket"]).withColumn("level", level)
        .withColumns({"partner": F.lead("at").over(same_level), "first": F.lag("at").over(same_level).isNull()})
        .drop("base", "bucket"), f"{out_dir}/levels")
    # What a bucket leaves open is closed by the first delivery on the same level in a later one: two rows a bucket at most.
    is_event = F.col("closing") == 0
    left = crossed.where((is_event & F.col("partner").isNull()) | (~is_event & F.col("first")))
    left = left.withColumn("partner", F.lead("at").over(Window.partitionBy(key, "level").orderBy(*order)))
    paired = crossed.where(is_event & F.col("partner").isNotNull()).unionByName(left.where(is_event))
    near = F.when(F.col("timestamp") >= F.col("partner") - span(within), F.col("partner"))
    never = rows.where(is_event & ~usable).select(*EVENT, key, F.lit(None).cast("timestamp").alias("delivered_at"))
    return paired.select(*EVENT, key, near.alias("delivered_at")).unionByName(never)
