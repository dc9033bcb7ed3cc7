"""Loss reports for every range of days from one small summary.

Distinct counts of single days do not add up to that of a range, since an
account may be logged on several days.  They do if each account is counted only on its first
logged day within the range.  Whether a day is the first one depends only on the
last day before it on which the account was logged: if that is p, day d is the first of all ranges
that start after p and hold d.  So counting accounts by (node, d, p) answers every range.

Whether an account is lost depends only on the day a range starts: deliveries count from that
day and from the first log row on, without an upper bound.  So each account has a last start
day for which it counts as delivered, and is lost in all ranges that start later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.operators import logs as L
from eventrecon.operators import windows as WN
from eventrecon.operators.matching import join_key

ACCOUNT_DAYS = "source string, {key} bigint, day int, first timestamp"


def account_days(logs: DataFrame, streams, phrase: str, first_day: dt.date, last_day: dt.date,
                 key: str = "payment_account_id") -> DataFrame:
    """``(source, key, day, first)``: the days, counted from ``first_day``, on which a node logged an account.

    A range of days includes the midnight that ends it, so a row at midnight also counts for the day before.
    """
    start = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    rows = L.filter_time(L.filter_phrase(L.filter_streams(logs, streams), phrase), start, end)
    rows = L.with_key(rows.select("timestamp", "source", "message"), key).drop("message")
    day = F.date_diff(F.to_date("timestamp"), F.lit(first_day))
    midnight = F.col("timestamp") == F.date_trunc("day", "timestamp")
    days = F.when(midnight, F.array(day - 1, day)).otherwise(F.array(day))
    days = rows.select("source", key, "timestamp", F.explode(days).alias("day"))
    return days.where(F.col("day").between(0, (last_day - first_day).days)).groupBy("source", key, "day").agg(
        F.min("timestamp").alias("first"))


def last_delivered_start(warehouse: DataFrame, event: str, first_day: dt.date, bounds: list[dt.datetime | None],
                         key: str = "payment_account_id") -> DataFrame:
    """``(key, delivered)``: the last day on which a range may start and still find the account delivered.

    ``bounds`` holds for each start day the time of the first log row from then on (null: none).
    """
    known = [b for b in bounds if b is not None]
    latest = WN.reduced_warehouse(warehouse, key, [event], first_day)
    within = F.size(F.filter(F.array(*map(F.lit, known)), lambda b: b <= F.col("_latest"))) - 1 if known else F.lit(-1)
    start = F.least(F.date_diff("date", F.lit(first_day)), within)
    return latest.groupBy(key).agg(F.max(start).alias("delivered"))


def losses_by_date_range(logs: DataFrame, warehouse: DataFrame, streams, phrase: str, event: str, first_day: dt.date,
                         last_day: dt.date, out_dir: str, key: str = "payment_account_id") -> DataFrame:
    """Logged and lost accounts per node for every range of days from ``first_day`` to ``last_day``.

    The log is read once, into ``out_dir/account_days``.  The counts by node, day
    and day before are in ``out_dir/counts``; their number depends on nodes and days, not on accounts.
    """
    spark, days = logs.sparkSession, (last_day - first_day).days + 1
    account_days(logs, streams, phrase, first_day, last_day, key).write.mode("overwrite").parquet(f"{out_dir}/account_days")
    seen = spark.read.schema(ACCOUNT_DAYS.format(key=f"`{key}`")).parquet(f"{out_dir}/account_days")
    firsts = {r.day: r.first for r in seen.groupBy("day").agg(F.min("first").alias("first")).collect()}
    bounds, bound = [], None
    for day in reversed(range(days)):
        # A row at midnight is listed for the day before as well, but ranges that start with its own day begin with it.
        bound = min(filter(None, (firsts.get(day), bound)), default=None)
        bounds.insert(0, bound)
    delivered = last_delivered_start(warehouse, event, first_day, bounds, key).select(F.col(key).alias("_jk"), "delivered")

    before = F.lag("day", 1, -1).over(Window.partitionBy("source", key).orderBy("day")).alias("before")
    named = seen.where(F.col("source").isNotNull()).select("source", key, "day", before)
    marked = named.withColumn("_jk", join_key(named, key)).join(delivered, "_jk", "left")
    counts = marked.groupBy("source", "day", "before", F.coalesce("delivered", F.lit(-1)).alias("delivered")).agg(
        F.count(key).alias("accounts"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")

    starts = spark.read.schema(counts.schema).parquet(f"{out_dir}/counts").withColumn(
        "start", F.explode(F.sequence(F.col("before") + 1, F.col("day"))))
    lost = F.when(F.col("start") > F.col("delivered"), F.col("accounts")).otherwise(0)
    per_day = starts.groupBy("source", "start", "day").agg(F.sum("accounts").alias("logged"), F.sum(lost).alias("lost"))
    order = Window.partitionBy("source", "start").orderBy("day")
    # The sums up to a day hold for ranges ending on it and on later days without a first log of an account.
    ends = F.sequence(F.col("day"), F.coalesce(F.lead("day").over(order), F.lit(days)) - 1)
    ranges = per_day.select("source", "start", F.sum("logged").over(order).alias("logged_accounts"),
                            F.sum("lost").over(order).alias("lost_accounts"), ends.alias("ends"))
    return ranges.select("source", "start", "logged_accounts", "lost_accounts", F.explode("ends").alias("end")).select(
        F.date_add(F.lit(first_day), F.col("start")).alias("first_day"), F.date_add(F.lit(first_day), F.col("end")).alias("last_day"),
        "source", "logged_accounts", "lost_accounts")
