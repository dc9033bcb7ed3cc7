"""Joining points in time with the intervals that hold them.

A join on ``start <= time < end`` alone compares every point with every
interval.  Here each interval is listed once per time bucket that it touches
and each point has one bucket, so the join is an equi join on the bucket and
the exact bounds are tested only on rows that share it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bucket(time: Column | str, width: dt.timedelta) -> Column:
    """Number of the ``width``-long bucket, counted from 1970, that holds a time."""
    return F.floor(F.unix_micros(time) / F.lit(int(width / dt.timedelta(microseconds=1)))).cast("long")


def join_intervals(points: DataFrame, intervals: DataFrame, time: str, start: str, end: str,
                   width: dt.timedelta, on: Sequence[str] = (), end_included: bool = False) -> DataFrame:
    """Each point with every interval that holds it (an inner join; repeated rows stay).

    ``start`` is included, ``end`` only if ``end_included``.  ``on`` names columns
    that must be equal too.  ``width`` should be near the length of a usual
    interval: much longer buckets compare more rows in vain, much shorter ones
    list an interval more often.  Rows with a null time or bound match nothing,
    and neither does an interval that ends before it starts.
    """
    touched = F.sequence(time_bucket(start, width), time_bucket(end, width))
    listed = intervals.where(F.col(start) <= F.col(end)).withColumn("_bucket", F.explode(touched))
    inside = F.col(time) <= F.col(end) if end_included else F.col(time) < F.col(end)
    return (
        points.withColumn("_bucket", time_bucket(time, width))
        .join(listed, [*on, "_bucket"])
        .where((F.col(time) >= F.col(start)) & inside)
        .drop("_bucket")
    )
