"""As-of matching: for each log row, the first delivery of its account at or after it.

A plain range join (``datetime >= timestamp`` per key) is quadratic in a busy
account.  Instead both sides are unioned and split by (key, hour bucket):

1. inside each bucket, a running minimum over the following rows gives the
   first delivery at or after each log row in the same hour;
2. per (key, bucket) the earliest delivery is kept, and a window over those
   small per-key rows gives the earliest delivery in any *later* bucket;
3. the answer is the in-bucket result, else the later-bucket one.

No partition ever holds more than one account-hour, so a key holding a third of
all rows is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_delivery_asof(rows: DataFrame, delivered: DataFrame, key: str, ts: str = "timestamp",
                        dts: str = "datetime", bucket: str = "hour") -> DataFrame:
    """``rows`` plus ``delivered_at``: earliest ``delivered[dts]`` of the same key with ``dts >= ts``.

    Each row travels through the computation as one struct, so no row id is
    needed to join answers back (ids assigned after a shuffle are not stable
    when a stage is recomputed).  Repeated rows each get their answer.
    """
    left = rows.select(
        F.struct(*[F.col(c) for c in rows.columns]).alias("_p"), F.col(key).alias("_k"),
        F.col(ts).alias("_t"), F.lit(0).alias("_side"),
    )
    right = delivered.where(F.col(key).isNotNull()).select(
        F.lit(None).cast(left.schema["_p"].dataType).alias("_p"), F.col(key).alias("_k"),
        F.col(dts).alias("_t"), F.lit(1).alias("_side"),
    )
    both = left.unionByName(right).withColumn("_b", F.date_trunc(bucket, "_t"))
    # Log rows sort before deliveries at the same instant, so "following" includes equal times.
    following = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    delivered_t = F.when(F.col("_side") == 1, F.col("_t"))
    in_bucket = both.withColumn("_next", F.min(delivered_t).over(following)).where(F.col("_side") == 0)

    per_bucket = both.groupBy("_k", "_b").agg(F.min(delivered_t).alias("_bmin"))
    later = Window.partitionBy("_k").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_later", F.min("_bmin").over(later)).drop("_bmin")

    return in_bucket.join(per_bucket, ["_k", "_b"]).select(
        "_p.*", F.coalesce("_next", "_later").alias("delivered_at")
    )
