"""Row caps, paging and hot accounts on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.operators import quality as Q
from eventrecon.operators import windows as WN

START = dt.datetime(2026, 2, 1)


def test_each_window_keeps_its_newest_rows(spark):
    rng = random.Random(1)
    rows = [(run, None if run == 0 else run, START + dt.timedelta(seconds=rng.randrange(400)), f"n{rng.randrange(3)}", f"m{i}")
            for run in range(100) for i in range(120)]
    tagged = spark.createDataFrame(rows, "run_id int, cap int, timestamp timestamp, source string, message string").repartition(5)
    expected = []
    for run in range(100):
        mine = sorted((r for r in rows if r[0] == run), key=lambda r: (-r[2].timestamp(), r[3], r[4]))
        expected += mine[:run or None]
    assert sorted(map(tuple, WN.cap_per_window(tagged, ["run_id"], "cap").collect()), key=str) == sorted(expected, key=str)


def test_pages_follow_each_other(spark):
    rows = [(START + dt.timedelta(seconds=i // 2), f"n{i % 2}", f"m{i}") for i in range(10)]
    window = spark.createDataFrame(rows, "timestamp timestamp, source string, message string")
    assert [r.message for r in L.limit_logs(window, offset=3, size=4).collect()] == ["m7", "m4", "m5", "m2"]


def test_devices_with_several_accounts(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 1), ("c", 1), ("c", 0), (None, 1), (None, 2)]
    warehouse = spark.createDataFrame(rows, "device_id string, payment_account_id long")
    assert [tuple(r) for r in Q.device_account_conflicts(warehouse).collect()] == [("a", 2, 3)]


def test_the_partition_of_a_hot_account_is_split(spark):
    """Half of all log rows are from one account; broadcasts are off, so the join shuffles."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        account = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("payment_account_id")
        keyed = spark.range(0, 200_000, 1, 16).select(account, F.sha2(F.col("id").cast("string"), 256).alias("source"))
        delivered = spark.range(1, 100_000).select(F.col("id").alias("payment_account_id"))
        for joined in (M.missing_events(keyed, delivered.distinct()), M.match_events(keyed, delivered)):
            joined.write.format("noop").mode("overwrite").save()
            joined.count()
            plan = joined._jdf.queryExecution().executedPlan()
            joined._jdf.collectToPython()
            assert "skew=true" in plan.toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
