"""Matching semantics on small made-up logs and warehouse rows, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrecon.config import ReconcileParams, utc
from eventrecon.operators import matching as M
from eventrecon.plans.reconcile import Reconciliation

AS_OF = utc(2026, 2, 16)
PARAMS = ReconcileParams(as_of=AS_OF, hours=24, streams=("s1",), node="n1")
P = "install_create_vector_check"

LOG_SCHEMA = "message_id string, timestamp timestamp, source string, stream_id string, message string"
WH_SCHEMA = "date date, datetime timestamp, event string, payment_account_id bigint"


def t(h, m=0, s=0):
    return utc(2026, 2, 15, h, m, s)


# Made-up log rows: matched, lost, repeated, null/zero/NA keys, null source, other stream,
# other phrase case, outside the window, and an account logged on two nodes.
LOGS = [
    ("a", t(1), "n1", "s1", f"{P} payment_account_id=10 device_id=d1"),
    ("a", t(1), "n1", "s1", f"{P} payment_account_id=10 device_id=d1"),
    ("b", t(2), "n1", "s1", f"{P} payment_account_id=20 device_id=d2"),
    ("c", t(3), "n2", "s1", f"{P} payment_account_id=20 device_id=null"),
    ("d", t(4), "n2", "s1", f"{P} payment_account_id=0"),
    ("e", t(5), "n2", "s1", f"{P} payment_account_id=NA"),
    ("f", t(6), None, "s1", f"{P} payment_account_id=30"),
    ("g", t(7), "n3", "s1", f"{P} payment_account_id=null"),
    ("h", t(8), "n1", "s2", f"{P} payment_account_id=40"),
    ("i", t(9), "n1", "s1", f"Install_Create_Vector_Check payment_account_id=50"),
    ("j", utc(2026, 2, 14, 23), "n1", "s1", f"{P} payment_account_id=60"),
    ("k", t(10), "n1", "s1", f"retry_{P}_queued payment_account_id=70"),
    ("l", t(11), "n3", "s1", f"{P} payment_account_id=-3"),
]

WAREHOUSE = [
    (dt.date(2026, 2, 15), t(1, 0, 2), "install_create", 10),
    (dt.date(2026, 2, 15), t(1, 0, 2), "install_create", 10),
    (dt.date(2026, 2, 15), t(0, 59, 59), "install_create", 70),
    (dt.date(2026, 2, 15), t(12), "install_create", 70),
    (dt.date(2026, 2, 15), t(12), "app_open", 20),
    (dt.date(2026, 2, 15), t(12), "install_create", 0),
    (dt.date(2026, 2, 15), t(12), "install_create", None),
    (dt.date(2026, 2, 15), t(0, 30), "install_create", 60),
    (dt.date(2026, 2, 15), t(12), "install_create", 99),
]


@pytest.fixture()
def run(spark):
    logs = spark.createDataFrame(LOGS, LOG_SCHEMA)
    wh = spark.createDataFrame(WAREHOUSE, WH_SCHEMA)
    return Reconciliation(logs, wh, PARAMS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window(run):
    assert sorted(r.message_id for r in run.window.collect()) == ["a", "a", "b", "c", "d", "e", "f", "g", "k", "l"]


def test_alignment_bound_is_inclusive(run):
    # The earliest window row is at 01:00; the 00:59:59 and 00:30 rows fall before it.
    assert rows(run.aligned, "payment_account_id") == [(10,), (10,), (70,), (99,)]


def test_losses_by_source(run):
    # n1 loses 20; n2 loses 20 and 0 (NA is null, not counted); n3 logs only keys that do not
    # type ('null', '-3'), so it shows 0; the null source forms no group.
    assert rows(run.losses, "source", "lost_accounts") == [("n1", 1), ("n2", 2), ("n3", 0)]


def test_merged_rows_repeat_per_delivered_row(run):
    merged = run.merged.collect()
    # Each window row gives max(1, delivered rows of its account): 2 * 2 for account 10, 1 * 1 for 70
    # (its 00:59:59 row is before the bound), one row each for the seven others.
    assert len(merged) == 2 * 2 + 1 + 7
    labels = sorted((r.payment_account_id, r._merge) for r in merged if r.payment_account_id in (10, 70))
    assert labels == [(10, "both")] * 4 + [(70, "both")]


def test_missing_equals_left_only(run):
    left_only = run.merged.where(F.col("_merge") == "left_only").drop("_merge")
    assert sorted(map(tuple, left_only.collect()), key=str) == sorted(map(tuple, run.missing.collect()), key=str)


def test_device_na_words_are_null(run):
    devices = {r.payment_account_id: r.device_id for r in run.missing.where(F.col("source") == "n2").collect()}
    assert devices[20] is None


def test_status_counts_for_one_node(run):
    # n1 logs accounts 10 and 70 (delivered) and 20 (lost).
    assert rows(run.status_counts(), "_merge", "accounts") == [("both", 2), ("left_only", 1)]


def test_duplicate_warehouse_rows_change_no_summary(spark, run):
    logs = spark.createDataFrame(LOGS, LOG_SCHEMA)
    wh = spark.createDataFrame(WAREHOUSE * 3, WH_SCHEMA)
    tripled = Reconciliation(logs, wh, PARAMS)
    assert rows(tripled.losses, "source", "lost_accounts") == rows(run.losses, "source", "lost_accounts")
    assert rows(tripled.status_counts(), "_merge", "accounts") == rows(run.status_counts(), "_merge", "accounts")


def test_repartitioning_changes_nothing(spark, run):
    logs = spark.createDataFrame(LOGS, LOG_SCHEMA).repartition(5)
    wh = spark.createDataFrame(WAREHOUSE, WH_SCHEMA).repartition(3)
    again = Reconciliation(logs, wh, PARAMS)
    assert rows(again.losses, "source", "lost_accounts") == rows(run.losses, "source", "lost_accounts")


def test_empty_window_gives_empty_reports(spark):
    logs = spark.createDataFrame([], LOG_SCHEMA)
    wh = spark.createDataFrame(WAREHOUSE, WH_SCHEMA)
    r = Reconciliation(logs, wh, PARAMS)
    for name, df in r.reports().items():
        assert df.count() == 0, name


def test_empty_warehouse_labels_everything_lost(spark):
    logs = spark.createDataFrame(LOGS, LOG_SCHEMA)
    wh = spark.createDataFrame([], WH_SCHEMA)
    r = Reconciliation(logs, wh, PARAMS)
    assert {x._merge for x in r.merged.collect()} == {"left_only"}
    assert r.missing.count() == r.window.count()


def test_replicate_generates_exact_copies(spark):
    df = spark.createDataFrame([(1, 0), (2, None), (3, 1), (4, 2500)], "id int, n int")
    counts = {r.id: r["count"] for r in M.replicate(df, "n").groupBy("id").count().collect()}
    assert counts == {1: 1, 2: 1, 3: 1, 4: 2500}


def test_copies_of_one_row_are_made_by_many_tasks(spark):
    df = spark.createDataFrame([(1, 100_000)], "id int, n int")
    tasks = M.replicate(df, "n").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 100_000


def test_hot_key_is_reduced_before_the_join(spark):
    # One account with many rows on several nodes, as a load-test account would be.
    logs = spark.createDataFrame(
        [(str(i), t(1), f"n{i % 3}", "s1", f"{P} payment_account_id=42") for i in range(3000)], LOG_SCHEMA
    )
    wh = spark.createDataFrame([], WH_SCHEMA)
    r = Reconciliation(logs, wh, PARAMS)
    assert rows(r.losses, "source", "lost_accounts") == [("n0", 1), ("n1", 1), ("n2", 1)]
    plan = r.losses._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
