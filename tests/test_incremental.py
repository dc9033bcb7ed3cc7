"""Restartable batch jobs: a stopped and resumed run equals one uninterrupted run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventrecon import jobs
from eventrecon.operators import logs as L
from eventrecon.plans import incremental as INC
from eventrecon.sources.tables import Tables


@pytest.fixture()
def t(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


DAYS = [dt.date(2026, 2, 1) + dt.timedelta(days=i) for i in range(29)]


def test_daily_partitions_resume(spark, t, scratch_dir):
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    args = (spark, t.log_messages, t.warehouse_events, streams, DAYS)
    p = jobs.MAIN_RUN
    whole = INC.reconcile_daily_partitions(*args, f"{scratch_dir}/whole", p.phrase, p.event)
    first = INC.reconcile_daily_partitions(*args, f"{scratch_dir}/parts", p.phrase, p.event, stop_after_jobs=1)
    assert first.select("day").distinct().count() < whole.select("day").distinct().count()
    resumed = INC.reconcile_daily_partitions(*args, f"{scratch_dir}/parts", p.phrase, p.event)
    assert _rows(resumed) == _rows(whole)
    # Re-running recorded days changes nothing.
    again = INC.reconcile_daily_partitions(*args, f"{scratch_dir}/parts", p.phrase, p.event)
    assert _rows(again) == _rows(whole)


def test_ledger_resume(spark, t, scratch_dir):
    runs = t.check_runs.where((F.col("hours") == 24) & F.col("max_rows").isNull())
    args = (spark, t.log_messages, t.warehouse_events, runs)
    whole = INC.lost_account_ledger(*args, f"{scratch_dir}/whole", "install_create")
    INC.lost_account_ledger(*args, f"{scratch_dir}/parts", "install_create", stop_after_runs=3)
    resumed = INC.lost_account_ledger(*args, f"{scratch_dir}/parts", "install_create")
    assert _rows(resumed) == _rows(whole)


def test_upsert_is_idempotent_and_order_free(spark, t, scratch_dir):
    rows = t.warehouse_events.where((F.col("event") == "install_create") & (F.col("payment_account_id") > 0))
    rows = rows.withColumn("_day", F.to_date("inserted_at"))
    days = sorted(r._day for r in rows.select("_day").distinct().collect())
    for d in reversed(days):
        INC.upsert_delivered_batch(spark, rows.where(F.col("_day") == d).drop("_day"), d, scratch_dir)
    INC.upsert_delivered_batch(spark, rows.where(F.col("_day") == days[0]).drop("_day"), days[0], scratch_dir)
    got = INC.delivered_account_table(spark, scratch_dir)
    want = rows.drop("_day").distinct().groupBy("payment_account_id").agg(
        F.min("datetime").alias("first_datetime"), F.max("datetime").alias("last_datetime"),
        F.count(F.lit(1)).alias("installs"))
    assert _rows(got) == _rows(want)


def test_ledger_merges_runs_added_later(spark, t, scratch_dir):
    runs = t.check_runs.where((F.col("hours") == 24) & F.col("max_rows").isNull())
    middle = runs.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    args = (spark, t.log_messages, t.warehouse_events)
    whole = INC.lost_account_ledger(*args, runs, f"{scratch_dir}/whole", "install_create")
    first = INC.lost_account_ledger(*args, runs.where(F.col("run_id") > middle), f"{scratch_dir}/parts", "install_create")
    assert 0 < first.agg(F.sum("runs_lost")).first()[0] < whole.agg(F.sum("runs_lost")).first()[0]
    assert _rows(INC.lost_account_ledger(*args, runs, f"{scratch_dir}/parts", "install_create")) == _rows(whole)


def test_a_day_done_again_replaces_its_losses(spark, scratch_dir):
    """Made-up rows: an account that looks lost until its delivery arrives."""
    at = dt.datetime(2026, 2, 3, 12)
    logs = spark.createDataFrame([("s", at, "n", "check payment_account_id=5")], "stream_id string, timestamp timestamp, source string, message string")
    warehouse = spark.createDataFrame([(at.date(), at + dt.timedelta(minutes=1), "install", 5)],
                                      "date date, datetime timestamp, event string, payment_account_id long")

    def run(delivered, **more):
        return _rows(INC.reconcile_daily_partitions(spark, logs, delivered, ("s",), [at.date()], scratch_dir, "check", "install", **more))

    lost = [(at.date(), "n", 1)]
    assert run(warehouse.limit(0)) == lost and run(warehouse) == lost
    assert run(warehouse, rerun=[at.date()]) == []


def test_upsert_of_nothing_gives_an_empty_table(spark, t, scratch_dir):
    assert INC.delivered_accounts_upsert(spark, t.warehouse_events, "no such event", scratch_dir).collect() == []
