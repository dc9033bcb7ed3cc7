"""Repair jobs on small made-up tables, and their fixed points."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventrecon import jobs
from eventrecon.operators import logs as L
from eventrecon.plans import repair as R
from eventrecon.sources.tables import Tables

WAREHOUSE = ("date date, datetime timestamp, event string, payment_account_id long, user_id long, "
             "unified_id string, device_id string, platform string")
DAY = dt.datetime(2026, 2, 3, 12)


@pytest.fixture(params=["sf0.001", "odd"])
def t(spark, data_root, request):
    return Tables(spark, os.path.join(data_root, request.param))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _backfill(t, warehouse, out_dir):
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    p = jobs.MAIN_RUN
    return R.backfill_lost_installs(t.log_messages, warehouse, streams, p.phrase, p.event, out_dir)


def test_inserted_rows_leave_nothing_to_backfill(t, scratch_dir):
    rows = _backfill(t, t.warehouse_events, f"{scratch_dir}/first")
    assert rows.count() > 0
    repaired = t.warehouse_events.unionByName(rows, allowMissingColumns=True)
    assert _backfill(t, repaired, f"{scratch_dir}/second").count() == 0


def test_installs_without_account_go_to_quarantine(spark, t, scratch_dir):
    _backfill(t, t.warehouse_events, scratch_dir)
    kept = spark.read.parquet(f"{scratch_dir}/quarantine")
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    installs = R.logged_installs(t.log_messages, streams, jobs.MAIN_RUN.phrase)
    want = installs.where("payment_account_id is null or payment_account_id <= 0").distinct()
    assert want.count() > 0 and _rows(kept) == _rows(want)


def _event(account, user=None, unified=None, device=None, event="login"):
    return (DAY.date(), DAY, event, account, user, unified, device, "web")


def _recover(spark, rows, out_dir):
    found = R.recover_accounts(spark.createDataFrame(rows, WAREHOUSE), out_dir)
    return {(r.user_id, r.unified_id, r.device_id): (r.candidates, r.payment_account_id) for r in found.collect()}


def test_accounts_are_counted_once_over_overlapping_ids(spark, scratch_dir):
    rows = [_event(a, user=1) for a in (10, 11, 12)] + [_event(a, unified="u") for a in (11, 12, 13)]
    rows += [_event(a, device="d") for a in (12, 13, 14)] + [_event(20, device="only"), _event(20, user=2)]
    asked = [(1, "u", "d"), (1, "u", None), (1, None, "d"), (None, "u", "d"), (2, None, "only"), (1, None, "only"),
             (None, None, None), (0, "", ""), (9, "x", "y"), (-1, None, "only")]
    got = _recover(spark, rows + [_event(bad, *ids) for bad, ids in zip((None, 0, -1) * 4, asked)], scratch_dir)
    assert got == {(1, "u", "d"): (5, None), (1, "u", None): (4, None), (1, None, "d"): (5, None),
                   (None, "u", "d"): (4, None), (2, None, "only"): (1, 20), (1, None, "only"): (4, None),
                   (None, None, None): (0, None), (0, "", ""): (0, None), (9, "x", "y"): (0, None),
                   (-1, None, "only"): (1, 20)}


def test_an_id_on_a_third_of_all_rows_multiplies_nothing(spark, scratch_dir):
    """Made-up rows: every third one carries the same device, with a valid account or without."""
    n = 30_000
    i = F.col("id")
    common = F.when(i % 3 == 0, "shared").otherwise(F.concat(F.lit("d"), i % 1000))
    rows = spark.range(n).select(
        F.lit(DAY.date()).alias("date"), F.lit(DAY).alias("datetime"), F.lit("login").alias("event"),
        F.when(i % 2 == 0, i + 1).alias("payment_account_id"), (F.floor(i / 2) + 1).alias("user_id"),
        F.lit(None).cast("string").alias("unified_id"), common.alias("device_id"), F.lit("web").alias("platform"))
    found = R.recover_accounts(rows, scratch_dir)
    shared = found.where("device_id = 'shared'").select("candidates").distinct().collect()
    # The account of a row's user is among those of the device only where that row has the device too.
    assert sorted(r.candidates for r in shared) == [n // 6 + 1]
    assert found.count() == n // 2
    assert spark.read.parquet(f"{scratch_dir}/id_summaries").where("_id = 'device_id=shared'").count() == 1


def test_the_rewritten_warehouse_keeps_every_row(spark, t, scratch_dir):
    found = R.recover_accounts(t.warehouse_events, scratch_dir)
    table = spark.read.parquet(f"{scratch_dir}/warehouse")
    bad = "payment_account_id is null or payment_account_id <= 0"
    recovered = found.where("candidates = 1").count()
    assert recovered > 0 and table.columns == t.warehouse_events.columns
    assert table.drop("payment_account_id").exceptAll(t.warehouse_events.drop("payment_account_id")).count() == 0
    assert table.count() == t.warehouse_events.count()
    assert table.where(bad).count() == t.warehouse_events.where(bad).count() - recovered


def test_empty_warehouse(spark, scratch_dir):
    assert _recover(spark, [], scratch_dir) == {}
