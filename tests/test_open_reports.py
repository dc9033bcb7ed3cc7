"""Reports whose exact rows are open: approximate counts, quantiles, samples and deduplication.

Each is checked against the exact answer it approximates or the property it promises.
"""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from eventrecon import jobs, reference_sql

DATASETS = ("sf0.001", "odd")


@pytest.fixture(params=DATASETS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {request.param}")
    return path


def _close(approx, exact):
    return abs(approx - exact) <= 5 if exact < 100 else abs(approx - exact) <= 0.05 * exact


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-9, abs_tol=1e-9)]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_losses_by_source(spark, tables):
    exact = dict(jobs.losses_by_source(spark, tables).collect())
    approx = dict(jobs.approx_losses_by_source(spark, tables).collect())
    assert set(approx) == set(exact)
    assert all(_close(approx[s], exact[s]) for s in exact)


def test_approx_distinct_accounts_by_day(spark, tables):
    t = spark.read.parquet(f"{tables}/warehouse_events.parquet").where(F.col("payment_account_id") > 0)
    exact = {(r[0], r[1]): r[2] for r in t.groupBy("date", "event").agg(F.count_distinct("payment_account_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_accounts_by_day(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(_close(approx[g], exact[g]) for g in exact)


DELAYS_SQL = f"""
WITH {reference_sql._W},
x AS (
    SELECT w.source,
           (epoch_us((SELECT min(a.datetime) FROM aligned a WHERE a.k = w.k AND a.datetime >= w."timestamp"))
            - epoch_us(w."timestamp")) / 1000.0 AS delay_ms
    FROM w WHERE w.k IN (SELECT k FROM d) AND w.source IS NOT NULL
)
SELECT source, delay_ms FROM x WHERE delay_ms IS NOT NULL
"""


def test_delivery_delay_quantiles(spark, tables):
    delays = {}
    for source, delay in oracle.duckdb_rows(tables, DELAYS_SQL)[1]:
        delays.setdefault(source, []).append(float(delay))
    got = {r.source: r for r in jobs.delivery_delay_quantiles(spark, tables).collect()}
    assert set(got) == set(delays)
    for source, values in delays.items():
        r = got[source]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, values, q), (source, q)


def test_ingest_lag_quantiles(spark, tables):
    t = spark.read.parquet(f"{tables}/warehouse_events.parquet")
    lag = (F.unix_micros("inserted_at") - F.unix_micros("datetime")) / 1e6
    lags = {}
    for r in t.select("event", lag.alias("lag")).collect():
        lags.setdefault(r.event, []).append(r.lag)
    got = {r.event: r for r in jobs.ingest_lag_quantiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for event, values in lags.items():
        for q, v in ((0.5, got[event].p50), (0.9, got[event].p90), (0.99, got[event].p99)):
            assert _rank_ok(v, values, q), (event, q)


def test_sample_missing_rows(spark, tables):
    missing = Counter(tuple(r) for r in jobs.missing_events(spark, tables).where(F.col("source").isNotNull()).collect())
    sample = Counter(tuple(r) for r in jobs.sample_missing_rows(spark, tables).collect())
    assert not sample - missing
    per_source = Counter()
    for row, n in missing.items():
        per_source[row[1]] += n
    sampled = Counter()
    for row, n in sample.items():
        sampled[row[1]] += n
    assert sampled == Counter({s: min(20, n) for s, n in per_source.items()})


def test_dedupe_log_messages(spark, tables, scratch_dir):
    logs = spark.read.parquet(f"{tables}/log_messages.parquet")
    got = jobs.dedupe_log_messages(spark, tables, out_dir=scratch_dir)
    assert got.count() == got.select("message_id").distinct().count() == logs.select("message_id").distinct().count()
    # Every returned row is a stored row with the smallest received_at of its id.
    first = logs.groupBy("message_id").agg(F.min("received_at").alias("received_at"))
    assert got.join(first, ["message_id", "received_at"], "left_anti").count() == 0
    assert _not_in(got, logs) == 0


def _not_in(a, b):
    """Rows of ``a`` equal (nulls equal) to no row of ``b``."""
    b = b.select([F.col(c).alias(f"_b_{c}") for c in a.columns])
    cond = [a[c].eqNullSafe(b[f"_b_{c}"]) for c in a.columns]
    return a.join(b, cond, "left_anti").count()


def test_stream_parsed_logs_one_row_per_id(spark, tables, scratch_dir):
    got = jobs.stream_parsed_logs(spark, tables, out_dir=scratch_dir)
    parsed = jobs.parsed_logs(spark, tables)
    assert got.count() == got.select("message_id").distinct().count()
    assert _not_in(got, parsed) == 0
    assert got.select("message_id").distinct().count() == parsed.select("message_id").distinct().count()
