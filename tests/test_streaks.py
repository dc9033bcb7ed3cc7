"""Loss streaks: runs of consecutive lossy windows per node."""

import datetime as dt
import os
import random

import pytest

import oracle
from eventrecon import jobs
from eventrecon.plans import many_windows as MW
from eventrecon.reference_sql import LOSS_STREAKS_BY_SOURCE

RATES_SCHEMA = "start timestamp, source string, logged_accounts long, lost_accounts long, loss_rate double"
DAY = dt.timedelta(days=1)


def _brute_force_streaks(rows, step, min_rate, min_logged):
    """Walk each node's windows in time order and cut a run at every window that does not count."""
    counting = {}
    for start, source, logged, lost, rate in rows:
        if source is not None and logged >= min_logged and rate is not None and rate >= min_rate:
            counting.setdefault(source, {})[start] = (logged, lost, rate)
    out = []
    for source, by_start in counting.items():
        starts = sorted(by_start)
        run = [starts[0]]
        for s in starts[1:] + [None]:
            if s is not None and s - run[-1] == step:
                run.append(s)
                continue
            vals = [by_start[x] for x in run]
            out.append((source, run[0], run[-1] + step, len(run), sum(v[0] for v in vals),
                        sum(v[1] for v in vals), max(v[2] for v in vals)))
            if s is not None:
                run = [s]
    return out


def test_streaks_match_brute_force_on_made_up_rates(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 2, 1)
    rows = []
    for source in ["n1", "n2", "n3", None]:
        for d in range(40):
            if rng.random() < 0.2:
                continue  # the node logged nothing that day: a gap ends a run
            logged = rng.choice([0, 3, 10, 12, 50])
            lost = rng.randint(0, logged)
            rate = lost / logged if logged else None
            rows.append((base + d * DAY, source, logged, lost, rate))
    # Odd rows: a rate exactly at the threshold, and a day at exactly the minimum logged count.
    rows.append((base + 45 * DAY, "n1", 10, 1, 0.1))
    rows.append((base + 46 * DAY, "n1", 10, 5, 0.5))
    df = spark.createDataFrame(rows, RATES_SCHEMA)
    got = [tuple(r) for r in MW.loss_streaks(df, DAY, 0.1, 10).collect()]
    want = _brute_force_streaks(rows, DAY, 0.1, 10)
    assert want, "the made-up rates should hold at least one streak"
    assert oracle.same(got, want), oracle.diff(got, want)


def test_streaks_on_hourly_windows(spark):
    hour = dt.timedelta(hours=1)
    base = dt.datetime(2026, 2, 3, 22)
    # Four lossy hours across midnight, then a quiet hour, then one more lossy hour.
    rows = [(base + i * hour, "n1", 20, 10, 0.5) for i in range(4)]
    rows.append((base + 4 * hour, "n1", 20, 0, 0.0))
    rows.append((base + 5 * hour, "n1", 20, 8, 0.4))
    got = sorted(tuple(r) for r in MW.loss_streaks(spark.createDataFrame(rows, RATES_SCHEMA), hour, 0.3, 5).collect())
    assert got == [
        ("n1", base, base + 4 * hour, 4, 80, 40, 0.5),
        ("n1", base + 5 * hour, base + 6 * hour, 1, 20, 8, 0.4),
    ]


def test_streak_report_matches_reference_sql_at_larger_scale(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(tables):
        pytest.skip("no sf0.01 data set")
    df = jobs.loss_streaks_by_source(spark, tables)
    got = [tuple(r) for r in df.collect()]
    cols, want = oracle.duckdb_rows(tables, LOSS_STREAKS_BY_SOURCE)
    assert df.columns == cols
    assert want, "the larger scale should hold at least one lossy day"
    assert oracle.same(got, want), oracle.diff(got, want)
