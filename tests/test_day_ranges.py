"""Losses for every range of days, against one reconciliation per range."""

import datetime as dt
import random

from eventrecon.config import ReconcileParams
from eventrecon.plans.day_ranges import losses_by_date_range
from eventrecon.plans.reconcile import Reconciliation

FIRST, DAYS = dt.date(2026, 2, 1), 4


def test_ranges_equal_single_runs(spark, scratch_dir):
    """Made-up rows on every sixth hour, so many lie on the midnight that two days share."""
    choose = random.Random(2)
    start = dt.datetime(2026, 2, 1)

    def time():
        return start + dt.timedelta(hours=6 * choose.randint(-1, 4 * DAYS + 1))

    logs = [("m", time(), choose.choice(["n1", "n2", None]), "s", f"check payment_account_id={choose.choice([0, 1, 2, 3, 4, 5, 'x'])}")
            for _ in range(25)]
    logs = spark.createDataFrame(logs, "message_id string, timestamp timestamp, source string, stream_id string, message string")
    rows = [(t.date() + dt.timedelta(days=choose.choice([0, 0, 0, -1])), t, "install", choose.randint(0, 4)) for t in (time() for _ in range(9))]
    warehouse = spark.createDataFrame(rows, "date date, datetime timestamp, event string, payment_account_id long")
    found = losses_by_date_range(logs, warehouse, ("s",), "check", "install", FIRST, FIRST + dt.timedelta(days=DAYS - 1), scratch_dir)
    got = {}
    for r in found.collect():
        got.setdefault((r.first_day, r.last_day), {})[r.source] = r.logged_accounts, r.lost_accounts
    for i in range(DAYS):
        for j in range(i, DAYS):
            first, last = FIRST + dt.timedelta(days=i), FIRST + dt.timedelta(days=j)
            end = dt.datetime.combine(last, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
            run = Reconciliation(logs, warehouse, ReconcileParams(as_of=end, hours=24 * (j - i + 1), streams=("s",), phrase="check", event="install"))
            lost = {r.source: r.lost_accounts for r in run.losses.collect()}
            logged = {}
            for r in run.keyed.where("source is not null").collect():
                logged.setdefault(r.source, set()).add(r.payment_account_id)
            want = {s: (len(k - {None}), lost.get(s, 0)) for s, k in logged.items()}
            assert got.pop((first, last), {}) == want
    assert not got
