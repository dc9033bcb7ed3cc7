"""Pairs of installs and deliveries, identities and the repaired table against plain Python."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from eventrecon import jobs
from eventrecon.operators.identities import resolve_identities
from eventrecon.operators.pairing import pair_with_deliveries
from eventrecon.plans import repair as R
from eventrecon.sources.tables import Tables

START = dt.datetime(2026, 2, 3)


def _plain_pairs(events, deliveries):
    """Deliveries choose one after the other, each looking at all free events of its account."""
    free, taken = set(events), {}
    for at, account in sorted({(a, k) for a, k in deliveries if k and k > 0}):
        near = [e for e in free if e[3] == account and at - dt.timedelta(hours=24) <= e[1] <= at + dt.timedelta(seconds=5)]
        if near:
            last = max(near, key=lambda e: (e[1], e[0], e[2] is not None, e[2] or ""))
            free.remove(last)
            taken[last] = at
    return {(*e, taken.get(e)) for e in set(events)}


@pytest.mark.parametrize("seed", range(3))
def test_each_delivery_takes_the_latest_free_install(spark, scratch_dir, seed):
    """Made-up installs and deliveries, many of one account, on few distinct seconds so that ties are common."""
    rng = random.Random(seed)
    def time():
        return START + dt.timedelta(seconds=rng.choice([5, 600, 7200]) * rng.randrange(60))
    accounts = [1, 1, 1, 2, 3, 0, None]
    events = [(f"m{rng.randrange(40)}", time(), rng.choice(["a", "b", None]), rng.choice(accounts)) for _ in range(250)]
    deliveries = [(time(), rng.choice(accounts)) for _ in range(200)]
    df = spark.createDataFrame(events + events[:20], "message_id string, timestamp timestamp, source string, payment_account_id long")
    arrived = spark.createDataFrame(deliveries + deliveries[:20], "datetime timestamp, payment_account_id long")
    got = [tuple(r) for r in pair_with_deliveries(df, arrived, f"{scratch_dir}/pairs").collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_pairs(events, deliveries)


def test_pairs_of_the_packaged_job(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    got = jobs.pair_installs_with_deliveries(spark, tables, f"{scratch_dir}/out")
    logs, warehouse, streams, phrase, event = jobs._install_tables(spark, tables)
    installs = R.logged_installs(logs, streams, phrase).select("message_id", "timestamp", "source", "payment_account_id").collect()
    deliveries = warehouse.where(F.col("event") == event).select("datetime", "payment_account_id").collect()
    want = _plain_pairs([tuple(r) for r in installs], [tuple(r) for r in deliveries])
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    nodes = spark.read.parquet(f"{scratch_dir}/out/nodes").agg(F.sum("installs"), F.sum("lost_installs")).first()
    assert tuple(nodes) == (len(want), sum(r[-1] is None for r in want))


def _plain_identities(records):
    group = {}
    for ids, *_ in records:
        merged = set(ids).union(*[group.get(i, ()) for i in ids])
        group |= dict.fromkeys(merged, merged)
    flags = [{i for ids, *f in records if f[n] for i in ids} for n in range(2)]
    return {(i, min(g), *[bool(g & f) for f in flags]) for i, g in group.items()}


def test_identities_of_long_chains_and_common_ids(spark, scratch_dir):
    """Made-up ids: a chain of 60, one id on a third of all rows, single ids and a row without any."""
    rng = random.Random(5)
    chain = [([f"user:{i}", f"user:{i + 1}"], i == 7, False) for i in range(60)]
    common = [(["account:1", f"device:{i}"], False, i == 3) for i in range(60)]
    rest = [([f"unified:{rng.randrange(80)}" for _ in range(rng.randrange(4))], rng.random() < 0.1, False) for _ in range(60)]
    records = chain + common + rest
    df = spark.createDataFrame(records, "ids array<string>, logged boolean, delivered boolean")
    got = [tuple(r) for r in resolve_identities(df, f"{scratch_dir}/ids").collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_identities(records)


def test_identities_of_the_packaged_job(spark, data_root, scratch_dir):
    got = jobs.resolve_identities(spark, os.path.join(data_root, "odd"), f"{scratch_dir}/out").collect()
    records = spark.read.parquet(f"{scratch_dir}/out/records").select("ids", "logged", "delivered").collect()
    assert {(f"{r.id_type}:{r.id}", r.identity, r.logged, r.delivered) for r in got} == _plain_identities([tuple(r) for r in records])
    lost = {r.identity for r in got if r.logged and not r.delivered}
    assert {r.identity for r in spark.read.parquet(f"{scratch_dir}/out/undelivered").collect()} == lost


def test_a_repaired_table_needs_no_repair(spark, data_root, scratch_dir):
    once = R.repair_events(Tables(spark, os.path.join(data_root, "odd")).warehouse_events, f"{scratch_dir}/once")
    twice = R.repair_events(once, f"{scratch_dir}/twice")
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0
