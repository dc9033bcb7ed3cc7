"""Comparing search exports with the log, against plain Python on the same rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventrecon import jobs
from eventrecon.operators import logs as L
from eventrecon.operators.intervals import join_intervals
from eventrecon.sources.export_pages import body_records
from eventrecon.sources.tables import Tables


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_slices_match_plain_sets(spark, data_root, scratch_dir, dataset):
    t = Tables(spark, os.path.join(data_root, dataset))
    got = {(r.slice_start, r.slice_end): tuple(r)[2:] for r in jobs.audit_exports_against_log(
        spark, t.root, scratch_dir).collect()}
    exported = {}
    for p in t.export_pages.collect():
        messages = {m for _, _, _, m in body_records(p.body) if m is not None} if p.http_status == 200 else set()
        exported.setdefault((p.slice_start, p.slice_end), set()).update(messages)
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    rows = L.filter_phrase(L.filter_streams(t.log_messages, streams), jobs.MAIN_RUN.phrase).collect()
    want, lacking = {}, set()
    for (start, end), found in exported.items():
        logged = {r.message for r in rows if start <= r.timestamp < end}
        want[start, end] = len(logged), len(found), len(logged - found), len(found - logged)
        lacking |= {(start, m) for m in logged - found}
    assert got == want
    written = spark.read.parquet(f"{scratch_dir}/not_exported").select("slice_start", "message").distinct().collect()
    assert {tuple(r) for r in written} == lacking


def test_each_point_meets_the_intervals_that_hold_it(spark):
    at = dt.datetime(2026, 2, 1)

    def hours(h):
        return at + dt.timedelta(hours=h)

    points = spark.createDataFrame([(i, hours(i / 2)) for i in range(100)] + [(None, None)], "p long, time timestamp")
    spans = [(0, 1, 7), (1, 6, 6), (2, 3, 48), (3, 9, 8), (4, None, 5), (5, 49, 60)]
    intervals = spark.createDataFrame([(i, None if a is None else hours(a), hours(b)) for i, a, b in spans],
                                      "i long, start timestamp, end timestamp")
    for width in (1, 5, 200):
        for included in (False, True):
            got = join_intervals(points, intervals, "time", "start", "end", dt.timedelta(hours=width), end_included=included)
            want = {(p, i) for p in range(100) for i, a, b in spans
                    if a is not None and a <= p / 2 and (p / 2 < b or included and a <= p / 2 == b)}
            assert sorted(tuple(r) for r in got.select("p", "i").collect()) == sorted(want)
    assert got.where(F.col("p").isNull()).count() == 0
