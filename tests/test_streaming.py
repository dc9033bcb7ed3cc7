"""Streaming jobs: results after stops and restarts equal one batch run over the whole table."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from eventrecon import jobs
from eventrecon.functions.messages import field_value, typed_key
from eventrecon.operators import logs as L
from eventrecon.reference_sql import STREAM_UNDELIVERED_INSTALLS
from eventrecon.sources import export_pages as X
from eventrecon.sources.tables import Tables
from eventrecon.streaming import monitors as ST
from eventrecon.streaming import undelivered as UD
from eventrecon.streaming.runs import RunTable
from eventrecon.streaming.sources import stream_parquet


def _split(src: str, folder: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the table as ``parts`` files, oldest modification time first."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), _hidden(path))
    return paths


def _hidden(path: str) -> str:
    # Files whose name starts with a dot are invisible to Spark's file listing.
    folder, name = os.path.split(path)
    return os.path.join(folder, "." + name)


def _release(paths):
    """Make the given files visible to the stream, one modification time after another."""
    for p in paths:
        os.rename(_hidden(p), p)
        time.sleep(0.01)


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _two_runs(spark, src, scratch_dir, start, sort_by=None):
    """Run the query on half the files, stop, add the rest and restart from the checkpoint."""
    paths = _split(src, f"{scratch_dir}/in", 4, sort_by)
    _release(paths[:2])
    ST.run_to_end(start(stream_parquet(spark, f"{scratch_dir}/in", max_files_per_trigger=1)))
    _release(paths[2:])
    ST.run_to_end(start(stream_parquet(spark, f"{scratch_dir}/in", max_files_per_trigger=1)))


def test_parsed_logs_once_per_message(spark, tables, scratch_dir):
    out = f"{scratch_dir}/out"
    src = Tables(spark, tables).path("log_messages")
    _two_runs(spark, src, scratch_dir, lambda s: ST.parsed_logs_stream(s, out))
    got = ST.read_parsed_logs(spark, out)
    batch = jobs.parsed_logs(spark, tables)
    assert got.count() == got.select("message_id").distinct().count() == batch.select("message_id").distinct().count()
    assert _rows(got) == _rows(batch.dropDuplicates(["message_id"]))


def test_loss_monitor_matches_batch_report(spark, tables, scratch_dir):
    t = Tables(spark, tables)
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    out = f"{scratch_dir}/out"
    _two_runs(spark, t.path("log_messages"), scratch_dir,
              lambda s: ST.losses_stream(s, lambda: t.warehouse_events, jobs.MAIN_RUN, out, streams))
    assert _rows(ST.read_loss_report(spark, out)) == _rows(jobs.losses_by_source(spark, tables))


def test_phrase_volume_matches_brute_force(spark, tables, scratch_dir):
    t = Tables(spark, tables)
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    out = f"{scratch_dir}/out"
    _two_runs(spark, t.path("log_messages"), scratch_dir,
              lambda s: ST.phrase_volume_stream(s, out, streams, jobs.MAIN_RUN.phrase))
    rows = L.filter_phrase(L.filter_streams(t.log_messages, streams), jobs.MAIN_RUN.phrase)
    want = rows.groupBy(F.window("timestamp", "10 minutes").start.alias("window_start"), "source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(typed_key(field_value("message", "payment_account_id"))).alias("accounts"),
    )
    assert _rows(ST.read_phrase_volume(spark, out)) == _rows(want)


def test_export_ingest_takes_each_page_once(spark, tables, scratch_dir):
    t = Tables(spark, tables)
    out = f"{scratch_dir}/out"
    _two_runs(spark, t.path("export_pages"), scratch_dir, lambda s: ST.export_ingest_stream(s, out),
              sort_by="fetched_at")
    want = X.typed_records(X.earliest_responses(t.export_pages)).where(F.col("timestamp").isNotNull()).select(
        "timestamp", "source", "message", "slice_start", "page_offset")
    assert _rows(ST.read_export_logs(spark, out)) == _rows(want)


def _undelivered(spark, t, folder, out):
    streams = L.resolve_streams(t.log_streams, jobs.STREAM_TITLE)
    logs, warehouse = (stream_parquet(spark, f"{folder}/{name}", max_files_per_trigger=1) for name in ("logs", "warehouse"))
    ST.run_to_end(UD.undelivered_installs_stream(logs, warehouse, out, streams, jobs.MAIN_RUN.phrase, jobs.MAIN_RUN.event))


@pytest.mark.parametrize("late", ["logs", "warehouse", "both"])
def test_undelivered_installs_in_any_order(spark, tables, scratch_dir, late):
    """One side comes after the other, or both in turn; the query stops and restarts in between."""
    t = Tables(spark, tables)
    parts = {"logs": _split(t.path("log_messages"), f"{scratch_dir}/logs", 3, "message_id"),
             "warehouse": _split(t.path("warehouse_events"), f"{scratch_dir}/warehouse", 3, "inserted_at")}
    for name, paths in parts.items():
        _release(paths[:1] if name == late else paths[:2] if late == "both" else paths)
    _undelivered(spark, t, scratch_dir, f"{scratch_dir}/out")
    before = UD.read_undelivered_installs(spark, f"{scratch_dir}/out").count()
    for name, paths in parts.items():
        _release([p for p in paths if not os.path.exists(p)])
    _undelivered(spark, t, scratch_dir, f"{scratch_dir}/out")
    _, want = oracle.duckdb_rows(tables, STREAM_UNDELIVERED_INSTALLS)
    got = [tuple(r) for r in UD.read_undelivered_installs(spark, f"{scratch_dir}/out").collect()]
    assert oracle.same(got, want), oracle.diff(got, want)
    if late == "warehouse":
        changes = spark.read.parquet(f"{scratch_dir}/out/alerts")
        assert before > len(got) and changes.where("withdrawn").count() > 0


def test_runs_of_batches_stay_few_and_survive_replays(spark, scratch_dir):
    def table():
        return RunTable(f"{scratch_dir}/t", "k long, n long", lambda rows, oldest: rows.groupBy("k").agg(F.max("n").alias("n")))

    runs = table()
    for batch in range(11):
        rows = spark.createDataFrame([(batch % 3, batch), (100 + batch, 0)], "k long, n long")
        runs.add(rows, batch)
        if batch % 4 == 3:
            runs = table()  # a restart, which replays the batch
            runs.add(rows, batch)
        assert len(runs._runs(spark, None)) <= 4
    want = [(0, 9), (1, 10), (2, 8)] + [(100 + b, 0) for b in range(11)]
    assert _rows(runs.rows(spark)) == sorted(want, key=repr)
    assert _rows(runs.rows(spark, before=9, among=spark.createDataFrame([(0,), (0,)], "k long"))) == [(0, 6)]
