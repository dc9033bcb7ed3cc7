"""Streaming ingest and loss monitoring.

Four queries, each given a streaming DataFrame and an output folder:

* :func:`parsed_logs_stream` appends parsed log rows, each message id once;
* :func:`phrase_volume_stream` keeps per-node counts of phrase messages in
  ten-minute event-time windows;
* :func:`losses_stream` keeps the per-node loss report of one log window
  current as log rows arrive;
* :func:`export_ingest_stream` turns search-API responses into typed log rows,
  each page once.

Layout of an output folder: ``_checkpoint`` (offsets and state), plus the
query's tables.  Tables written by ``foreachBatch`` hold a folder per batch
(``batch_id=N``) or merged runs of batches (:mod:`eventrecon.streaming.runs`), and
a batch that is replayed after a failure replaces its earlier attempt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventrecon.config import ID_FIELDS, ReconcileParams
from eventrecon.functions.messages import field_value, typed_key, with_id_fields
from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.sources import export_pages as X
from eventrecon.streaming.runs import RunTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of ``table_dir/batch_id=N`` partitions whose write completed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows of the completed batch partitions."""
    ids = _committed_batches(spark, table_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{table_dir}/batch_id={b}" for b in ids]
    return spark.read.schema(schema).parquet(*paths)


def start_query(writer, out_dir: str, once: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of the JVM heap.

    State of deduplication and aggregation grows with distinct keys; RocksDB
    keeps it out of the heap.  Takes effect for queries started afterwards
    with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# --- parsed logs --------------------------------------------------------------

def parsed_logs_stream(logs: DataFrame, out_dir: str, fields=ID_FIELDS, once: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append parsed rows to ``out_dir/parsed``, dropping message ids seen in any earlier batch.

    Deduplication keeps one row per message id in the state store; the file
    sink commits each batch's files with the offsets, so a restart neither
    loses nor repeats a message.
    """
    rows = logs.select("message_id", "timestamp", "source", "message").dropDuplicates(["message_id"])
    parsed = with_id_fields(rows, "message", fields).drop("message")
    writer = parsed.writeStream.format("parquet").option("path", f"{out_dir}/parsed").outputMode("append")
    return start_query(writer, out_dir, once, processing_time)


def read_parsed_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/parsed")


# --- phrase volume per ten-minute window ----------------------------------------

WINDOW_COUNTS_SCHEMA = "window_start timestamp, source string, k bigint, rows bigint"


def _volume_updates(out_dir: str) -> RunTable:
    return RunTable(f"{out_dir}/updates", WINDOW_COUNTS_SCHEMA, lambda rows, oldest: rows.groupBy(
        "window_start", "source", "k").agg(F.max("rows").alias("rows")))


def phrase_volume_stream(logs: DataFrame, out_dir: str, streams, phrase: str, key: str = "payment_account_id",
                         window: str = "10 minutes", once: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Running row counts per (window, node, account) of phrase messages.

    The stateful aggregation emits, after each batch, the groups whose count
    changed with their full count; those updates are merged in ``out_dir/updates``.
    Counts only grow, so the latest update of a group is its largest, and a
    replayed batch changes nothing.  No watermark: late rows still count, at
    the cost of state that grows with the number of groups.
    """
    rows = L.filter_phrase(L.filter_streams(logs, streams), phrase)
    keyed = rows.select(
        F.window("timestamp", window).start.alias("window_start"),
        "source",
        typed_key(field_value("message", key)).alias("k"),
    )
    counts = keyed.groupBy("window_start", "source", "k").agg(F.count(F.lit(1)).alias("rows"))
    updates = _volume_updates(out_dir)
    writer = counts.writeStream.outputMode("update").foreachBatch(updates.add)
    return start_query(writer, out_dir, once, processing_time)


def read_phrase_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages and distinct typed accounts per (window start, node)."""
    return _volume_updates(out_dir).rows(spark).groupBy("window_start", "source").agg(
        F.sum("rows").cast("long").alias("messages"), F.count("k").alias("accounts")
    )


# --- loss monitor -------------------------------------------------------------

def _pairs_schema(key: str) -> str:
    return f"{key} bigint, source string, first_ts timestamp"


def loss_report(pairs: DataFrame, warehouse: DataFrame, params: ReconcileParams) -> DataFrame:
    """Per-node lost accounts from (key, source, first logged time) pairs of a window.

    The alignment bound is the earliest time over all pairs, with or without
    key or node, exactly as in the batch report.
    """
    key = params.key
    bound = pairs.agg(F.min("first_ts")).scalar()
    delivered = warehouse.where(
        (F.col("date") >= F.lit(params.date_bound)) & (F.col("event") == F.lit(params.event))
        & (F.col(key) > 0) & (F.col("datetime") >= bound)
    )
    keys = M.delivered_keys(delivered.select(key), key)
    return M.losses_by_source(pairs.select(key, "source"), keys, key)


def losses_stream(logs: DataFrame, open_warehouse: Callable[[], DataFrame], params: ReconcileParams, out_dir: str,
                  streams=L.FROM_PARAMS, once: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the per-node loss report of one log window current.

    The stream is reduced in the state store to one row per (account, node)
    with its earliest time, emitted when it changes.  After batch N the pair
    table ``out_dir/pairs/batch_id=N`` is the previous pair table merged with
    the batch's changes (a snapshot, so each batch reads one bounded table,
    not every earlier change), and the report is recomputed from it and the
    warehouse table as ``open_warehouse`` finds it then, into ``out_dir/report/batch_id=N``.  A
    replayed batch rebuilds the same snapshot from the same inputs, so replays
    and restarts do not double count.  Snapshots older than the previous one
    that this query wrote itself are removed as it goes.
    """
    key = params.key
    streams = params.streams if streams is L.FROM_PARAMS else streams
    rows = L.filter_time(L.filter_phrase(L.filter_streams(logs, streams), params.phrase),
                         params.window_start, params.as_of)
    keyed = L.with_key(rows.select("timestamp", "source", "message"), key).drop("message")
    pairs = keyed.groupBy(key, "source").agg(F.min("timestamp").alias("first_ts"))
    pairs_dir, report_dir = f"{out_dir}/pairs", f"{out_dir}/report"
    written: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in _committed_batches(spark, pairs_dir) if b < batch_id]
        previous = (spark.read.schema(_pairs_schema(key)).parquet(f"{pairs_dir}/batch_id={earlier[-1]}")
                    if earlier else spark.createDataFrame([], _pairs_schema(key)))
        merged = previous.unionByName(batch.select(key, "source", "first_ts")).groupBy(key, "source").agg(
            F.min("first_ts").alias("first_ts")
        )
        write_batch(merged, pairs_dir, batch_id)
        snapshot = spark.read.schema(_pairs_schema(key)).parquet(f"{pairs_dir}/batch_id={batch_id}")
        write_batch(loss_report(snapshot, open_warehouse(), params), report_dir, batch_id)
        written.append(batch_id)
        for old in [b for b in written if b < batch_id and b != (earlier[-1] if earlier else None)]:
            _delete(spark, f"{pairs_dir}/batch_id={old}")
            written.remove(old)

    writer = pairs.writeStream.outputMode("update").foreachBatch(apply)
    return start_query(writer, out_dir, once, processing_time)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_loss_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report of the latest completed batch."""
    ids = _committed_batches(spark, f"{out_dir}/report")
    if not ids:
        return spark.createDataFrame([], "source string, lost_accounts bigint")
    return spark.read.parquet(f"{out_dir}/report/batch_id={ids[-1]}")


# --- search-API responses -----------------------------------------------------

SEEN_SCHEMA = "slice_start timestamp, page_offset int"
LOG_ROWS_SCHEMA = "timestamp timestamp, source string, message string, slice_start timestamp, page_offset int"


def export_ingest_stream(pages: DataFrame, out_dir: str, once: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Typed log rows from each page's first successful response, across all batches.

    Within a batch the earliest-fetched successful response of each (slice,
    offset) is kept, and pages already taken by an earlier batch are dropped
    with an anti join on ``out_dir/seen``.  Records go to ``out_dir/logs``,
    records whose time does not parse to ``out_dir/quarantine``.
    """
    logs_dir, bad_dir = f"{out_dir}/logs", f"{out_dir}/quarantine"
    seen = RunTable(f"{out_dir}/seen", SEEN_SCHEMA, lambda rows, oldest: rows.distinct())

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = Window.partitionBy("slice_start", "page_offset").orderBy("fetched_at", "request_id")
        ok = X.successful(batch).withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
        earlier = seen.rows(spark, batch_id, among=ok.select("slice_start", "page_offset"))
        new = ok.join(earlier, ["slice_start", "page_offset"], "left_anti")
        new = new.persist()
        try:
            recs = X.typed_records(new)
            write_batch(recs.where(F.col("timestamp").isNotNull()).select(
                "timestamp", "source", "message", "slice_start", "page_offset"), logs_dir, batch_id)
            write_batch(recs.where(F.col("timestamp").isNull()).select(
                "request_id", "record_no", "timestamp_text", "source", "message"), bad_dir, batch_id)
            seen.add(new.select("slice_start", "page_offset"), batch_id)
        finally:
            new.unpersist()

    writer = pages.writeStream.foreachBatch(apply)
    return start_query(writer, out_dir, once, processing_time)


def read_export_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/logs", LOG_ROWS_SCHEMA)


def run_to_end(query: StreamingQuery, timeout: dt.timedelta | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    if timeout is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout.total_seconds())
    if query.exception() is not None:
        raise query.exception()
