"""Packaged report jobs over one data set folder.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir`` and returns a lazy DataFrame (jobs whose purpose is to write
output write it first, under ``spark.checkpoint.dir``, and return what they
wrote).  The default run is the February reconciliation of the install-check
stream: the 72 hours before 2026-02-16 00:00 UTC, node ``lg-n06`` for the
status summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrecon.config import ID_FIELDS, ReconcileParams, utc
from eventrecon.functions.messages import typed_key
from eventrecon.operators import asof as AS
from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.operators import quality as Q
from eventrecon.operators import warehouse as W
from eventrecon.plans import causes as C
from eventrecon.plans import day_ranges as DR
from eventrecon.plans import exports as EX
from eventrecon.plans import hourly_summaries as HS
from eventrecon.plans import incremental as INC
from eventrecon.plans import many_windows as MW
from eventrecon.plans import repair as R
from eventrecon.plans import sinks as S
from eventrecon.plans.reconcile import Reconciliation
from eventrecon.sources import export_pages as X
from eventrecon.sources import warehouse as WS
from eventrecon.session import new_output_dir
from eventrecon.sources.tables import Tables
from eventrecon.streaming import monitors as ST
from eventrecon.streaming import undelivered as UD
from eventrecon.streaming.sources import stream_parquet

STREAM_TITLE = "app install checks"
MAIN_RUN = ReconcileParams(as_of=utc(2026, 2, 16), hours=72, node="lg-n06")


def _run(spark: SparkSession, tables_dir: str, params: ReconcileParams = MAIN_RUN,
         title: str = STREAM_TITLE) -> tuple[Tables, Reconciliation]:
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, title)
    return t, Reconciliation(t.log_messages, t.warehouse_events, params, streams)


# --- the log window -----------------------------------------------------------

def select_log_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir)[1].window


def earliest_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.earliest_log_time(_run(spark, tables_dir)[1].window)


def limit_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.limit_logs(_run(spark, tables_dir)[1].window, offset=1000, size=1000)


def preview_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.preview_logs(_run(spark, tables_dir)[1].window)


def parsed_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the parsed log table (identifiers as verbatim text) as Parquet; returns the written table."""
    out_dir = out_dir or new_output_dir(spark, "parsed_logs")
    L.parsed_logs(Tables(spark, tables_dir).log_messages).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def typed_log_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.typed_log_keys(Tables(spark, tables_dir).log_messages)


# --- the warehouse side -------------------------------------------------------

def delivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir)[1].delivered


def align_to_log_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir)[1].aligned


def lookback_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lookback_date(Tables(spark, tables_dir).check_runs)


# --- matching and summaries ---------------------------------------------------

def match_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the merged report as a headed CSV folder; returns the merged rows."""
    merged = _run(spark, tables_dir)[1].merged
    S.write_csv(merged, out_dir or new_output_dir(spark, "merged"), "merged")
    return merged


def missing_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the missing report as a headed CSV folder; returns the missing rows."""
    missing = _run(spark, tables_dir)[1].missing
    S.write_csv(missing, out_dir or new_output_dir(spark, "missing"))
    return missing


def losses_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir)[1].losses


def accounts_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir)[1].status_counts()


def status_counts_all_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.status_counts_all_nodes(r.keyed, r.keys, r.key)


def loss_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.loss_rate_by_source(r.keyed, r.keys, r.key)


def right_only_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.right_only_accounts(r.keyed, r.aligned, r.key)



def delivered_without_log_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned deliveries of the main run per platform whose account no window row mentions."""
    t, r = _run(spark, tables_dir)
    p = r.params
    delivered = W.delivered_events(t.warehouse_events, p.date_bound, p.event, r.key, extra=("platform",))
    return M.unlogged_deliveries_by(r.keyed, W.align_to_log_start(delivered, r.window), ["platform"], r.key)

def full_status_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.full_status_by_account(r.keyed, r.aligned, r.key)


def cross_node_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.cross_node_losses(r.keyed, r.keys, r.key)


def lost_accounts_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    keyed = L.keyed_window(r.window, r.key, verbatim_device=True)
    return M.lost_accounts_detail(M.missing_events(keyed, r.keys, r.key), r.key)


def top_lost_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.top_lost_accounts(r.missing, 20, r.key)


def top_fanout_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.top_fanout_accounts(r.keyed, r.aligned, 20, r.key)


def sample_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sample_missing_rows(_run(spark, tables_dir)[1].missing, 20)


def missing_devices_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    keyed = L.keyed_window(r.window, r.key, verbatim_device=True)
    missing = M.missing_events(keyed, r.keys, r.key).where(F.col("source").isNotNull())
    return missing.groupBy("source").agg(
        F.count(F.lit(1)).alias("missing_rows"),
        F.count_distinct(r.key).alias("lost_accounts"),
        F.count_distinct("device_id").alias("lost_devices"),
    )


def losses_by_source_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    missing = r.missing.where(F.col("source").isNotNull())
    return missing.groupBy("source", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count_distinct(r.key).alias("lost_accounts"),
        F.count(F.lit(1)).alias("missing_rows"),
    )


def reconcile_by_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, r = _run(spark, tables_dir, MAIN_RUN.with_(key="user_id"))
    return r.losses.withColumnRenamed("lost_accounts", "lost_users")


def losses_by_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    r = Reconciliation(t.log_messages, t.warehouse_events, MAIN_RUN, streams=None)
    return M.losses_by(r.keyed, r.keys, ["stream_id", "source"], r.key)


def approx_losses_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    return M.losses_by_source(r.keyed, r.keys, r.key, approx=True)



def losses_by_app_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged and lost accounts of the main run per client platform and version."""
    t, r = _run(spark, tables_dir)
    return M.losses_by_client(r.keyed, r.keys, W.latest_client(t.warehouse_events, r.key), r.key)

def losses_rollup_by_datacenter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, r = _run(spark, tables_dir)
    lost = r.missing.where(F.col("source").isNotNull()).select("source", r.key).distinct()
    nodes = t.log_nodes.select("source", "datacenter")
    placed = lost.join(nodes, "source", "left").withColumn("datacenter", F.coalesce("datacenter", F.lit("unknown")))
    return placed.rollup("datacenter", "source").agg(F.count_distinct(r.key).alias("lost_accounts"))


def key_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.key_quality_by_source(_run(spark, tables_dir)[1].window)


def logged_vs_delivered_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    logs = L.filter_phrase(L.filter_streams(t.log_messages, streams), MAIN_RUN.phrase)
    logged = logs.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("logged"))
    wh = t.warehouse_events.where((F.col("event") == MAIN_RUN.event) & (F.col(MAIN_RUN.key) > 0))
    delivered = wh.groupBy(F.date_trunc("hour", "datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("delivered")
    )
    return logged.join(delivered, "hour", "full").select(
        "hour", F.coalesce("logged", F.lit(0)).alias("logged"), F.coalesce("delivered", F.lit(0)).alias("delivered")
    )


def first_delivery_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    k = r.key
    matched = r.keyed.where(F.col(k) > 0).join(r.keys, k, "left_semi")
    out = AS.first_delivery_asof(matched.select("message_id", "timestamp", k), r.aligned, k)
    delay = (F.unix_micros("delivered_at") - F.unix_micros("timestamp")) / 1000.0
    return out.select("message_id", "timestamp", k, "delivered_at", delay.alias("delay_ms"))


def delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _run(spark, tables_dir)[1]
    k = r.key
    matched = r.keyed.where((F.col(k) > 0) & F.col("source").isNotNull()).join(r.keys, k, "left_semi")
    rows = matched.select("source", "timestamp", k)
    delay = (F.unix_micros("delivered_at") - F.unix_micros("timestamp")) / 1000.0
    delays = AS.first_delivery_asof(rows, r.aligned, k).select("source", delay.alias("d")).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], 10_000)
    return delays.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "source", "rows", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def near_miss_losses(spark: SparkSession, tables_dir: str, tolerance_seconds: int = 60) -> DataFrame:
    t, r = _run(spark, tables_dir)
    k = r.key
    bound = r.window.agg(F.min("timestamp")).scalar()
    since = F.lit(MAIN_RUN.date_bound)
    early = F.col("datetime") >= bound - F.make_dt_interval(secs=F.lit(tolerance_seconds))
    before = early & (F.col("datetime") < bound) & (F.col("date") >= since)
    date_filter = (F.col("datetime") >= bound) & (F.col("date") < since)
    near = t.warehouse_events.where((F.col("event") == MAIN_RUN.event) & (F.col(k) > 0) & (before | date_filter))
    lost = r.missing.where(F.col(k) > 0).select(k).distinct()
    per_key = near.join(lost, k, "left_semi").groupBy(k).agg(
        F.max(F.when(before, F.col("datetime"))).alias("_before"),
        F.min(F.when(date_filter, F.col("datetime"))).alias("_datef"),
    )
    return per_key.select(
        k,
        F.when(F.col("_before").isNotNull(), F.lit("before_alignment")).otherwise(F.lit("date_filter")).alias("reason"),
        F.coalesce("_before", "_datef").alias("nearest"),
    )


def losses_as_known_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, r = _run(spark, tables_dir)
    k = r.key
    p = MAIN_RUN
    wh = t.warehouse_events.where(
        (F.col("date") >= F.lit(p.date_bound)) & (F.col("event") == p.event) & (F.col(k) > 0)
    )
    wh = W.align_to_log_start(wh, r.window)
    known = wh.groupBy(k).agg(F.max(F.col("inserted_at") <= F.lit(p.as_of)).alias("_known"))
    per_key = r.keyed.where(F.col("source").isNotNull()).groupBy(k).agg(F.collect_set("source").alias("_s"))
    positive = per_key.where(F.col(k) > 0).join(known, k, "left")
    other = per_key.where(~(F.col(k) > 0) | F.col(k).isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    marked = positive.unionByName(other)
    lost_run = F.when(F.coalesce("_known", F.lit(False)) == F.lit(False), F.col(k))
    lost_final = F.when(F.col("_known").isNull(), F.col(k))
    out = (
        marked.select(k, "_known", F.explode("_s").alias("source"))
        .groupBy("source")
        .agg(F.count(lost_run).alias("lost_at_run"), F.count(lost_final).alias("lost_final"))
    )
    return out.withColumn("recovered", F.col("lost_at_run") - F.col("lost_final")).where(F.col("lost_at_run") > 0)


# --- data quality -------------------------------------------------------------

def duplicate_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_log_messages(Tables(spark, tables_dir).log_messages)


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_log_rows(Tables(spark, tables_dir).log_messages)


def log_volume_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.log_volume_by_minute(Tables(spark, tables_dir).log_messages, MAIN_RUN.phrase)


def log_gap_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.log_gap_detection(Tables(spark, tables_dir).log_messages, 15.0)


def message_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.message_key_inventory(Tables(spark, tables_dir).log_messages)


def unknown_streams_and_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.unknown_streams_and_sources(t.log_messages, t.log_streams, t.log_nodes)


def warehouse_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.warehouse_duplicate_rows(Tables(spark, tables_dir).warehouse_events)


def warehouse_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.warehouse_date_mismatch(Tables(spark, tables_dir).warehouse_events)


def late_inserted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_inserted_rows(Tables(spark, tables_dir).warehouse_events)


def event_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.event_volume_by_hour(Tables(spark, tables_dir).warehouse_events)


def delivered_accounts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.delivered_accounts_by_day(Tables(spark, tables_dir).warehouse_events, MAIN_RUN.event)


def device_account_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.device_account_conflicts(Tables(spark, tables_dir).warehouse_events)


def top_warehouse_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.top_warehouse_accounts(Tables(spark, tables_dir).warehouse_events, 10)


def approx_distinct_accounts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_distinct_accounts_by_day(Tables(spark, tables_dir).warehouse_events)


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ingest_lag_quantiles(Tables(spark, tables_dir).warehouse_events)


# --- search-API exports -------------------------------------------------------

def log_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.log_csv_scan(Tables(spark, tables_dir).export_pages)


def union_log_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.union_log_batches(Tables(spark, tables_dir).export_pages)


def normalize_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.normalize_utc(Tables(spark, tables_dir).export_pages)


def export_slice_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.export_slice_completeness(Tables(spark, tables_dir).export_pages)


# --- many windows in one job --------------------------------------------------

def sliding_window_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    return MW.sliding_window_losses(
        spark, t.log_messages, t.warehouse_events, streams, utc(2026, 2, 2), utc(2026, 3, 1),
        dt.timedelta(hours=1), 24, MAIN_RUN.phrase, MAIN_RUN.event,
    ).select("as_of", "source", "lost_accounts")


def losses_by_date_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logged and lost accounts per node for every range of days of February 2026, for a dashboard with free periods."""
    out_dir = out_dir or new_output_dir(spark, "losses_by_date_range")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    return DR.losses_by_date_range(t.log_messages, t.warehouse_events, streams, MAIN_RUN.phrase, MAIN_RUN.event,
                                   dt.date(2026, 2, 1), dt.date(2026, 3, 1), out_dir)


def lookback_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    return MW.lookback_sensitivity(
        spark, t.log_messages, t.warehouse_events, streams, utc(2026, 2, 20, 12), [6, 12, 24, 48, 72, 168],
        MAIN_RUN.phrase, MAIN_RUN.event,
    ).select("hours", "source", "lost_accounts")


def loss_rate_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily logged and lost accounts per node for February 2026, to date a node's outage."""
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    days = [dt.date(2026, 2, 1) + dt.timedelta(days=i) for i in range(28)]
    return MW.daily_loss_rates(spark, t.log_messages, t.warehouse_events, streams, days,
                               MAIN_RUN.phrase, MAIN_RUN.event)



# Loss streaks are judged on UTC days: a node logs enough accounts in a day for
# its lost share to mean something, and an outage is dated to the day.  A day
# counts towards a streak when the node lost at least this share of the
# accounts it logged, out of at least this many logged accounts.
STREAK_STEP = dt.timedelta(days=1)
STREAK_MIN_RATE = 0.1
STREAK_MIN_LOGGED = 10


def loss_streaks_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, runs of consecutive lossy UTC days in February 2026.

    A node outage shows as a run of several days; background loss as none or
    single days.  Each day's window is ``[d, d + 1 day]`` with warehouse dates
    from d, as in ``loss_rate_by_source_day``.
    """
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    rates = MW.periodic_loss_rates(spark, t.log_messages, t.warehouse_events, streams, utc(2026, 2, 1),
                                   utc(2026, 2, 28), STREAK_STEP, MAIN_RUN.phrase, MAIN_RUN.event)
    return MW.loss_streaks(rates, STREAK_STEP, STREAK_MIN_RATE, STREAK_MIN_LOGGED).withColumnsRenamed({
        "windows": "days", "logged_account_windows": "logged_account_days",
        "lost_account_windows": "lost_account_days",
    })


# --- jobs that write their output ---------------------------------------------

MERGED_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("payment_account_id", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("_merge", T.StringType()),
])
MISSING_SCHEMA = T.StructType(MERGED_SCHEMA.fields[:4])
RAW_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("message", T.StringType()),
])
PARSED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(f, T.StringType()) for f in ID_FIELDS])
LOSSES_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("lost_accounts", T.LongType())])
STATUS_SCHEMA = T.StructType([T.StructField("_merge", T.StringType()), T.StructField("accounts", T.LongType())])
REPORT_SCHEMAS = {"raw": RAW_SCHEMA, "parsed": PARSED_SCHEMA, "merged": MERGED_SCHEMA, "missing": MISSING_SCHEMA,
                  "losses": LOSSES_SCHEMA, "status_counts": STATUS_SCHEMA}


def write_reports(run: Reconciliation, out_dir: str) -> dict[str, str]:
    """Write every report of a run as a CSV folder under ``out_dir``; returns the paths."""
    paths = {}
    run.persist()
    try:
        for name, df in run.reports().items():
            paths[name] = f"{out_dir}/{name}"
            S.write_csv(df, paths[name], name)
    finally:
        run.unpersist()
    return paths


def reconcile_losses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job: writes raw, parsed, merged, missing, status counts and losses; returns losses."""
    out_dir = out_dir or new_output_dir(spark, "reconcile_losses")
    _, run = _run(spark, tables_dir)
    paths = write_reports(run, out_dir)
    return S.read_csv(spark, paths["losses"], LOSSES_SCHEMA, na_words=False)


def report_csv_sinks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the four row-level reports and returns the rows read back from each."""
    out_dir = out_dir or new_output_dir(spark, "report_csv_sinks")
    _, run = _run(spark, tables_dir)
    reports = {k: v for k, v in run.reports().items() if k in ("raw", "parsed", "merged", "missing")}
    run.persist()
    try:
        for name, df in reports.items():
            S.write_csv(df, f"{out_dir}/{name}", name)
    finally:
        run.unpersist()
    counts = [
        S.read_csv(spark, f"{out_dir}/{name}", REPORT_SCHEMAS[name], na_words=False)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in reports
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def parsed_csv_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the parsed log table as headed CSV and reads it back typed."""
    out_dir = out_dir or new_output_dir(spark, "parsed_csv_scan")
    logs = Tables(spark, tables_dir).log_messages
    parsed = L.with_id_fields(logs.select(*L.RAW_COLUMNS))
    S.write_csv(parsed, out_dir)
    back = S.read_csv(spark, out_dir, PARSED_SCHEMA)
    return back.withColumn("payment_account_id", typed_key("payment_account_id"))


def dedupe_log_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the log table with each message id once; returns the written table."""
    out_dir = out_dir or new_output_dir(spark, "dedupe_log_messages")
    Q.dedupe_log_messages(Tables(spark, tables_dir).log_messages).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def ingest_export_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes typed log rows and quarantined records from the search-API pages; returns the rows."""
    out_dir = out_dir or new_output_dir(spark, "ingest_export_pages")
    good, bad = X.ingest_export_pages(Tables(spark, tables_dir).export_pages)
    good.write.mode("overwrite").parquet(f"{out_dir}/logs")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/logs")


EXPORT_RUN = ReconcileParams(as_of=utc(2026, 3, 2), hours=168)


def reconcile_from_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconciles the search-API pages against the warehouse; writes typed, quarantined and missing rows."""
    out_dir = out_dir or new_output_dir(spark, "reconcile_from_exports")
    t = Tables(spark, tables_dir)
    run, quarantine = EX.reconcile_from_exports(t.export_pages, t.warehouse_events, EXPORT_RUN)
    run.window.write.mode("overwrite").parquet(f"{out_dir}/logs")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed = spark.read.parquet(f"{out_dir}/logs")
    run = Reconciliation(None, t.warehouse_events, EXPORT_RUN, window=typed)
    S.write_csv(run.missing, f"{out_dir}/missing")
    return run.losses


def audit_exports_against_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Install checks that the searches returned and that the log holds, per search slice.

    Shows losses that no report could see because the search never returned the
    message; writes the log rows that the exports lack.
    """
    out_dir = out_dir or new_output_dir(spark, "audit_exports_against_log")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    return EX.audit_exports(t.export_pages, t.log_messages, streams, MAIN_RUN.phrase, out_dir).select(
        "slice_start", "slice_end", "logged", "exported", "not_exported", "not_logged")


def backfill_lost_installs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warehouse rows for all logged installs that never arrived, ready to be inserted."""
    out_dir = out_dir or new_output_dir(spark, "backfill_lost_installs")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    return R.backfill_lost_installs(t.log_messages, t.warehouse_events, streams, MAIN_RUN.phrase, MAIN_RUN.event, out_dir)


def recover_warehouse_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warehouse rows stored without a valid account, with the account that their other ids point to."""
    out_dir = out_dir or new_output_dir(spark, "recover_warehouse_accounts")
    found = R.recover_accounts(Tables(spark, tables_dir).warehouse_events, out_dir)
    return found.select("date", "datetime", "event", "user_id", "unified_id", "device_id", "candidates", MAIN_RUN.key)


def repair_warehouse_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse table with each event once and in the partition of its own day."""
    out_dir = out_dir or new_output_dir(spark, "repair_warehouse_events")
    return R.repair_events(Tables(spark, tables_dir).warehouse_events, out_dir)


def _install_tables(spark: SparkSession, tables_dir: str) -> tuple:
    """Log, warehouse and what selects install checks in the one and installs in the other."""
    t = Tables(spark, tables_dir)
    return t.log_messages, t.warehouse_events, L.resolve_streams(t.log_streams, STREAM_TITLE), MAIN_RUN.phrase, MAIN_RUN.event


def pair_installs_with_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every logged install with a delivery of its own, which shows losses that other installs of the account hide."""
    out_dir = out_dir or new_output_dir(spark, "pair_installs_with_deliveries")
    return R.pair_installs(*_install_tables(spark, tables_dir), out_dir)


def resolve_identities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ids of log and warehouse grouped into identities, to find those whose installs never arrived under any id."""
    out_dir = out_dir or new_output_dir(spark, "resolve_identities")
    return R.install_identities(*_install_tables(spark, tables_dir), out_dir)


def log_patterns_by_loss(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patterns of log messages, with the share of installs lost where and when they appear."""
    out_dir = out_dir or new_output_dir(spark, "log_patterns_by_loss")
    return C.patterns_by_loss(*_install_tables(spark, tables_dir), out_dir)


def explain_losses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing rows of the main run per node and cause."""
    out_dir = out_dir or new_output_dir(spark, "explain_losses")
    return C.explain_losses(_run(spark, tables_dir)[1], out_dir)


def reconcile_by_device_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Devices per node whose installs never arrived under any account."""
    out_dir = out_dir or new_output_dir(spark, "reconcile_by_device_id")
    return C.losses_by_device(_run(spark, tables_dir)[1], out_dir)


def reconcile_scheduled_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loss report of every scheduled run, written partitioned by run id."""
    out_dir = out_dir or new_output_dir(spark, "reconcile_scheduled_runs")
    t = Tables(spark, tables_dir)
    out = MW.reconcile_scheduled_runs(t.log_messages, t.warehouse_events, t.check_runs)
    out.write.mode("overwrite").partitionBy("run_id").parquet(out_dir)
    return spark.read.schema(out.schema).parquet(out_dir).select("run_id", "source", "lost_accounts")


def losses_from_hourly_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarises log and warehouse by hour, then estimates every scheduled run's losses from the summaries."""
    out_dir = out_dir or new_output_dir(spark, "losses_from_hourly_summaries")
    t = Tables(spark, tables_dir)
    HS.add_hours(t.log_messages, t.warehouse_events, MAIN_RUN.phrase, MAIN_RUN.event, out_dir)
    return HS.estimated_losses(spark, t.check_runs, out_dir)


def reconcile_daily_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily loss partitions for February 2026, resumable from ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "reconcile_daily_partitions")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    days = [dt.date(2026, 2, 1) + dt.timedelta(days=i) for i in range(29)]
    return INC.reconcile_daily_partitions(spark, t.log_messages, t.warehouse_events, streams, days, out_dir,
                                          MAIN_RUN.phrase, MAIN_RUN.event)


def lost_account_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger of accounts lost in the daily 24-hour runs without a row cap."""
    out_dir = out_dir or new_output_dir(spark, "lost_account_ledger")
    t = Tables(spark, tables_dir)
    runs = t.check_runs.where((F.col("hours") == 24) & F.col("max_rows").isNull())
    return INC.lost_account_ledger(spark, t.log_messages, t.warehouse_events, runs, out_dir, MAIN_RUN.event)


def delivered_accounts_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account table of delivered installs, upserted per insertion day."""
    out_dir = out_dir or new_output_dir(spark, "delivered_accounts_upsert")
    t = Tables(spark, tables_dir)
    return INC.delivered_accounts_upsert(spark, t.warehouse_events, MAIN_RUN.event, out_dir)


# --- streaming ----------------------------------------------------------------

def stream_parsed_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log table into the parsed table, each message id once; returns the table."""
    out_dir = out_dir or new_output_dir(spark, "stream_parsed_logs")
    logs = stream_parquet(spark, Tables(spark, tables_dir).path("log_messages"))
    ST.run_to_end(ST.parsed_logs_stream(logs, out_dir))
    return ST.read_parsed_logs(spark, out_dir)


def stream_phrase_volume_by_window(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams install-check messages into ten-minute per-node counts; returns the counts."""
    out_dir = out_dir or new_output_dir(spark, "stream_phrase_volume_by_window")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    logs = stream_parquet(spark, t.path("log_messages"))
    ST.run_to_end(ST.phrase_volume_stream(logs, out_dir, streams, MAIN_RUN.phrase))
    return ST.read_phrase_volume(spark, out_dir)


def stream_losses_by_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log table through the loss monitor of the main run; returns the latest report."""
    out_dir = out_dir or new_output_dir(spark, "stream_losses_by_source")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    logs = stream_parquet(spark, t.path("log_messages"))
    ST.run_to_end(ST.losses_stream(logs, lambda: t.warehouse_events, MAIN_RUN, out_dir, streams))
    return ST.read_loss_report(spark, out_dir)


def stream_export_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams search-API responses into typed log rows, each page once; returns the rows."""
    out_dir = out_dir or new_output_dir(spark, "stream_export_ingest")
    pages = stream_parquet(spark, Tables(spark, tables_dir).path("export_pages"))
    ST.run_to_end(ST.export_ingest_stream(pages, out_dir))
    return ST.read_export_logs(spark, out_dir)


def stream_undelivered_installs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams log and warehouse together; returns the installs without a delivery within a day of them."""
    out_dir = out_dir or new_output_dir(spark, "stream_undelivered_installs")
    t = Tables(spark, tables_dir)
    streams = L.resolve_streams(t.log_streams, STREAM_TITLE)
    logs, warehouse = (stream_parquet(spark, t.path(name)) for name in ("log_messages", "warehouse_events"))
    ST.run_to_end(UD.undelivered_installs_stream(logs, warehouse, out_dir, streams, MAIN_RUN.phrase, MAIN_RUN.event))
    return UD.read_undelivered_installs(spark, out_dir)


# --- warehouse query ----------------------------------------------------------

def warehouse_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered-events query run on the warehouse table with bound parameters."""
    t = Tables(spark, tables_dir)
    return WS.delivered_events_query(spark, t.warehouse_events, MAIN_RUN.date_bound, MAIN_RUN.event)
