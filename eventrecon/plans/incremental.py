"""Restartable batch jobs: daily partitions, the lost-account ledger and the delivered-account upsert.

Each job keeps its progress in its output folder, so a stopped run picks up
where it left off and re-running a unit of work replaces its output instead of
appending to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrecon.operators import windows as WN
from eventrecon.plans import many_windows as MW


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _finished(spark: SparkSession, progress: str, col: str) -> set:
    if not _exists(spark, progress):
        return set()
    return {r[0] for r in spark.read.parquet(progress).select(col).distinct().collect()}


# --- daily partitions ---------------------------------------------------------

def reconcile_daily_partitions(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, streams,
                               days: list[dt.date], out_dir: str, phrase: str, event: str,
                               key: str = "payment_account_id", days_per_job: int = 7,
                               stop_after_jobs: int | None = None, rerun: Iterable[dt.date] = ()) -> DataFrame:
    """Reconcile each UTC day into partition ``day=...`` of ``out_dir/data``.

    Days are processed in order, ``days_per_job`` at a time in one Spark job.
    Each job replaces exactly its days' partitions (dynamic partition
    overwrite), then records them in ``out_dir/_progress``.  A restart skips
    recorded days and resumes at the first unfinished one; recorded days in
    ``rerun`` are done again.  Every day gets a row without a source, so a day
    that no longer has losses also replaces its partition.
    ``stop_after_jobs`` stops early, as an interrupted run would.
    """
    data, progress = f"{out_dir}/data", f"{out_dir}/_progress"
    done = _finished(spark, progress, "day") - set(rerun)
    pending = sorted(d for d in set(days) if d not in done)
    jobs = 0
    for i in range(0, len(pending), days_per_job):
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            break
        chunk = pending[i:i + days_per_job]
        result = MW.daily_windows(spark, logs, warehouse, streams, chunk, phrase, event, key)
        marks = spark.createDataFrame([(d,) for d in chunk], "day date")
        result = result.unionByName(marks, allowMissingColumns=True)
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(data))
        marks.write.mode("append").parquet(progress)
        jobs += 1
    return read_daily_partitions(spark, out_dir)


def read_daily_partitions(spark: SparkSession, out_dir: str) -> DataFrame:
    data = f"{out_dir}/data"
    schema = "source string, lost_accounts bigint, day date"
    if not _exists(spark, data):
        return spark.createDataFrame([], schema).select("day", "source", "lost_accounts")
    days = spark.read.schema(schema).parquet(data).where(F.col("source").isNotNull())
    return days.select("day", "source", "lost_accounts")


# --- lost-account ledger ------------------------------------------------------

LEDGER_SCHEMA = T.StructType([
    T.StructField("payment_account_id", T.LongType()),
    T.StructField("first_lost_as_of", T.TimestampType()),
    T.StructField("last_lost_as_of", T.TimestampType()),
    T.StructField("runs_lost", T.LongType()),
])


def run_lost_keys(logs: DataFrame, warehouse: DataFrame, runs: DataFrame, key: str) -> DataFrame:
    """(run_id, as_of, key) for every distinct non-null key lost in each run."""
    tagged = MW.scheduled_run_windows(logs, runs, key)
    events, since = MW.scheduled_run_scan_filters(runs)
    wh = WN.reduced_warehouse(warehouse, key, events, since)
    lost = WN.lost_pairs(tagged, MW.scheduled_run_params(runs), wh, ["run_id"], key)
    return lost.where(F.col(key).isNotNull()).select("run_id", key).join(runs.select("run_id", "as_of"), "run_id")


def merge_run_into_ledger(ledger: DataFrame, lost: DataFrame, as_of: dt.datetime, key: str) -> DataFrame:
    """MERGE one run's lost keys into the ledger: update known accounts, insert new ones."""
    run = lost.select(key).distinct().withColumn("_as_of", F.lit(as_of))
    m = ledger.join(run, key, "full")
    hit = F.col("_as_of").isNotNull()
    return m.select(
        key,
        F.least("first_lost_as_of", "_as_of").alias("first_lost_as_of"),
        F.greatest("last_lost_as_of", "_as_of").alias("last_lost_as_of"),
        (F.coalesce("runs_lost", F.lit(0)) + F.when(hit, 1).otherwise(0)).cast("long").alias("runs_lost"),
    )


def lost_account_ledger(spark: SparkSession, logs: DataFrame, warehouse: DataFrame, runs: DataFrame,
                        out_dir: str, event: str, key: str = "payment_account_id",
                        stop_after_runs: int | None = None) -> DataFrame:
    """Merge the lost accounts of each run not merged before into a ledger, in ``as_of`` order.

    The losses of all new runs are computed in one job and written once.  The
    ledger is then merged run by run; version ``n`` is written to
    ``ledger/v=n`` and recorded in ``_progress`` with its run only after it is
    complete, so a restart continues with the runs that are not recorded, and
    runs added later are merged by the next call.  The result flags
    accounts with any delivered row of ``event`` at any time.
    """
    ledger_dir, progress = f"{out_dir}/ledger", f"{out_dir}/_progress"
    merged = _finished(spark, progress, "run_id")
    version = max(_finished(spark, progress, "version"), default=0)
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_dir}/v={version}") if version
              else spark.createDataFrame([], LEDGER_SCHEMA))
    order = [r for r in runs.select("run_id", "as_of").orderBy("as_of", "run_id").collect() if r.run_id not in merged]
    order = order[:stop_after_runs]
    if order:
        new = runs.where(F.col("run_id").isin([r.run_id for r in order]))
        lost, losses_dir = run_lost_keys(logs, warehouse, new, key), f"{out_dir}/run_losses/after={version}"
        lost.write.mode("overwrite").partitionBy("run_id").parquet(losses_dir)
        per_run = spark.read.schema(lost.schema).parquet(losses_dir)
    for version, r in enumerate(order, start=version + 1):
        path = f"{ledger_dir}/v={version}"
        merge_run_into_ledger(ledger, per_run.where(F.col("run_id") == r.run_id), r.as_of, key).write.mode("overwrite").parquet(path)
        spark.createDataFrame([(version, r.run_id)], "version int, run_id long").write.mode("append").parquet(progress)
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    delivered = warehouse.where(F.col("event") == F.lit(event)).select(key).where(F.col(key).isNotNull()).distinct()
    flagged = delivered.withColumn("delivered_ever", F.lit(True))
    return ledger.join(flagged, key, "left").fillna({"delivered_ever": False})


# --- delivered-account upsert -------------------------------------------------

def upsert_delivered_batches(spark: SparkSession, rows: DataFrame, day_col: str, table_dir: str,
                             key: str = "payment_account_id") -> None:
    """Upsert insertion-day batches of delivered rows; ``day_col`` names each row's batch day.

    Each batch's per-account contribution (first and last event time,
    distinct rows) replaces partition ``batch_day`` of the contribution table,
    so applying a batch twice changes nothing and batches commute.  Several
    batches are applied by one job; each still replaces only its own partition.
    """
    contrib = rows.distinct().groupBy(key, day_col).agg(
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count(F.lit(1)).alias("installs"),
    ).withColumnRenamed(day_col, "batch_day")
    (contrib.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_day").parquet(f"{table_dir}/contributions"))


def upsert_delivered_batch(spark: SparkSession, batch: DataFrame, batch_day: dt.date, table_dir: str,
                           key: str = "payment_account_id") -> None:
    """Upsert one insertion-day batch of delivered rows."""
    upsert_delivered_batches(spark, batch.withColumn("_batch_day", F.lit(batch_day)), "_batch_day", table_dir, key)


def delivered_account_table(spark: SparkSession, table_dir: str, key: str = "payment_account_id") -> DataFrame:
    """The account table: contributions of all applied batches folded per account.

    Exact duplicate rows share their insertion time, hence their batch, so
    summing the per-batch distinct counts counts each distinct row once.
    """
    path = f"{table_dir}/contributions"
    schema = f"`{key}` long, first_datetime timestamp, last_datetime timestamp, installs long, batch_day date"
    batches = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return batches.groupBy(key).agg(
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
        F.sum("installs").cast("long").alias("installs"),
    )


def delivered_accounts_upsert(spark: SparkSession, warehouse: DataFrame, event: str, table_dir: str,
                              key: str = "payment_account_id", days_per_job: int = 7) -> DataFrame:
    """Apply the delivered rows in insertion-day batches, oldest first, then write the account table.

    ``days_per_job`` consecutive batches are applied by one job, so the table
    is scanned once per group of days rather than once per day.
    """
    rows = warehouse.where((F.col("event") == F.lit(event)) & (F.col(key) > 0)).withColumn(
        "_day", F.to_date("inserted_at")
    )
    days = [r._day for r in rows.select("_day").distinct().orderBy("_day").collect()]
    for i in range(0, len(days), days_per_job):
        chunk = days[i:i + days_per_job]
        upsert_delivered_batches(spark, rows.where(F.col("_day").isin(chunk)), "_day", table_dir, key)
    table = delivered_account_table(spark, table_dir, key)
    table.write.mode("overwrite").parquet(f"{table_dir}/accounts")
    return spark.read.schema(table.schema).parquet(f"{table_dir}/accounts")
