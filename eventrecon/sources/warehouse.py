"""Warehouse reads: a query on a remote database over JDBC, or on lake tables.

Both run the query where the data is and return every row, split into
partitions that executors read in parallel; neither caps the row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The delivered-events query, with named parameters instead of text templating.
DELIVERED_EVENTS_SQL = (
    "SELECT datetime, payment_account_id FROM {warehouse_events} "
    "WHERE date >= :last_date AND event = :event AND payment_account_id > 0"
)


def jdbc_bounds(spark: SparkSession, url: str, query: str, column: str, properties: dict | None = None):
    """Smallest and largest ``column`` value of the query's rows, read in one small query."""
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) q) b"
    row = spark.read.jdbc(url, bounds_query, properties=properties or {}).first()
    return row["lo"], row["hi"]


def jdbc_scan(spark: SparkSession, url: str, query: str, partition_column: str, num_partitions: int,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Every row of ``query`` on a JDBC database, read as ``num_partitions`` ranges of a numeric column.

    The bounds only decide where partitions split: rows outside them still go
    to the first or last partition, so nothing is lost.  Statements are sent
    as a sub-select, so the database plans and filters the query itself.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = jdbc_bounds(spark, url, query, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, f"({query}) q", properties=props)
    return spark.read.jdbc(url, f"({query}) q", column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props)


def lake_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a parameterised SQL query over lake tables, which it names in braces (``{warehouse_events}``).

    Parameters are bound by name (``:last_date``), never pasted into the text,
    and Catalyst pushes the query's predicates into the table scans.  The
    session's own views stay as they are.
    """
    return spark.sql(sql, args=args or {}, **tables)


def delivered_events_query(spark: SparkSession, warehouse: DataFrame, last_date: dt.date, event: str) -> DataFrame:
    return lake_query(spark, DELIVERED_EVENTS_SQL, {"warehouse_events": warehouse},
                      {"last_date": last_date, "event": event})
