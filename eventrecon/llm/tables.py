"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventrecon.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage: an executor that is lost later costs only the
    tasks that ran on it.  The schema is the frame's own, also when it is empty.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_saved(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`saved`, but the files are deleted at the end of the ``with`` block."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A setting that holds within the ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the ``with`` block, Spark deletes the shuffle files of each query as soon as it ends."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the ``with`` block, Spark joins without sorting where each partition of one side has at most 64 MB."""
    return _setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_longs(df: DataFrame, *names: str) -> T.StructType:
    """The schema of ``df`` followed by bigint columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, T.LongType()) for name in names)])
