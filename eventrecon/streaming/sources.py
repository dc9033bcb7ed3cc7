"""Streaming reads of lake tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: files already there first, then files as they arrive.

    ``path`` is a table folder or a single Parquet file; a single file is read
    through its folder with a file-name filter, since the streaming file source
    lists folders.  The schema is taken from the table once, not inferred per
    batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)
