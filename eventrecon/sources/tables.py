"""Lake tables of one data set folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrecon.session import prepare


class Tables:
    """Lazy access to ``{root}/{name}.parquet`` tables.

    Reads are lazy, so only the columns and row groups a query needs are
    scanned: Catalyst pushes projections and filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def log_messages(self) -> DataFrame:
        return self.read("log_messages")

    @property
    def warehouse_events(self) -> DataFrame:
        return self.read("warehouse_events")

    @property
    def export_pages(self) -> DataFrame:
        return self.read("export_pages")

    @property
    def log_streams(self) -> DataFrame:
        return self.read("log_streams")

    @property
    def log_nodes(self) -> DataFrame:
        return self.read("log_nodes")

    @property
    def check_runs(self) -> DataFrame:
        return self.read("check_runs")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, and read it back.

    Later steps then neither repeat its work nor depend on its executors.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
