"""Tables that a streaming query extends in every micro-batch and keeps compact.

Each batch adds one run: a folder of rows named after the batches it covers.
A new run takes in older runs of at most its own length, as a binary counter
carries, so after n batches there are at most about log2(n) runs to read, and a row has
been rewritten at most log2(n) times.  Which runs are merged depends only on
the finished runs of earlier batches, so a batch that is replayed after a
failure writes the same run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class RunTable:
    """Rows of all batches so far, as merged runs below ``root``.

    ``merge(rows, oldest)`` combines the rows of several runs into one; ``oldest``
    says that no earlier run is left, so marks of deletion can go.
    """

    def __init__(self, root: str, schema: str, merge: Callable[[DataFrame, bool], DataFrame]):
        self.root, self.schema, self.merge = root, schema, merge
        self._written: list[tuple[int, int]] = []

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.root}/batches={run[0]}-{run[1]}"

    def _runs(self, spark: SparkSession, before: int | None) -> list[tuple[int, int]]:
        """The finished runs that cover all batches below ``before``, newest first."""
        fs, root = _folder(spark, self.root)
        found = []
        for entry in fs.listStatus(root) if fs.exists(root) else []:
            name = entry.getPath().getName()
            if name.startswith("batches=") and fs.exists(_folder(spark, f"{self.root}/{name}/_SUCCESS")[1]):
                first, last = map(int, name.removeprefix("batches=").split("-"))
                if before is None or last < before:
                    found.append((first, last))
        cover: list[tuple[int, int]] = []
        # Of runs that end together the longest counts; runs inside it are what it was merged from.
        for run in sorted(found, key=lambda r: (-r[1], r[0])):
            if not cover or run[1] < cover[-1][0]:
                cover.append(run)
        return cover

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self._path, runs))

    def rows(self, spark: SparkSession, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The merged rows of all finished batches, or of those below ``before``.

        ``among`` limits them to rows equal to one of its own in all its columns,
        which must be columns that ``merge`` groups by; the others are then dropped
        before anything is shuffled.
        """
        found = self._read(spark, self._runs(spark, before))
        if among is not None:
            found = found.join(among.distinct(), among.columns, "left_semi").select(*found.columns)
        return self.merge(found, True)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, merged with the runs that its own run takes in."""
        spark = rows.sparkSession
        earlier = self._runs(spark, batch_id)
        first, taken = batch_id, 0
        while taken < len(earlier) and earlier[taken][1] - earlier[taken][0] <= batch_id - first:
            first, taken = earlier[taken][0], taken + 1
        new = (first, batch_id)
        rows = self._read(spark, earlier[:taken]).unionByName(rows)
        self.merge(rows, taken == len(earlier)).write.mode("overwrite").parquet(self._path(new))
        # Runs that a replay of this batch would read stay; older ones that this object wrote can go.
        for run in [r for r in self._written if r not in earlier and r != new]:
            fs, path = _folder(spark, self._path(run))
            fs.delete(path, True)
            self._written.remove(run)
        self._written.append(new)
