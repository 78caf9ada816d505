"""A stored table updated batch by batch, one Parquet version per committed batch.

Batch ``n`` writes its new version to ``<root>/v=<n>`` and only then a one-row
commit record to ``<root>/_commits/batch=<n>``.  A batch that fails before its
commit leaves no trace a reader follows: running it again overwrites the
version, and a restarted job continues after the last commit.  Readers always
read the latest committed version.

``MergedTable`` is the form for large tables that small batches change: a batch
writes its own rows and, now and then, merges them with those of batches before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlog.sources.tables import read_if_present


class VersionedTable:
    folder = "v"

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/_commits")

    def last_committed(self) -> int | None:
        """The highest committed batch number, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("batch")).first()[0]

    def commit_info(self, batch: int) -> dict:
        """The values recorded with a batch's commit (for example a carried watermark)."""
        row = self._commits().where(F.col("batch") == batch).first()
        return row.asDict() if row else {}

    def read(self, batch: int | None = None) -> DataFrame:
        """A committed version: the given batch's, else the latest; empty before any commit."""
        batch = self.last_committed() if batch is None else batch
        if batch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(batch))

    def _path(self, batch: int) -> str:
        return f"{self.root}/{self.folder}={batch}"

    def commit(self, batch: int, table: DataFrame, **info: int | None) -> None:
        """Write the batch's version, then its commit record carrying the integers ``info``."""
        table.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._path(batch))
        fields = [StructField("committedBatch", LongType())] + [StructField(k, LongType()) for k in info]
        record = self.spark.createDataFrame([(batch, *info.values())], StructType(fields))
        record.write.mode("overwrite").parquet(f"{self.root}/_commits/batch={batch}")


class MergedTable(VersionedTable):
    """A stored table whose state is the merge of what its batches added.

    ``merge`` turns any number of added rows into the table's rows and gives the same
    result however they are grouped, as sums and latest versions do.  The n-th commit
    (from 1) holds the last k batches, k being the largest power of two that divides
    n.  A row is thus rewritten at most log2(n) times over n batches, and a reader
    merges at most log2(n) + 1 folders, where a whole version per batch would rewrite the
    table every time.
    """

    folder = "rows"

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root, schema)
        self.merge = merge

    def _stored(self, commits: int, after: int = 0) -> DataFrame | None:
        """The stored rows of the batches from ``after`` up to the given number of commits."""
        paths = []
        while commits > after:
            paths.append(self._path(commits - 1))
            commits -= commits & -commits
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def read(self, batch: int | None = None) -> DataFrame:
        """The table after the given batch, else after the latest; empty before any commit."""
        batch = self.last_committed() if batch is None else batch
        if batch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self._stored(batch + 1)).select(*self.schema.fieldNames())

    def commit(self, batch: int, table: DataFrame, **info: int | None) -> None:
        """Add the rows of a batch; batches are numbered from 0 without gaps."""
        n = batch + 1
        rows, before = table.select(*self.schema.fieldNames()), self._stored(batch, n - (n & -n))
        super().commit(batch, rows if before is None else self.merge(rows.unionByName(before)), **info)
