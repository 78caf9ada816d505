"""A table built by many runs, each of which reads only topic records that no earlier run took.

A run writes its rows to ``<root>/rows/run=<id>`` and last, in one file, the
offsets it took to ``<root>/taken/run=<id>``.  Readers follow only runs whose
offsets are there, so rows and read position appear together, and what an
interrupted run leaves behind counts for nothing.  Only one writer may add runs at
a time.

Offsets are kept as intervals, cut at multiples of ``BLOCK``.  The ledger thus
grows with gaps and blocks, not with records, and is looked up by an equijoin.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlog.sources.tables import read_if_present

BLOCK = 4096

_PARTITION = ["topic", "src_partition"]


def _block() -> Column:
    return F.floor(F.col("src_offset") / BLOCK)


def offset_intervals(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as closed intervals per topic partition and block."""
    offsets = records.select(*_PARTITION, "src_offset", _block().alias("block")).distinct()
    place = F.row_number().over(Window.partitionBy(*_PARTITION, "block").orderBy("src_offset"))
    return (offsets.withColumn("stretch", F.col("src_offset") - place)
            .groupBy(*_PARTITION, "block", "stretch")
            .agg(F.min("src_offset").alias("firstOffset"), F.max("src_offset").alias("lastOffset"))
            .drop("stretch"))


class RunLedger:
    """The rows that runs have added under ``root``, and the records they took for it."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType([*schema.fields, StructField("run", StringType())])

    def taken(self) -> DataFrame | None:
        """Intervals of offsets taken so far, with their ``run`` and ``runHour``; None before the first run."""
        return read_if_present(self.spark, f"{self.root}/taken")

    def untaken(self, records: DataFrame) -> DataFrame:
        """The rows of ``records`` that no run has taken."""
        taken = self.taken()
        if taken is None:
            return records
        t = taken.select(*[F.col(c).alias(f"_{c}") for c in (*_PARTITION, "block", "firstOffset", "lastOffset")])
        inside = ((F.col("topic") == F.col("_topic")) & (F.col("src_partition") == F.col("_src_partition"))
                  & (_block() == F.col("_block")) & F.col("src_offset").between(F.col("_firstOffset"), F.col("_lastOffset")))
        return records.join(t, inside, "left_anti")

    def last_hour(self) -> int | None:
        """The latest ``runHour`` of any run."""
        taken = self.taken()
        return None if taken is None else taken.agg(F.max("runHour")).first()[0]

    def add_run(self, rows: DataFrame, records: DataFrame, run_hour: int, **side_outputs: DataFrame) -> None:
        """Write ``rows`` and each side output, then the offsets of ``records``, which makes the run count."""
        run = f"run=r{uuid.uuid4().hex}"
        for name, output in {"rows": rows, **side_outputs}.items():
            output.write.parquet(f"{self.root}/{name}/{run}")
        taken = offset_intervals(records).withColumn("runHour", F.lit(run_hour).cast(LongType()))
        taken.coalesce(1).write.parquet(f"{self.root}/taken/{run}")

    def rows(self, name: str = "rows") -> DataFrame:
        """What all finished runs wrote as ``name``; the ledger's own rows by default."""
        taken = self.taken()
        if taken is None:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if name == "rows" else self.spark.read
        return reader.parquet(f"{self.root}/{name}").join(taken.select("run").distinct(), "run", "left_semi")
