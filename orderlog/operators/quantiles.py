"""Exact percentiles per key, also where one key holds most of the rows.

Rows are counted per (key, value).  The counts of bins of ``BIN`` consecutive
values show which bin holds a percentile, and only that bin is ordered by value,
so no task orders more than ``BIN`` values of a key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.operators.scan import bucket_of

BIN = 1 << 20


def percentiles(df: DataFrame, key: str, value: str, names: Mapping[str, int]) -> DataFrame:
    """Per key, for each name the smallest value that its percentage of the rows do not exceed.

    ``value`` is a BIGINT without nulls; keys without rows are absent.
    """
    counts = df.groupBy(key, F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    counts = counts.withColumn("_bin", bucket_of("_value", BIN))
    upto = Window.partitionBy(key).orderBy("_bin")
    bins = counts.groupBy(key, "_bin").agg(F.sum("_rows").alias("_rows"))
    bins = bins.withColumn("_through", F.sum("_rows").over(upto)).withColumn("_before", F.col("_through") - F.col("_rows"))
    wanted = bins.groupBy(key).agg(F.sum("_rows").alias("_total")).select(key, F.inline(F.array(*[
        F.struct(F.lit(name).alias("_name"), F.ceil(F.col("_total") * p / F.lit(100).cast("decimal(3,0)")).cast("bigint").alias("_rank"))
        for name, p in names.items()])))
    holding = (bins.join(wanted, key).where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_through")))
               .select(key, "_bin", "_name", (F.col("_rank") - F.col("_before")).alias("_rank")))
    inside = Window.partitionBy(key, "_bin", "_name").orderBy("_value")
    found = (counts.join(holding, [key, "_bin"]).withColumn("_through", F.sum("_rows").over(inside))
             .where(F.col("_through") >= F.col("_rank")))
    return found.groupBy(key).agg(*[
        F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in names])
