"""Micro-batch sinks for ``foreachBatch``: idempotent per batch, so a batch that is
run again after a failure overwrites its own output instead of adding to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators.lateness import valid_orders
from orderlog.sources.tables import read_if_present


def per_batch_output(folder: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Write ``transform(batch)`` to ``folder/batch_id=<id>``, replacing a previous attempt."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def late_report_batches(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """Late report with a watermark that advances between micro-batches.

    M for batch k is the highest valid event time of all batches before k.  Each batch
    stores it, its own rows included, under ``folder/_batch_max``, so the next batch
    reads one row; rows of batch k with ``orderTs < M - 1`` go to ``folder/batch_id=<k>``.
    """
    maxima = f"{folder}/_batch_max"

    def write(batch_df: DataFrame, batch_id: int) -> None:
        before = read_if_present(spark, f"{maxima}/batch_id={batch_id - 1}")
        if before is None and batch_id > 0:
            raise RuntimeError(f"no event-time maximum stored for batch {batch_id - 1} under {maxima}")
        seen = before.first()["maxTs"] if before is not None else None
        valid = valid_orders(batch_df).persist()
        try:
            watermark = F.lit(None if seen is None else seen - 1).cast("bigint")
            late = valid.where(F.col("orderTs") < watermark).withColumn("watermark", watermark)
            late.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
            highest = F.greatest(F.max("orderTs"), F.lit(seen).cast("bigint"))
            valid.agg(highest.alias("maxTs")).write.mode("overwrite").parquet(f"{maxima}/batch_id={batch_id}")
        finally:
            valid.unpersist()
    return write
