"""Event-time watermark in arrival order, late reports and closed-window drops.

The watermark allows no disorder: for a row, ``maxSeen`` (M) is the highest event
time among valid rows that arrived before it, across all products, and the
watermark is ``M - 1``.  Two different sets of rows follow from it:

* a row is *reported late* when its event time is strictly below the watermark;
* a row is *dropped* from a window when that window's end is at or before M.

A reported row still counts while its window is open, and a row at
``windowEnd - 1`` with ``M = windowEnd`` is dropped without being reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.operators.scan import max_before

MINUTE_MS = 60_000


def valid_orders(df: DataFrame) -> DataFrame:
    """Rows that carry the fields every downstream step needs."""
    return df.where(F.col("productId").isNotNull() & F.col("orderValue").isNotNull()
                    & F.col("orderTs").isNotNull())


def with_watermark(df: DataFrame, order: Sequence[str] = ("seq",), ts: str = "orderTs",
                   width: int | None = None) -> DataFrame:
    """Add ``maxSeen`` (highest ``ts`` of earlier rows) and ``watermark`` (maxSeen - 1).

    Both are null for the first row.  ``order`` is the arrival order, unique per row.
    """
    marked = max_before(df, F.col(ts), order, (), width=width, out="maxSeen")
    return marked.withColumn("watermark", F.col("maxSeen") - F.lit(1))


def is_late(ts: str = "orderTs") -> Column:
    """True when the event time is strictly below the watermark in force."""
    return F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False))


def window_open(window_end: str = "windowEnd") -> Column:
    """True while the window still accepts rows: its end lies after maxSeen."""
    return F.col("maxSeen").isNull() | (F.col(window_end) > F.col("maxSeen"))


def tumbling_window(ts: str, size: int) -> tuple[Column, Column]:
    """Epoch-aligned tumbling window ``[start, end)`` of a millisecond column."""
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size))
    return start, start + F.lit(size)


def assign_windows(df: DataFrame, ts: str = "orderTs", size: int = MINUTE_MS,
                   slide: int | None = None) -> DataFrame:
    """Add ``windowStart`` and ``windowEnd``; a sliding window puts a row in several."""
    slide = slide or size
    if slide == size:
        start, end = tumbling_window(ts, size)
        return df.withColumn("windowStart", start).withColumn("windowEnd", end)
    latest = F.col(ts) - F.pmod(F.col(ts), F.lit(slide))
    count = -(-size // slide)
    starts = F.explode(F.array(*[latest - F.lit(i * slide) for i in range(count)]))
    return (df.withColumn("windowStart", starts)
            .where(F.col("windowStart") + F.lit(size) > F.col(ts))
            .withColumn("windowEnd", F.col("windowStart") + F.lit(size)))


def late_orders(marked: DataFrame) -> DataFrame:
    """Rows reported late, with the watermark they missed."""
    return marked.where(is_late())


def on_time_orders(marked: DataFrame) -> DataFrame:
    """Rows not reported late: the main output beside the late report."""
    return marked.where(~is_late())


def closed_window_drops(marked: DataFrame, size: int = MINUTE_MS) -> DataFrame:
    """Rows discarded because their tumbling window had closed when they arrived."""
    start, end = tumbling_window("orderTs", size)
    return (marked.withColumn("windowEnd", end)
            .where(~window_open())
            .withColumn("reportedLate", is_late()))


def sliding_window_drops(marked: DataFrame, size: int = MINUTE_MS, slide: int = MINUTE_MS // 2) -> DataFrame:
    """One row per (row, sliding window) pair from which the row was discarded."""
    return assign_windows(marked, "orderTs", size, slide).where(~window_open())


def _count_if(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def late_rate_by_product(marked: DataFrame, size: int = MINUTE_MS) -> DataFrame:
    """Per product: valid rows, reported late, dropped, and the overlaps of the two."""
    start, end = tumbling_window("orderTs", size)
    late = is_late()
    dropped = F.col("maxSeen").isNotNull() & (end <= F.col("maxSeen"))
    return (marked.groupBy("productId").agg(
        F.count(F.lit(1)).alias("validRows"),
        F.sum(_count_if(late)).cast("bigint").alias("reportedLate"),
        F.sum(_count_if(dropped)).cast("bigint").alias("dropped"),
        F.sum(_count_if(late & ~dropped)).cast("bigint").alias("lateNotDropped"),
        F.sum(_count_if(dropped & ~late)).cast("bigint").alias("droppedNotLate"),
        F.max(F.when(late, F.col("maxSeen") - F.col("orderTs"))).alias("maxLagMs"),
    ))


# Interval at which a periodic watermark is emitted, in milliseconds of arrival
# time (the common default of periodic watermark emitters).
PERIODIC_INTERVAL_MS = 200


def periodic_watermark(records: DataFrame, partitions: Sequence[int], interval_ms: int = PERIODIC_INTERVAL_MS,
                       arrival_us: str = "arrivalUs", partition: str = "src_partition",
                       ts: str = "orderTs") -> DataFrame:
    """Add the watermark in force at each record's arrival when it is emitted periodically.

    Every ``interval_ms`` of arrival time the watermark becomes the minimum, over the
    source ``partitions``, of each partition's highest event time so far, minus 1.
    Until every partition has delivered a record there is no watermark (null).
    A record arriving at time t is judged by the watermark of the last emission at
    or before t, which reflects records that arrived before that emission.
    """
    tick = F.floor(F.col(arrival_us) / F.lit(interval_ms * 1000)).cast("bigint")
    ticked = records.withColumn("_tick", tick)
    delivered = ticked.groupBy("_tick", F.col(partition).alias("_part")).agg(F.max(ts).alias("_max"))
    # Every emission reads every partition, also those that delivered nothing since the last one.
    read = delivered.select("_tick").distinct().select(
        "_tick", F.explode(F.lit(list(partitions)).cast("array<int>")).alias("_part"),
        F.lit(None).cast("bigint").alias("_max"))
    states = delivered.unionByName(read).groupBy("_tick", "_part").agg(F.max("_max").alias("_max"))
    before = max_before(states, F.col("_max"), ["_tick"], ["_part"], out="_before")
    marks = before.groupBy("_tick").agg(
        F.when(F.count("_before") == len(partitions), F.min("_before") - F.lit(1)).alias("watermark"))
    return ticked.join(marks, "_tick", "left").drop("_tick")
