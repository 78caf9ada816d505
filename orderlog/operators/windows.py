"""Window statistics: unit statistics, tumbling and sliding counts, running totals,
and roll-ups of stored partial statistics.

Counting is exact: ``orderCount`` is a BIGINT count and ``orderValue`` an exact
DECIMAL sum.  Aggregations group by (product, window), so Spark combines rows
map-side before the shuffle and a hot product spreads over its many windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.operators.lateness import MINUTE_MS, assign_windows, window_open
from orderlog.schemas import MONEY_SUM

HOUR_MS = 3_600_000


def unit_statistics(orders: DataFrame) -> DataFrame:
    """Map each enriched order to a statistic of count one and its value."""
    return orders.select("seq", "productId", "productName", F.lit(1).cast("bigint").alias("orderCount"),
                         "orderValue", "orderTs")


def window_stats(marked: DataFrame, size: int = MINUTE_MS, slide: int | None = None,
                 order: Sequence[str] = ("seq",), with_name: bool = True) -> DataFrame:
    """Count and exact sum per product and event-time window, closed-window drops applied.

    ``marked`` carries ``maxSeen`` (see ``lateness.with_watermark``).  With
    ``with_name`` the product name of the window's earliest-arriving counted row
    is kept; the name is never a grouping key.
    """
    counted = assign_windows(marked, "orderTs", size, slide).where(window_open())
    aggs = [F.count(F.lit(1)).alias("orderCount"),
            F.sum("orderValue").cast(MONEY_SUM).alias("orderValue")]
    if with_name:
        aggs.append(F.min(F.struct(*[F.col(c) for c in order], F.col("productName").alias("name")))
                    .getField("name").alias("productName"))
    return counted.groupBy("productId", "windowStart", "windowEnd").agg(*aggs)


def running_totals(stats: DataFrame) -> DataFrame:
    """Lifetime totals per product after each of its windows, in window-end order.

    The name is that of the product's first window and survives later renames.
    Each product has one input row per window with counted orders, so a
    product's partition is bounded by the time span, not by its order count.
    """
    through = Window.partitionBy("productId").orderBy("windowEnd").rowsBetween(Window.unboundedPreceding, 0)
    return stats.select(
        "productId", "windowEnd",
        F.first("productName").over(through).alias("productName"),
        F.sum("orderCount").over(through).alias("orderCount"),
        F.sum("orderValue").over(through).cast(MONEY_SUM).alias("orderValue"),
    )


def latest_totals(running: DataFrame) -> DataFrame:
    """The last running total of each product."""
    last = F.max_by(F.struct("productName", "orderCount", "orderValue", "windowEnd"), "windowEnd")
    return (running.groupBy("productId").agg(last.alias("t"))
            .select("productId", "t.productName", "t.orderCount", "t.orderValue",
                    F.col("t.windowEnd").alias("lastWindowEnd")))


def distinct_partials(partial: DataFrame) -> DataFrame:
    """One row per stored statistic: copies share (shard_id, productId, windowEnd)."""
    return partial.groupBy("shard_id", "productId", "windowEnd").agg(
        F.min("windowStart").alias("windowStart"),
        F.min("productName").alias("productName"),
        F.min("orderCount").alias("orderCount"),
        F.min("orderValue").alias("orderValue"),
    )


def merge_stats(partial: DataFrame) -> DataFrame:
    """Merge shard statistics into one statistic per product and window.

    Shards count disjoint orders, so merged counts and sums are plain sums over
    the distinct statistics; the name is the smallest non-null one, so the
    result does not depend on row order.
    """
    return distinct_partials(partial).groupBy("productId", "windowEnd").agg(
        F.min("windowStart").alias("windowStart"),
        F.min("productName").alias("productName"),
        F.count(F.lit(1)).alias("shards"),
        F.sum("orderCount").cast("bigint").alias("orderCount"),
        F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"),
    ).select("productId", "windowStart", "windowEnd", "productName", "shards", "orderCount", "orderValue")


def hourly_rollup(partial: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """Roll one-minute statistics up to epoch-aligned hours per product."""
    per_window = distinct_partials(partial).groupBy("productId", "windowEnd").agg(
        F.min("windowStart").alias("windowStart"),
        F.sum("orderCount").alias("orderCount"),
        F.sum("orderValue").alias("orderValue"))
    hour_start = F.col("windowStart") - F.pmod(F.col("windowStart"), F.lit(hour_ms))
    return (per_window.withColumn("hourStart", hour_start)
            .groupBy("productId", "hourStart").agg(
                F.count(F.lit(1)).alias("windows"),
                F.sum("orderCount").cast("bigint").alias("orderCount"),
                F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"))
            .select("productId", "hourStart", (F.col("hourStart") + F.lit(hour_ms)).alias("hourEnd"),
                    "windows", "orderCount", "orderValue"))
