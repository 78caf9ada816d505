"""Event-time window statistics on live streams, with Spark's own watermark.

The watermark allows no disorder (zero delay): rows of a micro-batch are judged
against the highest event time of earlier batches, a window is dropped for a row
when its end is at or before that watermark, and append mode emits each window
once, after the watermark passes its end, evicting it from state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.lateness import MINUTE_MS, valid_orders
from orderlog.schemas import MONEY_SUM
from orderlog.streaming.stateful import RUNNING_TOTALS_SCHEMA, RunningTotals

#: State keys over which products are dealt for running totals. A running query keeps the number it was started with.
TOTALS_GROUPS = 256


def with_event_time(orders: DataFrame) -> DataFrame:
    """Valid orders with ``eventTime`` (TIMESTAMP of ``orderTs``) and a zero-delay watermark."""
    return (valid_orders(orders).withColumn("eventTime", F.timestamp_millis("orderTs"))
            .withWatermark("eventTime", "0 seconds"))


def _duration(ms: int) -> str:
    return f"{ms // 1000} seconds" if ms % 1000 == 0 else f"{ms} milliseconds"


def stream_window_stats(orders: DataFrame, size: int = MINUTE_MS, slide: int | None = None,
                        with_name: bool = True, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Count and exact sum per product and window, emitted once per closed window (append mode)."""
    timed = with_event_time(orders)
    window = (F.window("eventTime", _duration(size)) if not slide or slide == size
              else F.window("eventTime", _duration(size), _duration(slide)))
    aggs = [F.count(F.lit(1)).alias("orderCount"), F.sum("orderValue").cast(MONEY_SUM).alias("orderValue")]
    if with_name:
        aggs.append(F.min(F.struct(*order, "productName")).alias("_first"))
    stats = timed.groupBy(window.alias("window"), "productId").agg(*aggs)
    cols = ["productId", F.unix_millis(F.col("window.start")).alias("windowStart"),
            F.unix_millis(F.col("window.end")).alias("windowEnd")]
    if with_name:
        cols.append(F.col("_first.productName").alias("productName"))
    return stats.select(*cols, "orderCount", "orderValue")


def stream_running_totals(stats: DataFrame) -> DataFrame:
    """Lifetime totals per product, emitted as each of its windows in ``stats`` closes."""
    grouped = stats.withColumn("group", F.pmod(F.xxhash64("productId"), F.lit(TOTALS_GROUPS)).cast("int")).groupBy("group")
    return grouped.transformWithStateInPandas(
        RunningTotals(), outputStructType=RUNNING_TOTALS_SCHEMA, outputMode="Append", timeMode="None")
