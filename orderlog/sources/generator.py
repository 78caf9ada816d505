"""Synthetic orders, as a table of any size or as a live stream at a set rate.

Each field is a function of a seed and the row's index alone, computed with
native hash expressions, so a table is the same however it is partitioned and
a retried task regenerates exactly the rows it lost.  The defaults follow the
order simulator the jobs were designed with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.schemas import MONEY

# Simulator defaults: order ids 1000-1999 and product ids 100-109 (uniform,
# upper bound exclusive), order values uniform in [0, 100) rounded half-even
# to cents, and one order per second.
ORDER_ID_MIN, ORDER_ID_MAX = 1000, 2000
PRODUCT_ID_MIN, PRODUCT_ID_MAX = 100, 110
VALUE_SCALE = 100
ORDERS_PER_SECOND = 1

_UNIT = float(1 << 53)


def _hash(seed: int, field: str, index: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), index)


def uniform_id(seed: int, field: str, index: Column, low: int, high: int) -> Column:
    """An integer in [low, high) drawn uniformly per row, as text."""
    return (F.pmod(_hash(seed, field, index), F.lit(high - low)) + F.lit(low)).cast("string")


def uniform_money(seed: int, field: str, index: Column, scale: int = VALUE_SCALE) -> Column:
    """A value in [0, scale) drawn uniformly per row, rounded half-even to cents (so ``scale`` itself can occur)."""
    unit = F.pmod(_hash(seed, field, index), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)
    return F.bround(unit * F.lit(scale), 2).cast(MONEY)


def order_columns(index: Column, event_ms: Column, seed: int) -> list[Column]:
    return [
        uniform_id(seed, "orderId", index, ORDER_ID_MIN, ORDER_ID_MAX).alias("orderId"),
        uniform_id(seed, "productId", index, PRODUCT_ID_MIN, PRODUCT_ID_MAX).alias("productId"),
        uniform_money(seed, "orderValue", index).alias("orderValue"),
        event_ms.cast("bigint").alias("orderTs"),
    ]


def generate_orders(spark: SparkSession, count: int, seed: int = 0, start_ms: int = 0,
                    step_ms: int = 1000 // ORDERS_PER_SECOND, partitions: int | None = None) -> DataFrame:
    """``count`` orders with arrival positions ``seq`` 0..count-1, one every ``step_ms`` of event time.

    ``spark.range`` splits the positions over ``partitions`` tasks (the
    session's default parallelism when not given), so generation scales out
    with no data on the driver.
    """
    ids = spark.range(0, count, 1, partitions) if partitions else spark.range(0, count)
    index = F.col("id")
    event = F.lit(start_ms) + index * F.lit(step_ms)
    return ids.select(index.alias("seq"), *order_columns(index, event, seed))


def order_stream(spark: SparkSession, rows_per_second: int = ORDERS_PER_SECOND, seed: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """A live stream of orders at ``rows_per_second``, stamped with the wall-clock time of generation."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    rate = reader.load()
    index = F.col("value")
    return rate.select(index.alias("seq"), *order_columns(index, F.unix_millis("timestamp"), seed))
