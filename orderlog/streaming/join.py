"""The live enrichment join: many products to a state key, and many state keys to a product.

All orders of a product meet its versions, but they need not meet in one place.
Orders are dealt over ``spread`` parts, and each version is copied to all of
them, so a product with most of the orders keeps many tasks busy.  Versions are
few beside orders; each part holds only the one in force.

Within a part, products share ``GROUPS`` state keys.  Their rows are joined
together, since a call to the state costs more than the join of many rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.schemas import MONEY
from orderlog.session import stateful_queries
from orderlog.streaming.bundles import bundled
from orderlog.streaming.stateful import WAITING_STATE, BufferedEnrichment, unpacked

#: Parts over which the orders of a product are dealt. A running join keeps the number it was started with.
SPREAD = 16

#: State keys of a part, over which products are dealt.
GROUPS = 16

KEYS = ["group", "part"]


def _dealt(log: DataFrame, processor: BufferedEnrichment, spread: int) -> DataFrame:
    is_version = F.col("kind") == "version"
    own = F.pmod(F.xxhash64(*processor.carry), F.lit(spread)).cast("int")
    parts = F.when(is_version, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(own))
    rows = log.select(
        F.pmod(F.xxhash64("productId"), F.lit(GROUPS)).cast("int").alias("group"), F.explode(parts).alias("part"),
        is_version.alias("is_version"), "productId", *dict.fromkeys([*processor.order, *processor.carry]),
        F.when(is_version, F.col("productTs")).otherwise(F.col("orderTs")).alias("ts"),
        F.when(is_version, F.col("productName")).otherwise(F.col("orderId")).alias("text"),
        F.when(is_version, F.lit(0)).otherwise((F.col("orderValue") * 100).cast("bigint")).alias("cents"))
    # Versions taken over from a table need no position: they were there before every new row.
    return bundled(rows.fillna(0, [*dict.fromkeys([*processor.order, *processor.carry])]), KEYS)


def _amount(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def buffered_join(log: DataFrame, processor: BufferedEnrichment, spread: int = SPREAD, stored: DataFrame | None = None) -> DataFrame:
    """Enrich the orders of a live ``log`` with the version their product holds when they arrive.

    ``log`` tags its rows as 'order' or 'version' in ``kind``.  A new join can start
    from ``stored``, a table with the columns of ``log``: one version for each product
    that holds one, and the orders that still wait.  It is read by the first
    micro-batch and ignored when the join continues from a checkpoint.
    """
    initial = None if stored is None else _dealt(stored, processor, spread).groupBy(*KEYS)
    joined = _dealt(log, processor, spread).groupBy(*KEYS).transformWithStateInPandas(
        processor, outputStructType=processor.output_schema(), outputMode="Append", timeMode="None", initialState=initial)
    return joined.withColumn("cents", _amount(F.col("cents"))).withColumnRenamed("cents", "orderValue")


def waiting_orders(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The orders that wait in the state of a join with positions in ``seq``, while it runs or after it stopped."""
    with stateful_queries(spark):
        state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", WAITING_STATE).load()

    def rows(frames):
        for frame in frames:
            for orders in frame["orders"]:
                yield unpacked(orders)[["seq", "text", "productId", "cents", "ts"]]

    waiting = state.select("user_map_value.orders").mapInPandas(rows, "seq bigint, text string, productId string, cents bigint, ts bigint")
    return waiting.select("seq", F.col("text").alias("orderId"), "productId", _amount(F.col("cents")).alias("orderValue"),
                          F.col("ts").alias("orderTs"))
