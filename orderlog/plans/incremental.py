"""Stored tables maintained batch by batch from the log.

* ``upsert_product_dimension``: the product dimension, one row per product,
  upserted with each range of the product changelog.
* ``incremental_running_totals``: per-product lifetime totals merged with each
  range of the enriched-order log, carrying the watermark across batches so the
  result does not depend on where the batches are cut.

Each batch reads its own range of the log and adds what follows from it to the
table (see ``sources.versioned.MergedTable``) together with the last ``seq`` it
applied, so its cost follows the range and not the table; re-running a batch
replaces what it wrote.  A table that is opened again (``root``) continues after
that ``seq``, so a log that has grown since is applied to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from orderlog.operators import enrich as E
from orderlog.operators import lateness as L
from orderlog.plans.log_queries import _MARKED_SQL, _TUMBLING_TOTALS_SQL
from orderlog.schemas import MONEY_SUM
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources.versioned import MergedTable, VersionedTable
from orderlog.streaming.replay import Batches, range_starts

DEFAULT_BATCHES = 4

DIMENSION_SCHEMA = T_.StructType([
    T_.StructField("productId", T_.StringType()), T_.StructField("seq", T_.LongType()),
    T_.StructField("productName", T_.StringType()), T_.StructField("productTs", T_.LongType())])

TOTALS_SCHEMA = T_.StructType([
    T_.StructField("productId", T_.StringType()), T_.StructField("firstWindowEnd", T_.LongType()),
    T_.StructField("firstSeq", T_.LongType()), T_.StructField("productName", T_.StringType()),
    T_.StructField("orderCount", T_.LongType()), T_.StructField("orderValue", MONEY_SUM),
    T_.StructField("lastWindowEnd", T_.LongType())])


def _next_ranges(table: VersionedTable, log: DataFrame, batches: Batches) -> Iterator[tuple[int, dict, DataFrame, int]]:
    """The batches still to apply: number, values of the previous commit, rows, and last ``seq``.

    Only rows after the last applied ``seq`` are cut into ranges.
    """
    batch = table.last_committed()
    applied = None if batch is None else table.commit_info(batch)["lastSeq"]
    rest = log if applied is None else log.where(F.col("seq") > applied)
    high = rest.agg(F.max("seq")).first()[0]
    if high is None:
        return
    ends = [start - 1 for start in range_starts(rest, "seq", batches)[1:]]
    batch = -1 if batch is None else batch
    for end in [e for e in ends if e < high and (applied is None or e > applied)] + [high]:
        rows = log.where(F.col("seq") <= end)
        if applied is not None:
            rows = rows.where(F.col("seq") > applied)
        batch, applied = batch + 1, end
        yield batch, (table.commit_info(batch - 1) if batch else {}), rows, end


# ---------------------------------------------------------------- product dimension

def upsert_product_dimension(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES,
                             root: str | None = None) -> DataFrame:
    """Apply the product changelog range by range to a stored dimension table.

    ``batches`` is the number of equal-width ranges or the first ``seq`` of each.
    """
    # A version keeps its position, so of equal version times the one that arrived first stays.
    table = MergedTable(spark, root or new_run_folder(spark, "product-dimension"), DIMENSION_SCHEMA, E.latest_products)
    for batch, _, versions, last in _next_ranges(table, T.product_changes(spark, tables_dir), batches):
        table.commit(batch, E.latest_products(E.valid_version_rows(versions)), lastSeq=last)
    return table.read().select("productId", "seq", "productName", "productTs")


# ---------------------------------------------------------------- running totals

def totals_delta(rows: DataFrame, carried_max: int | None) -> DataFrame:
    """Per-product totals of one range of valid orders, with the watermark carried in.

    M for a row is the larger of the carried maximum and the highest event time of
    earlier rows in the range; rows whose one-minute window ends at or before M
    are not counted.
    """
    marked = L.with_watermark(rows)
    if carried_max is not None:
        marked = marked.withColumn("maxSeen", F.greatest(F.col("maxSeen"), F.lit(carried_max)))
    start, end = L.tumbling_window("orderTs", L.MINUTE_MS)
    counted = marked.withColumn("windowEnd", end).where(L.window_open())
    return counted.groupBy("productId").agg(
        F.min(F.struct(F.col("windowEnd").alias("w"), F.col("seq").alias("s"),
                       F.col("productName").alias("n"))).alias("first"),
        F.count(F.lit(1)).alias("orderCount"),
        F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"),
        F.max("windowEnd").alias("lastWindowEnd"),
    ).select("productId", F.col("first.w").alias("firstWindowEnd"), F.col("first.s").alias("firstSeq"),
             F.col("first.n").alias("productName"), "orderCount", "orderValue", "lastWindowEnd")


def merge_totals(totals: DataFrame) -> DataFrame:
    """Lifetime totals from those of several ranges; the first counted window keeps the name."""
    return totals.groupBy("productId").agg(
        F.min(F.struct(F.col("firstWindowEnd").alias("w"), F.col("firstSeq").alias("s"),
                       F.col("productName").alias("n"))).alias("first"),
        F.sum("orderCount").alias("orderCount"),
        F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"),
        F.max("lastWindowEnd").alias("lastWindowEnd"),
    ).select("productId", F.col("first.w").alias("firstWindowEnd"), F.col("first.s").alias("firstSeq"),
             F.col("first.n").alias("productName"), "orderCount", "orderValue", "lastWindowEnd")


def incremental_running_totals(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES,
                               root: str | None = None) -> DataFrame:
    """Per-product lifetime totals maintained in a stored table, one range of the log per batch.

    ``batches`` is the number of equal-width ranges or the first ``seq`` of each.
    """
    table = MergedTable(spark, root or new_run_folder(spark, "running-totals"), TOTALS_SCHEMA, merge_totals)
    for batch, previous, rows, last in _next_ranges(table, T.enriched_orders(spark, tables_dir), batches):
        orders, carried = L.valid_orders(rows), previous.get("maxTs")
        known = [ts for ts in (carried, orders.agg(F.max("orderTs")).first()[0]) if ts is not None]
        table.commit(batch, totals_delta(orders, carried), lastSeq=last, maxTs=max(known, default=None))
    return table.read().select("productId", "productName", "orderCount", "orderValue", "lastWindowEnd")


# ---------------------------------------------------------------- reference SQL (DuckDB)

UPSERT_PRODUCT_DIMENSION_SQL = """
SELECT productId, arg_min_null(seq, (-productTs, seq)) AS seq,
       arg_min_null(productName, (-productTs, seq)) AS productName, max(productTs) AS productTs
FROM product_changes WHERE productId IS NOT NULL AND productTs IS NOT NULL
GROUP BY productId
"""

INCREMENTAL_RUNNING_TOTALS_SQL = (_MARKED_SQL + _TUMBLING_TOTALS_SQL.replace("{ORDER}", "seq")
                                  .replace("\nSELECT productId, windowEnd,", ",\ntotals AS (SELECT productId, windowEnd,")
                                  .rstrip() + """)
SELECT productId, arg_max(productName, windowEnd) AS productName, max(orderCount) AS orderCount,
       max(orderValue) AS orderValue, max(windowEnd) AS lastWindowEnd
FROM totals GROUP BY productId
""")

ORACLE_SQL = {
    "upsert_product_dimension": UPSERT_PRODUCT_DIMENSION_SQL,
    "incremental_running_totals": INCREMENTAL_RUNNING_TOTALS_SQL,
}
