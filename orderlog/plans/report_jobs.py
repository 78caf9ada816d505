"""Whole chains from orders and product versions to the published reports.

Both jobs enrich the orders, store them once, and write from that table:

* ``orders-with-products``: the enriched orders as JSON records;
* ``late_orders``: orders below the watermark when they were emitted;
* ``running_totals``: lifetime totals per product and closed one-minute window;
* ``top_report``: the three most-ordered products of each sliding window;
* ``quarantine`` and ``pending``: invalid inputs, and orders whose product has not arrived.

Outputs go to new folders under ``out_dir``, by default a folder of the run.  A
batch write is committed whole, so each row appears exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.operators import lateness as L
from orderlog.operators import ranking as R
from orderlog.operators import windows as W
from orderlog.plans.log_queries import _EMITTED_SQL, _TUMBLING_TOTALS_SQL
from orderlog.plans.topic_jobs import (ARRIVAL, ORDERS_AND_VERSIONS_SQL, SIDE_ORDERS, SIDE_PRODUCTS, SLIDE_MS,
                                       arrival_width, with_arrival)
from orderlog.schemas import ENRICHED_FIELDS
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S
from orderlog.sources.encode import json_value


def write_reports(orders: DataFrame, versions: DataFrame, folder: str, order: Sequence[str], keys: Sequence[str],
                  width: int | None = None) -> DataFrame:
    """Enrich valid orders, write every report under ``folder``, and return the stored enriched orders."""
    spark, emit = orders.sparkSession, E.emitted_as(order)
    # Stored by column, since each step of the scan reads only a few of them.
    emitted = f"{new_run_folder(spark, 'emitted')}/orders"
    E.emitted_orders(orders, versions, order, width).write.parquet(emitted)
    E.with_max_seen(spark.read.parquet(emitted), order, width).select(
        *dict.fromkeys([*order, *emit, *keys]), *ENRICHED_FIELDS, "maxSeen").write.parquet(f"{folder}/enriched")
    enriched = spark.read.parquet(f"{folder}/enriched").withColumn("watermark", F.col("maxSeen") - F.lit(1))

    enriched.select(*keys, json_value(ENRICHED_FIELDS).alias("value")).write.parquet(f"{folder}/{S.ENRICHED_SPEC.topic}")
    L.late_orders(enriched).select(*keys, *ENRICHED_FIELDS, "watermark").write.parquet(f"{folder}/late_orders")
    W.running_totals(W.window_stats(enriched, order=[*emit, *order])).write.parquet(f"{folder}/running_totals")
    sliding = W.window_stats(enriched, slide=SLIDE_MS, with_name=False)
    R.top_report(R.top_products(sliding)).write.parquet(f"{folder}/top_report")
    E.pending_orders(orders, versions, keys).write.parquet(f"{folder}/pending")
    return enriched


def end_to_end_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chain over the stored order and product log; returns the running totals."""
    folder = out_dir or new_run_folder(spark, "end-to-end")
    orders, versions = T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir)
    complete = F.col("productId").isNotNull() & F.col("orderValue").isNotNull() & F.col("orderTs").isNotNull()
    orders.where(~complete).write.parquet(f"{folder}/quarantine")
    write_reports(orders, versions, folder, ["seq"], ["seq"])
    return spark.read.parquet(f"{folder}/running_totals")


END_TO_END_ORDERS_SQL = _EMITTED_SQL + _TUMBLING_TOTALS_SQL.replace("{ORDER}", "(emitSeq, seq)")


def orders_to_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chain over the raw topics; returns what became of every order record."""
    folder = out_dir or new_run_folder(spark, "orders-to-reports")
    records = S.distinct_records(T.topic_messages(spark, tables_dir))
    orders = S.check_topic(records, S.ORDERS_SPEC).checkpoint()
    products = S.check_topic(records, S.PRODUCTS_SPEC).checkpoint()
    valid = F.col("reason").isNull()
    rejected = [side.where(~valid).select(*S.IDENTITY, "value", "reason") for side in (orders, products)]
    rejected[0].unionByName(rejected[1]).write.parquet(f"{folder}/quarantine")

    position = ["src_partition", "src_offset"]
    enriched = write_reports(with_arrival(orders.where(valid), SIDE_ORDERS),
                             with_arrival(products.where(valid), SIDE_PRODUCTS), folder, ARRIVAL, position,
                             arrival_width(orders.select("record_ts").unionByName(products.select("record_ts"))))
    judged = L.assign_windows(enriched).select(
        *position, F.lit(True).alias("enriched"), L.is_late().alias("late"), L.window_open().alias("counted"))
    outcome = F.when(~valid, "quarantined").when(F.col("enriched"), "enriched").otherwise("pending")
    return orders.select(*position, "reason").join(judged, position, "left").select(
        *position, outcome.alias("outcome"), "reason", "late", "counted")


ORDERS_TO_REPORTS_JOB_SQL = ORDERS_AND_VERSIONS_SQL + """,
f AS (SELECT productId, min({'t': t, 's': side, 'p': src_partition, 'o': src_offset}) AS first FROM v GROUP BY productId),
e AS (SELECT o.*, {'t': t, 's': side, 'p': src_partition, 'o': src_offset} AS own,
             CASE WHEN own < first THEN first ELSE own END AS emit FROM o JOIN f USING (productId)),
m AS (SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 + 60000 AS windowEnd,
             max(orderTs) OVER (ORDER BY emit, own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS maxSeen FROM e)
SELECT src_partition, src_offset,
       CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN emit IS NULL THEN 'pending' ELSE 'enriched' END AS outcome,
       reason, CASE WHEN emit IS NOT NULL THEN coalesce(m.orderTs < maxSeen - 1, FALSE) END AS late,
       CASE WHEN emit IS NOT NULL THEN coalesce(windowEnd > maxSeen, TRUE) END AS counted
FROM oc LEFT JOIN m USING (src_partition, src_offset)
"""

ORACLE_SQL = {
    "end_to_end_orders": END_TO_END_ORDERS_SQL,
    "orders_to_reports_job": ORDERS_TO_REPORTS_JOB_SQL,
}
