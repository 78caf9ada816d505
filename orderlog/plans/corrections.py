"""Queries that correct or explain published results: retried orders, late orders, renamed products, changed ranks.

Each takes a session and the folder holding the tables; what a job delivers beside its
result goes to new folders under ``out_dir``, by default a folder of the run.  The DuckDB
statement beside a query states the same result over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.operators.lateness import window_open
from orderlog.operators.scan import max_before
from orderlog.plans import log_queries as Q
from orderlog.plans.monitoring import _WINDOWS_SQL, _count_if, _marked_windows
from orderlog.plans.topic_jobs import ARRIVAL, ORDERS_AND_VERSIONS_SQL, SIDE_ORDERS, SIDE_PRODUCTS, with_arrival
from orderlog.schemas import MONEY_SUM, ORDER_FIELDS
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S


def remove_retried_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each order once, however often its producer sent it, with the number of its rows; the copies go to ``removed``.

    A producer that gets no acknowledgement sends the same order again, which would
    inflate every count.  Rows equal in all four fields are one order.
    """
    folder = out_dir or new_run_folder(spark, "retried-orders")
    orders = E.valid_order_rows(T.order_stream(spark, tables_dir))
    distinct = orders.groupBy(*ORDER_FIELDS).agg(F.min("seq").alias("seq"), F.count("*").alias("copies"), F.max("seq").alias("lastSeq"))
    distinct.select("seq", *ORDER_FIELDS, "copies", "lastSeq").write.parquet(f"{folder}/orders")
    kept = spark.read.parquet(f"{folder}/orders")
    orders.join(kept.select("seq"), "seq", "left_anti").write.parquet(f"{folder}/removed")
    return kept


REMOVE_RETRIED_ORDERS_SQL = """
SELECT min(seq) AS seq, orderId, productId, orderValue, orderTs, count(*) AS copies, max(seq) AS lastSeq
FROM order_stream WHERE productId IS NOT NULL AND orderValue IS NOT NULL AND orderTs IS NOT NULL
GROUP BY orderId, productId, orderValue, orderTs
"""


def restate_running_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifetime totals as they were published and with every late order counted, from a product's first lost order on.

    An order that came after its window had closed is missing from that total and from
    every later one of its product.  The totals with all orders counted are written to
    ``running_totals``.
    """
    folder = out_dir or new_run_folder(spark, "restated-totals")
    is_open = window_open()
    windows = _marked_windows(spark, tables_dir).groupBy("productId", "windowEnd").agg(
        _count_if(is_open).alias("live"), F.coalesce(F.sum(F.when(is_open, F.col("orderValue"))), F.lit(0)).cast(MONEY_SUM).alias("value"),
        F.count("*").alias("all"), F.sum("orderValue").cast(MONEY_SUM).alias("allValue"))
    product = Window.partitionBy("productId")
    through = product.orderBy("windowEnd").rowsBetween(Window.unboundedPreceding, 0)
    totals = windows.select(
        "productId", "windowEnd", F.sum("live").over(through).alias("liveCount"), F.sum("value").over(through).cast(MONEY_SUM).alias("liveValue"),
        F.sum("all").over(through).alias("restatedCount"), F.sum("allValue").over(through).cast(MONEY_SUM).alias("restatedValue"))
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    totals.select("productId", "windowEnd", F.col("restatedCount").alias("orderCount"), F.col("restatedValue").alias("orderValue")).write.parquet(
        f"{folder}/running_totals")
    # Once an order is lost, the two counts differ for good.
    return totals.where("restatedCount > liveCount")


RESTATE_RUNNING_TOTALS_SQL = _WINDOWS_SQL + """,
per_window AS (
  SELECT productId, windowEnd, count(*) FILTER (NOT dropped) AS n, coalesce(sum(orderValue) FILTER (NOT dropped), 0) AS v,
         count(*) AS n_all, sum(orderValue) AS v_all, bool_or(dropped) AS lost
  FROM w GROUP BY productId, windowEnd),
first_lost AS (SELECT productId, min(windowEnd) AS since FROM per_window WHERE lost GROUP BY productId)
SELECT a.productId, a.windowEnd, sum(b.n)::BIGINT AS liveCount, sum(b.v)::DECIMAL(38,2) AS liveValue,
       sum(b.n_all)::BIGINT AS restatedCount, sum(b.v_all)::DECIMAL(38,2) AS restatedValue
FROM per_window a JOIN first_lost f ON f.productId = a.productId AND a.windowEnd >= f.since
JOIN per_window b ON b.productId = a.productId AND b.windowEnd <= a.windowEnd
GROUP BY a.productId, a.windowEnd
"""


def sales_by_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each version of a product sold while it was in force, to see the effect of a new name.

    Orders that waited for their product count for its first version.
    """
    versions = T.product_changes(spark, tables_dir)
    scanned = E.scan_log(T.order_stream(spark, tables_dir), versions)
    waited = F.col(E.HELD).isNull()
    taken = F.when(waited, F.col(E.FIRST)["pos0"]).otherwise(F.col(E.HELD)["pos0"])
    sales = scanned.where(F.col(E.IS_ORDER)).groupBy(taken.alias("versionSeq")).agg(
        F.count("*").alias("orderCount"), F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"), _count_if(waited).alias("waitedCount"))
    held = E.product_validity_ranges(versions).withColumnRenamed("fromSeq", "versionSeq")
    return held.join(sales, "versionSeq", "left").select(
        "productId", "versionSeq", "productName", "productTs", F.coalesce("orderCount", F.lit(0)).alias("orderCount"),
        F.coalesce("orderValue", F.lit(0)).cast(MONEY_SUM).alias("orderValue"), F.coalesce("waitedCount", F.lit(0)).alias("waitedCount"))


SALES_BY_PRODUCT_VERSION_SQL = "WITH ranges AS (" + Q.PRODUCT_VALIDITY_RANGES_SQL + """),
v AS (SELECT *, fromSeq = min(fromSeq) OVER (PARTITION BY productId) AS is_first FROM ranges)
SELECT v.productId, v.fromSeq AS versionSeq, v.productName, v.productTs, count(o.seq) AS orderCount,
       coalesce(sum(o.orderValue), 0)::DECIMAL(38,2) AS orderValue, count(*) FILTER (o.seq < v.fromSeq) AS waitedCount
FROM v LEFT JOIN order_stream o ON o.productId = v.productId AND o.orderValue IS NOT NULL AND o.orderTs IS NOT NULL
     AND (o.seq > v.fromSeq OR v.is_first) AND (v.toSeq IS NULL OR o.seq < v.toSeq)
GROUP BY ALL
"""


def top_products_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that entered, left or moved within the top three from one sliding window's report to the next."""
    folder = new_run_folder(spark, "top-changes")
    Q.top_products(spark, tables_dir).select("windowEnd", "productId", "rank").write.parquet(f"{folder}/ranks")
    ranks = spark.read.parquet(f"{folder}/ranks")
    steps = max_before(ranks.select("windowEnd").distinct(), F.col("windowEnd"), ["windowEnd"], width=Q.SLIDE_MS * 10_000, out="before")
    previous = ranks.withColumnsRenamed({"windowEnd": "before", "rank": "previousRank"}).join(steps.select("windowEnd", "before"), "before")
    both = ranks.join(previous.drop("before"), ["windowEnd", "productId"], "full")
    return both.where(~F.col("rank").eqNullSafe(F.col("previousRank"))).select("windowEnd", "productId", "previousRank", "rank")


TOP_PRODUCTS_CHANGES_SQL = "WITH ranks AS (" + Q.TOP_PRODUCTS_SQL + """),
steps AS (SELECT windowEnd, lag(windowEnd) OVER (ORDER BY windowEnd) AS before FROM (SELECT DISTINCT windowEnd FROM ranks)),
previous AS (SELECT s.windowEnd, r.productId, r.rank FROM ranks r JOIN steps s ON s.before = r.windowEnd)
SELECT windowEnd, productId, p.rank AS previousRank, r.rank AS rank
FROM ranks r FULL JOIN previous p USING (windowEnd, productId) WHERE p.rank IS DISTINCT FROM r.rank
"""


def waiting_order_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders that began or stopped waiting for their product in each hour, written by hour.

    An order that is released in the hour it arrived in does not appear.
    """
    folder = out_dir or new_run_folder(spark, "waiting-changes")
    raw = T.topic_messages(spark, tables_dir)
    orders = with_arrival(S.decode_topic(raw, S.ORDERS_SPEC), SIDE_ORDERS)
    first = E.first_versions(with_arrival(S.decode_topic(raw, S.PRODUCTS_SPEC), SIDE_PRODUCTS), ARRIVAL)
    released = F.col(E.FIRST)["pos0"]

    def hour(micros):
        return F.date_trunc("hour", F.timestamp_micros(micros))

    waits = orders.join(first, "productId", "left").where(released.isNull() | (F.col("arrivalUs") < released)).withColumns(
        {"began": hour(F.col("arrivalUs")), "stopped": hour(released)}).where(~F.col("began").eqNullSafe(F.col("stopped")))
    change = F.explode(F.array(*(F.struct(F.col(c).alias("hourStart"), F.lit(c).alias("change")) for c in ("began", "stopped"))))
    rows = waits.select(change.alias("c"), "src_partition", "src_offset", *ORDER_FIELDS).select("c.*", "src_partition", "src_offset", *ORDER_FIELDS)
    rows = rows.where("hourStart is not null").withColumn("hour", F.date_format("hourStart", "yyyy-MM-dd-HH"))
    rows.write.partitionBy("hour").parquet(f"{folder}/changes")
    return spark.read.schema(rows.schema).parquet(f"{folder}/changes").drop("hour")


WAITING_ORDER_CHANGES_SQL = ORDERS_AND_VERSIONS_SQL + """,
firsts AS (SELECT productId, min(t) AS released FROM v GROUP BY productId),
waits AS (
  SELECT o.*, date_trunc('hour', make_timestamp(o.t)) AS began, date_trunc('hour', make_timestamp(f.released)) AS stopped
  FROM o LEFT JOIN firsts f USING (productId) WHERE f.released IS NULL OR o.t < f.released),
kept AS (SELECT * FROM waits WHERE began IS DISTINCT FROM stopped)
SELECT began AS hourStart, 'began' AS change, src_partition, src_offset, orderId, productId, orderValue, orderTs FROM kept
UNION ALL
SELECT stopped, 'stopped', src_partition, src_offset, orderId, productId, orderValue, orderTs FROM kept WHERE stopped IS NOT NULL
"""

ORACLE_SQL = {
    "remove_retried_orders": REMOVE_RETRIED_ORDERS_SQL,
    "restate_running_totals": RESTATE_RUNNING_TOTALS_SQL,
    "sales_by_product_version": SALES_BY_PRODUCT_VERSION_SQL,
    "top_products_changes": TOP_PRODUCTS_CHANGES_SQL,
    "waiting_order_changes": WAITING_ORDER_CHANGES_SQL,
}
