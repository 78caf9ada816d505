"""Queries over the stored order log: enrichment, lateness, windows and rankings.

Each query takes a session and the folder holding the tables and returns a
lazy DataFrame.  Beside most queries is a DuckDB statement over the same
tables (registered as views under their table names) that states the same
result in a different formulation, used to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.operators import lateness as L
from orderlog.operators import ranking as R
from orderlog.operators import windows as W
from orderlog.sources import tables as T
from orderlog.sources.encode import encode_enriched, encode_orders, record_texts
from orderlog.sources.transport import print_lines

SLIDE_MS = 30_000


# ---------------------------------------------------------------- enrichment

def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order joined to the product version held when it arrives (waiting orders take the first)."""
    return E.enrich_orders(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))


_VALID_ORDERS_SQL = """
valid_orders AS (
  SELECT seq, orderId, productId, orderValue, orderTs FROM order_stream
  WHERE productId IS NOT NULL AND orderValue IS NOT NULL AND orderTs IS NOT NULL),
valid_versions AS (
  SELECT seq, productId, productName, productTs FROM product_changes
  WHERE productId IS NOT NULL AND productTs IS NOT NULL)"""

_HELD_SQL = _VALID_ORDERS_SQL + """,
log AS (
  SELECT seq, productId, TRUE AS is_order, NULL::BIGINT AS productTs FROM valid_orders
  UNION ALL
  SELECT seq, productId, FALSE, productTs FROM valid_versions),
held AS (
  SELECT seq, productId, is_order,
         max(CASE WHEN NOT is_order THEN {'ts': productTs, 'neg': -seq} END) OVER (
           PARTITION BY productId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM log),
firsts AS (
  SELECT productId, min(seq) AS firstSeq FROM valid_versions GROUP BY productId),
taken AS (
  SELECT o.*, f.firstSeq, CASE WHEN h.h IS NOT NULL THEN -h.h.neg ELSE f.firstSeq END AS takenSeq
  FROM valid_orders o JOIN held h ON h.seq = o.seq AND h.is_order
  JOIN firsts f ON f.productId = o.productId)"""

ENRICH_ORDERS_SQL = "WITH " + _HELD_SQL + """
SELECT t.seq, t.orderId, t.productId, v.productName, t.orderValue, t.orderTs, v.productTs
FROM taken t JOIN valid_versions v ON v.seq = t.takenSeq
"""


def enrich_orders_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders with the position at which each is emitted (waiting orders leave FIFO)."""
    return E.enrich_orders_ordered(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))


ENRICH_ORDERS_ORDERED_SQL = "WITH " + _HELD_SQL + """
SELECT t.seq, t.orderId, t.productId, v.productName, t.orderValue, t.orderTs, v.productTs,
       greatest(t.seq, t.firstSeq) AS emitSeq
FROM taken t JOIN valid_versions v ON v.seq = t.takenSeq
"""


def latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version each product holds after the whole changelog."""
    return E.latest_products(T.product_changes(spark, tables_dir))


LATEST_PRODUCTS_SQL = """
SELECT productId, arg_min_null(seq, (-productTs, seq)) AS seq,
       arg_min_null(productName, (-productTs, seq)) AS productName, max(productTs) AS productTs
FROM product_changes WHERE productId IS NOT NULL AND productTs IS NOT NULL
GROUP BY productId
"""


def pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders still waiting at the end of the log: their product never arrived."""
    return E.pending_orders(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))


PENDING_ORDERS_SQL = "WITH " + _VALID_ORDERS_SQL + """
SELECT seq, orderId, productId, orderValue, orderTs FROM valid_orders o
WHERE NOT EXISTS (SELECT 1 FROM valid_versions v WHERE v.productId = o.productId)
"""


def ignored_product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that never took effect: stale or tied with the version held at their arrival."""
    return E.ignored_product_versions(T.product_changes(spark, tables_dir))


_VERSION_HELD_SQL = """
valid_versions AS (
  SELECT seq, productId, productName, productTs FROM product_changes
  WHERE productId IS NOT NULL AND productTs IS NOT NULL),
vh AS (
  SELECT *, max({'ts': productTs, 'neg': -seq}) OVER (
    PARTITION BY productId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM valid_versions)"""

IGNORED_PRODUCT_VERSIONS_SQL = "WITH " + _VERSION_HELD_SQL + """
SELECT seq, productId, productName, productTs, -h.neg AS heldSeq, h.ts AS heldTs,
       CASE WHEN productTs = h.ts THEN 'tied' ELSE 'stale' END AS reason
FROM vh WHERE h IS NOT NULL AND productTs <= h.ts
"""


def product_validity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival ranges during which each held version was in force, for joins by position."""
    return E.product_validity_ranges(T.product_changes(spark, tables_dir))


PRODUCT_VALIDITY_RANGES_SQL = "WITH " + _VERSION_HELD_SQL + """,
held_versions AS (SELECT * FROM vh WHERE h IS NULL OR productTs > h.ts)
SELECT productId, seq AS fromSeq,
       lead(seq) OVER (PARTITION BY productId ORDER BY seq) AS toSeq, productName, productTs
FROM held_versions
"""


def waited_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that arrived before their product and left with its first version."""
    return E.waited_orders(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))


WAITED_ORDERS_SQL = "WITH " + _VALID_ORDERS_SQL + """,
firsts AS (SELECT productId, min(seq) AS firstSeq FROM valid_versions GROUP BY productId)
SELECT o.seq, o.orderId, o.productId, o.orderValue, o.orderTs, f.firstSeq AS releaseSeq,
       v.productName, v.productTs
FROM valid_orders o JOIN firsts f ON f.productId = o.productId AND o.seq < f.firstSeq
JOIN valid_versions v ON v.seq = f.firstSeq
"""


def pending_backlog_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting-order backlog per product: count, value and age."""
    return E.pending_backlog_by_product(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))


PENDING_BACKLOG_BY_PRODUCT_SQL = "WITH " + _VALID_ORDERS_SQL + """
SELECT productId, count(*) AS pendingCount, sum(orderValue)::DECIMAL(38,2) AS pendingValue,
       min(seq) AS firstSeq, max(seq) AS lastSeq, min(orderTs) AS minOrderTs, max(orderTs) AS maxOrderTs
FROM valid_orders o
WHERE NOT EXISTS (SELECT 1 FROM valid_versions v WHERE v.productId = o.productId)
GROUP BY productId
"""


def enrichment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: every valid order enriched on arrival, after waiting, or pending."""
    return E.enrichment_reconciliation(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))


ENRICHMENT_RECONCILIATION_SQL = "WITH " + _VERSION_HELD_SQL + """,
valid_orders AS (
  SELECT seq, productId FROM order_stream
  WHERE productId IS NOT NULL AND orderValue IS NOT NULL AND orderTs IS NOT NULL),
firsts AS (SELECT productId, min(seq) AS firstSeq, count(*) AS versions,
                  count(*) FILTER (WHERE h IS NOT NULL AND productTs <= h.ts) AS ignored
           FROM vh GROUP BY productId),
per_order AS (
  SELECT o.productId, count(*) AS ordersIn,
         count(*) FILTER (WHERE f.firstSeq IS NOT NULL AND o.seq > f.firstSeq) AS onArrival,
         count(*) FILTER (WHERE f.firstSeq IS NOT NULL AND o.seq < f.firstSeq) AS afterWait,
         count(*) FILTER (WHERE f.firstSeq IS NULL) AS pending
  FROM valid_orders o LEFT JOIN firsts f ON f.productId = o.productId GROUP BY o.productId),
ids AS (SELECT productId FROM per_order UNION SELECT productId FROM firsts)
SELECT i.productId, coalesce(p.ordersIn, 0) AS ordersIn, coalesce(p.onArrival, 0) AS enrichedOnArrival,
       coalesce(p.afterWait, 0) AS enrichedAfterWait, coalesce(p.pending, 0) AS pending,
       coalesce(f.versions, 0) AS versions, coalesce(f.ignored, 0) AS versionsIgnored
FROM ids i LEFT JOIN per_order p ON p.productId = i.productId LEFT JOIN firsts f ON f.productId = i.productId
"""


def _emitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders with the watermark of the enriched stream, read in (emitSeq, seq) order."""
    released = E.released_orders(T.order_stream(spark, tables_dir), T.product_changes(spark, tables_dir))
    return released.withColumn("watermark", F.col("maxSeen") - F.lit(1))


def enrich_then_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders that are late downstream: released orders keep their old event times."""
    return (L.late_orders(_emitted(spark, tables_dir))
            .select("seq", "emitSeq", "productId", "orderValue", "orderTs", "watermark"))


_EMITTED_SQL = "WITH " + _HELD_SQL + """,
emitted AS (
  SELECT t.seq, t.productId, v.productName, t.orderValue, t.orderTs, greatest(t.seq, t.firstSeq) AS emitSeq
  FROM taken t JOIN valid_versions v ON v.seq = t.takenSeq),
marked AS (
  SELECT *, max(orderTs) OVER (ORDER BY emitSeq, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS maxSeen
  FROM emitted)"""

ENRICH_THEN_LATE_ORDERS_SQL = _EMITTED_SQL + """
SELECT seq, emitSeq, productId, orderValue, orderTs, maxSeen - 1 AS watermark
FROM marked WHERE orderTs < maxSeen - 1
"""


def enrich_then_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three products per sliding window over orders in the order enrichment emits them."""
    stats = W.window_stats(_emitted(spark, tables_dir), L.MINUTE_MS, SLIDE_MS, order=("emitSeq", "seq"),
                           with_name=False)
    return R.top_products(stats, 3)


_SLIDING_TOP_SQL = """,
win AS (
  SELECT m.*, (orderTs - (orderTs % 30000 + 30000) % 30000) - k * 30000 AS windowStart
  FROM marked m, (VALUES (0), (1)) ks(k)),
counted AS (
  SELECT *, windowStart + 60000 AS windowEnd FROM win
  WHERE windowStart + 60000 > orderTs AND (maxSeen IS NULL OR windowStart + 60000 > maxSeen)),
stats AS (
  SELECT productId, windowEnd, count(*) AS orderCount, sum(orderValue)::DECIMAL(38,2) AS orderValue
  FROM counted GROUP BY productId, windowEnd),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY windowEnd ORDER BY orderCount DESC, productId) AS rank
  FROM stats)
SELECT windowEnd, rank::INTEGER AS rank, productId, orderCount, orderValue FROM ranked WHERE rank <= 3
"""

ENRICH_THEN_TOP_PRODUCTS_SQL = _EMITTED_SQL + _SLIDING_TOP_SQL


_TUMBLING_TOTALS_SQL = """,
counted AS (
  SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 + 60000 AS windowEnd FROM marked),
kept AS (SELECT * FROM counted WHERE maxSeen IS NULL OR windowEnd > maxSeen),
stats AS (
  SELECT productId, windowEnd, count(*) AS orderCount, sum(orderValue) AS orderValue,
         arg_min_null(productName, {ORDER}) AS productName
  FROM kept GROUP BY productId, windowEnd)
SELECT productId, windowEnd,
       first_value(productName) OVER (PARTITION BY productId ORDER BY windowEnd) AS productName,
       sum(orderCount) OVER (PARTITION BY productId ORDER BY windowEnd)::BIGINT AS orderCount,
       sum(orderValue) OVER (PARTITION BY productId ORDER BY windowEnd)::DECIMAL(38,2) AS orderValue
FROM stats
"""

# ---------------------------------------------------------------- lateness

def _marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid enriched orders with the watermark in force at their arrival."""
    return L.with_watermark(L.valid_orders(T.enriched_orders(spark, tables_dir)))


_MARKED_SQL = """WITH valid AS (
  SELECT * FROM enriched_orders
  WHERE productId IS NOT NULL AND orderValue IS NOT NULL AND orderTs IS NOT NULL),
marked AS (
  SELECT *, max(orderTs) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS maxSeen
  FROM valid)"""


def watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid enriched order with the highest earlier event time and the watermark."""
    return _marked(spark, tables_dir).select("seq", "orderTs", "maxSeen", "watermark")


WATERMARK_TRACE_SQL = _MARKED_SQL + """
SELECT seq, orderTs, maxSeen, maxSeen - 1 AS watermark FROM marked
"""


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders whose event time is below the watermark in force."""
    return L.late_orders(_marked(spark, tables_dir)).select(
        "seq", "orderId", "productId", "productName", "orderValue", "orderTs", "productTs", "watermark")


LATE_ORDERS_SQL = _MARKED_SQL + """
SELECT seq, orderId, productId, productName, orderValue, orderTs, productTs, maxSeen - 1 AS watermark
FROM marked WHERE orderTs < maxSeen - 1
"""


def on_time_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid enriched orders that are not late."""
    return L.on_time_orders(_marked(spark, tables_dir)).select(
        "seq", "orderId", "productId", "productName", "orderValue", "orderTs", "productTs")


ON_TIME_ORDERS_SQL = _MARKED_SQL + """
SELECT seq, orderId, productId, productName, orderValue, orderTs, productTs
FROM marked WHERE maxSeen IS NULL OR orderTs >= maxSeen - 1
"""


def closed_window_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders discarded because their one-minute window had closed when they arrived."""
    return L.closed_window_drops(_marked(spark, tables_dir)).select(
        "seq", "productId", "orderTs", "windowEnd", "maxSeen", "reportedLate")


CLOSED_WINDOW_DROPS_SQL = _MARKED_SQL + """,
w AS (SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 + 60000 AS windowEnd FROM marked)
SELECT seq, productId, orderTs, windowEnd, maxSeen, orderTs < maxSeen - 1 AS reportedLate
FROM w WHERE windowEnd <= maxSeen
"""


def sliding_window_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (order, sliding window) pair from which the order was discarded."""
    return L.sliding_window_drops(_marked(spark, tables_dir)).select(
        "seq", "windowEnd", "productId", "orderTs", "maxSeen")


SLIDING_WINDOW_DROPS_SQL = _MARKED_SQL + """,
win AS (
  SELECT m.*, (orderTs - (orderTs % 30000 + 30000) % 30000) - k * 30000 + 60000 AS windowEnd
  FROM marked m, (VALUES (0), (1)) ks(k))
SELECT seq, windowEnd, productId, orderTs, maxSeen FROM win
WHERE windowEnd > orderTs AND windowEnd <= maxSeen
"""


def late_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: orders reported late, dropped from windows, or both."""
    return L.late_rate_by_product(_marked(spark, tables_dir))


LATE_RATE_BY_PRODUCT_SQL = _MARKED_SQL + """,
f AS (
  SELECT productId, orderTs, maxSeen,
         coalesce(orderTs < maxSeen - 1, FALSE) AS late,
         coalesce(orderTs - ((orderTs % 60000) + 60000) % 60000 + 60000 <= maxSeen, FALSE) AS dropped
  FROM marked)
SELECT productId, count(*) AS validRows, count(*) FILTER (WHERE late) AS reportedLate,
       count(*) FILTER (WHERE dropped) AS dropped, count(*) FILTER (WHERE late AND NOT dropped) AS lateNotDropped,
       count(*) FILTER (WHERE dropped AND NOT late) AS droppedNotLate,
       max(maxSeen - orderTs) FILTER (WHERE late) AS maxLagMs
FROM f GROUP BY productId
"""


# ---------------------------------------------------------------- windows

def unit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid enriched order as a statistic of count one, ready to merge."""
    return W.unit_statistics(L.valid_orders(T.enriched_orders(spark, tables_dir)))


UNIT_STATISTICS_SQL = """
SELECT seq, productId, productName, 1::BIGINT AS orderCount, orderValue, orderTs FROM enriched_orders
WHERE productId IS NOT NULL AND orderValue IS NOT NULL AND orderTs IS NOT NULL
"""


def tumbling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact sum per product and one-minute window, closed-window drops applied."""
    return W.window_stats(_marked(spark, tables_dir), L.MINUTE_MS).select(
        "productId", "windowStart", "windowEnd", "productName", "orderCount", "orderValue")


TUMBLING_STATS_SQL = _MARKED_SQL + """,
w AS (SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 AS windowStart FROM marked),
kept AS (SELECT * FROM w WHERE maxSeen IS NULL OR windowStart + 60000 > maxSeen)
SELECT productId, windowStart, windowStart + 60000 AS windowEnd, arg_min_null(productName, seq) AS productName,
       count(*) AS orderCount, sum(orderValue)::DECIMAL(38,2) AS orderValue
FROM kept GROUP BY productId, windowStart
"""


def sliding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact sum per product in one-minute windows sliding by thirty seconds."""
    return W.window_stats(_marked(spark, tables_dir), L.MINUTE_MS, SLIDE_MS, with_name=False).select(
        "productId", "windowStart", "windowEnd", "orderCount", "orderValue")


SLIDING_STATS_SQL = _MARKED_SQL + """,
win AS (
  SELECT m.*, (orderTs - (orderTs % 30000 + 30000) % 30000) - k * 30000 AS windowStart
  FROM marked m, (VALUES (0), (1)) ks(k)),
kept AS (SELECT * FROM win WHERE windowStart + 60000 > orderTs
         AND (maxSeen IS NULL OR windowStart + 60000 > maxSeen))
SELECT productId, windowStart, windowStart + 60000 AS windowEnd, count(*) AS orderCount,
       sum(orderValue)::DECIMAL(38,2) AS orderValue
FROM kept GROUP BY productId, windowStart
"""


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime count and value per product after each of its closed one-minute windows."""
    return W.running_totals(W.window_stats(_marked(spark, tables_dir), L.MINUTE_MS))


RUNNING_TOTALS_SQL = _MARKED_SQL + _TUMBLING_TOTALS_SQL.replace("{ORDER}", "seq")


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three products by order count in each sliding window."""
    stats = W.window_stats(_marked(spark, tables_dir), L.MINUTE_MS, SLIDE_MS, with_name=False)
    return R.top_products(stats, 3)


TOP_PRODUCTS_SQL = _MARKED_SQL + _SLIDING_TOP_SQL


def top_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text report of each sliding window's top three products."""
    return R.top_report(top_products(spark, tables_dir))


_REPORT_SQL = """
SELECT windowEnd,
       'WindowEnd: ' || strftime(make_timestamp(windowEnd * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
       CASE WHEN windowEnd % 1000 = 0 THEN '0'
            ELSE rtrim(lpad(((windowEnd % 1000 + 1000) % 1000)::VARCHAR, 3, '0'), '0') END || chr(10) ||
       string_agg('productId: ' || productId || ' orderCount: ' || orderCount::VARCHAR ||
                  ' orderValue: ' || orderValue::VARCHAR || chr(10), '' ORDER BY rank) AS report
FROM top GROUP BY windowEnd
"""

TOP_REPORT_SQL = (TOP_PRODUCTS_SQL.replace("SELECT windowEnd, rank::INTEGER AS rank",
                                           ",\ntop AS (SELECT windowEnd, rank::INTEGER AS rank")
                  .rstrip() + ")" + _REPORT_SQL)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three products per sliding window however many there are, from counts that can spill to disk."""
    return R.approx_top_products(_marked(spark, tables_dir), 3)


def approx_active_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct products ordered in each one-minute window."""
    return R.approx_active_products(_marked(spark, tables_dir))


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard statistics merged into one statistic per product and window."""
    return W.merge_stats(T.partial_stats(spark, tables_dir))


MERGE_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM partial_stats)
SELECT productId, min(windowStart) AS windowStart, windowEnd, min(productName) AS productName,
       count(DISTINCT shard_id) AS shards, sum(orderCount)::BIGINT AS orderCount,
       sum(orderValue)::DECIMAL(38,2) AS orderValue
FROM d GROUP BY productId, windowEnd
"""


def hourly_rollup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute statistics rolled up to hours per product."""
    return W.hourly_rollup(T.partial_stats(spark, tables_dir))


HOURLY_ROLLUP_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM partial_stats)
SELECT productId, windowStart - windowStart % 3600000 AS hourStart,
       windowStart - windowStart % 3600000 + 3600000 AS hourEnd,
       count(DISTINCT windowEnd) AS windows, sum(orderCount)::BIGINT AS orderCount,
       sum(orderValue)::DECIMAL(38,2) AS orderValue
FROM d GROUP BY productId, windowStart - windowStart % 3600000
"""


# ---------------------------------------------------------------- encoding

def encode_orders_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order as a JSON record of the orders topic, nulls kept."""
    return encode_orders(T.order_stream(spark, tables_dir))


def encode_enriched_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched order as a JSON record of the orders-with-products topic, nulls kept."""
    return encode_enriched(T.enriched_orders(spark, tables_dir))


def record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order as its one-line record text, printed to the console whole and returned."""
    texts = record_texts(T.order_stream(spark, tables_dir), "Orders")
    print_lines(texts, "text")
    return texts


RECORD_TEXT_SQL = """
SELECT seq, 'Orders{orderId=''' || coalesce(orderId, 'null') || ''', productId=''' || coalesce(productId, 'null')
       || ''', orderValue=''' || coalesce(orderValue::VARCHAR, 'null') || ''', orderTs='''
       || coalesce(orderTs::VARCHAR, 'null') || '''}' AS text
FROM order_stream
"""

ORACLE_SQL = {
    "enrich_orders": ENRICH_ORDERS_SQL,
    "enrich_orders_ordered": ENRICH_ORDERS_ORDERED_SQL,
    "latest_products": LATEST_PRODUCTS_SQL,
    "pending_orders": PENDING_ORDERS_SQL,
    "ignored_product_versions": IGNORED_PRODUCT_VERSIONS_SQL,
    "product_validity_ranges": PRODUCT_VALIDITY_RANGES_SQL,
    "waited_orders": WAITED_ORDERS_SQL,
    "pending_backlog_by_product": PENDING_BACKLOG_BY_PRODUCT_SQL,
    "enrichment_reconciliation": ENRICHMENT_RECONCILIATION_SQL,
    "enrich_then_late_orders": ENRICH_THEN_LATE_ORDERS_SQL,
    "enrich_then_top_products": ENRICH_THEN_TOP_PRODUCTS_SQL,
    "watermark_trace": WATERMARK_TRACE_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "on_time_orders": ON_TIME_ORDERS_SQL,
    "closed_window_drops": CLOSED_WINDOW_DROPS_SQL,
    "sliding_window_drops": SLIDING_WINDOW_DROPS_SQL,
    "late_rate_by_product": LATE_RATE_BY_PRODUCT_SQL,
    "unit_statistics": UNIT_STATISTICS_SQL,
    "tumbling_stats": TUMBLING_STATS_SQL,
    "sliding_stats": SLIDING_STATS_SQL,
    "running_totals": RUNNING_TOTALS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_report": TOP_REPORT_SQL,
    "merge_stats": MERGE_STATS_SQL,
    "hourly_rollup_stats": HOURLY_ROLLUP_STATS_SQL,
    "record_text": RECORD_TEXT_SQL,
}
