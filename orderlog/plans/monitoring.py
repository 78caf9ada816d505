"""Queries that a team running the order jobs watches: what is lost, late or waiting, and why.

Each takes a session and the folder holding the tables.  The DuckDB statement
beside a query states the same result over the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlog.operators import enrich as E
from orderlog.operators import lateness as L
from orderlog.operators.quantiles import percentiles
from orderlog.operators.scan import max_before, width_for_rate
from orderlog.plans.log_queries import _HELD_SQL, _MARKED_SQL, _VERSION_HELD_SQL
from orderlog.plans.topic_jobs import (ORDERS_AND_VERSIONS_SQL, PERIODIC_WATERMARKS_SQL, QUARANTINE_BAD_MESSAGES_SQL,
                                       periodic_marked_records)
from orderlog.schemas import MONEY_SUM
from orderlog.session import checkpoint_root, new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S
from orderlog.sources.versioned import VersionedTable

WATERMARK_DELAYS_MS = (0, 1_000, 10_000, 60_000, 600_000, 3_600_000)


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def _marked_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid enriched orders with their watermark and their one-minute window."""
    return L.assign_windows(L.with_watermark(L.valid_orders(T.enriched_orders(spark, tables_dir))))


_WINDOWS_SQL = _MARKED_SQL + """,
w AS (SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 AS windowStart, windowStart + 60000 AS windowEnd,
             coalesce(orderTs < maxSeen - 1, FALSE) AS late, coalesce(windowEnd <= maxSeen, FALSE) AS dropped
      FROM marked)"""


# ---------------------------------------------------------------- lateness

def window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window, the orders counted, reported late, dropped as closed, and both."""
    dropped = ~L.window_open()
    return _marked_windows(spark, tables_dir).groupBy("windowStart", "windowEnd").agg(
        _count_if(~dropped).alias("counted"), _count_if(L.is_late()).alias("reportedLate"),
        _count_if(dropped).alias("dropped"), _count_if(L.is_late() & dropped).alias("lateAndDropped"))


WINDOW_COMPLETENESS_SQL = _WINDOWS_SQL + """
SELECT windowStart, windowEnd, count(*) FILTER (NOT dropped) AS counted, count(*) FILTER (late) AS reportedLate,
       count(*) FILTER (dropped) AS dropped, count(*) FILTER (late AND dropped) AS lateAndDropped
FROM w GROUP BY windowStart, windowEnd
"""


def watermark_delay_tradeoff(spark: SparkSession, tables_dir: str,
                             delays_ms: Sequence[int] = WATERMARK_DELAYS_MS) -> DataFrame:
    """Orders that would be late or lost under each watermark delay, to choose one by."""
    aggregates, totals = [], []
    for i, delay in enumerate(delays_ms):
        behind = F.col("maxSeen") - F.lit(delay)
        dropped = F.col("windowEnd") <= behind
        aggregates += [_count_if(F.col("orderTs") < behind - 1).alias(f"late{i}"), _count_if(dropped).alias(f"dropped{i}"),
                       F.sum(F.when(dropped, F.col("orderValue"))).alias(f"value{i}")]
        totals.append(F.struct(
            F.lit(delay).cast("bigint").alias("delayMs"), F.coalesce(F.sum(f"late{i}"), F.lit(0)).alias("lateRows"),
            F.coalesce(F.sum(f"dropped{i}"), F.lit(0)).alias("droppedRows"),
            F.coalesce(F.sum(f"value{i}"), F.lit(0)).cast(MONEY_SUM).alias("droppedValue"),
            _count_if(F.col(f"dropped{i}") > 0).alias("incompleteWindows")))
    per_window = _marked_windows(spark, tables_dir).groupBy("windowEnd").agg(*aggregates)
    return per_window.agg(F.array(*totals).alias("delays")).select(F.inline("delays"))


WATERMARK_DELAY_TRADEOFF_SQL = _WINDOWS_SQL + """
SELECT d::BIGINT AS delayMs, count(*) FILTER (orderTs < maxSeen - 1 - d) AS lateRows,
       count(*) FILTER (windowEnd <= maxSeen - d) AS droppedRows,
       coalesce(sum(orderValue) FILTER (windowEnd <= maxSeen - d), 0)::DECIMAL(38,2) AS droppedValue,
       count(DISTINCT windowEnd) FILTER (windowEnd <= maxSeen - d) AS incompleteWindows
FROM w, unnest([0, 1000, 10000, 60000, 600000, 3600000]) t(d) GROUP BY d
"""


STATS_SCHEMA = StructType([
    StructField("productId", StringType()), StructField("windowStart", LongType()), StructField("windowEnd", LongType()),
    StructField("productName", StringType()), StructField("orderCount", LongType()),
    StructField("orderValue", MONEY_SUM)])


def restate_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of the one-minute statistics for orders that arrived after their window had closed.

    The stored table of this run gets two versions: the statistics as they were
    emitted live, and those with every order counted.  Returned are the
    statistics that differ.
    """
    is_open = L.window_open()
    windows = _marked_windows(spark, tables_dir).groupBy("productId", "windowStart", "windowEnd").agg(
        F.min(F.struct("seq", "productName"))["productName"].alias("productName"),
        F.min(F.when(is_open, F.struct("seq", "productName")))["productName"].alias("liveName"),
        _count_if(is_open).alias("liveCount"),
        F.coalesce(F.sum(F.when(is_open, F.col("orderValue"))), F.lit(0)).cast(MONEY_SUM).alias("liveValue"),
        F.count("*").alias("restatedCount"), F.sum("orderValue").cast(MONEY_SUM).alias("restatedValue"))
    folder = new_run_folder(spark, "restated-windows")
    windows.write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    stats = VersionedTable(spark, f"{folder}/stats", STATS_SCHEMA)
    window = ["productId", "windowStart", "windowEnd"]
    stats.commit(0, windows.where("liveCount > 0").select(
        *window, F.col("liveName").alias("productName"), F.col("liveCount").alias("orderCount"),
        F.col("liveValue").alias("orderValue")))
    stats.commit(1, windows.select(*window, "productName", F.col("restatedCount").alias("orderCount"),
                                   F.col("restatedValue").alias("orderValue")))
    return windows.where("restatedCount > liveCount").drop("liveName")


RESTATE_WINDOW_STATS_SQL = _WINDOWS_SQL + """
SELECT productId, windowStart, windowEnd, arg_min_null(productName, seq) AS productName,
       count(*) FILTER (NOT dropped) AS liveCount,
       coalesce(sum(orderValue) FILTER (NOT dropped), 0)::DECIMAL(38,2) AS liveValue,
       count(*) AS restatedCount, sum(orderValue)::DECIMAL(38,2) AS restatedValue
FROM w GROUP BY productId, windowStart, windowEnd HAVING bool_or(dropped)
"""


def late_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, the records late under the periodic watermark and how far behind it they were."""
    checkpoint_root(spark)
    marked = periodic_marked_records(T.topic_messages(spark, tables_dir)).select(
        "src_partition", F.when(F.col("orderTs") < F.col("watermark"),
                                F.col("watermark") - F.col("orderTs")).alias("lag")).checkpoint()
    totals = marked.groupBy("src_partition").agg(
        F.count("*").alias("records"), F.count("lag").alias("lateRecords"), F.max("lag").alias("maxLagMs"))
    lags = percentiles(marked.where(F.col("lag").isNotNull()), "src_partition", "lag",
                       {"p50LagMs": 50, "p95LagMs": 95, "p99LagMs": 99})
    return totals.join(lags, "src_partition", "left")


LATE_LAG_BY_PARTITION_SQL = PERIODIC_WATERMARKS_SQL + """,
l AS (SELECT src_partition, CASE WHEN orderTs < watermark THEN watermark - orderTs END AS lag FROM e JOIN w USING (tick))
SELECT src_partition, count(*) AS records, count(lag) AS lateRecords, max(lag) AS maxLagMs,
       quantile_disc(lag, 0.5) AS p50LagMs, quantile_disc(lag, 0.95) AS p95LagMs, quantile_disc(lag, 0.99) AS p99LagMs
FROM l GROUP BY src_partition
"""


# ---------------------------------------------------------------- products

def product_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the versions received, applied and ignored, and the time between applied ones."""
    outcomes = E.version_outcomes(T.product_changes(spark, tables_dir))
    gap = F.when(F.col("tookEffect"), F.col("productTs") - F.col(E.HELD)["ts"])
    return outcomes.withColumn("gap", gap).groupBy("productId").agg(
        F.count("*").alias("received"), _count_if(F.col("tookEffect")).alias("applied"),
        _count_if(~F.col("tookEffect")).alias("ignored"), F.min("gap").alias("minGapMs"),
        (F.sum("gap") / F.count("gap")).alias("avgGapMs"), F.max("gap").alias("maxGapMs"))


PRODUCT_VERSION_CHURN_SQL = "WITH " + _VERSION_HELD_SQL + """,
g AS (SELECT productId, h IS NULL OR productTs > h.ts AS took, CASE WHEN productTs > h.ts THEN productTs - h.ts END AS gap
      FROM vh)
SELECT productId, count(*) AS received, count(*) FILTER (took) AS applied, count(*) FILTER (NOT took) AS ignored,
       min(gap) AS minGapMs, sum(gap) / count(gap) AS avgGapMs, max(gap) AS maxGapMs
FROM g GROUP BY productId
"""


def enrichment_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders that took another product version than the one in force at the order's own time."""
    versions = E.valid_version_rows(T.product_changes(spark, tables_dir))
    taken = F.coalesce(E.HELD, E.FIRST + "_as_held")
    scanned = E.scan_log(T.order_stream(spark, tables_dir), versions, order_columns=("orderTs",))
    first = F.col(E.FIRST)
    scanned = scanned.where(F.col(E.IS_ORDER) & first.isNotNull()).withColumn(E.FIRST + "_as_held", F.struct(
        first["ts"].alias("ts"), (-first["pos0"]).alias("neg0"), first["name"].alias("name"), first["pos0"].alias("pos0")))
    orders = scanned.select("productId", "seq", "orderTs", taken["pos0"].alias("takenSeq"),
                            taken["name"].alias("takenName"), taken["ts"].alias("takenTs"),
                            F.col("orderTs").alias("at"), F.lit(1).alias("side"))
    dated = versions.select("productId", "seq", F.col("productTs").alias("at"), F.lit(0).alias("side"), F.struct(
        F.col("productTs").alias("ts"), (-F.col("seq")).alias("neg"), F.col("productName").alias("name")).alias("version"))
    times = T.order_stream(spark, tables_dir).select("orderTs").where("orderTs is not null")
    judged = max_before(orders.unionByName(dated, allowMissingColumns=True), F.col("version"), ["at", "side", "seq"],
                        ["productId"], width=width_for_rate(times, F.col("orderTs"), slot=1 << 10), out="due")
    due = F.col("due")
    return (judged.where((F.col("side") == 1) & ~F.col("takenSeq").eqNullSafe(-due["neg"]))
            .select("seq", "productId", "orderTs", "takenSeq", "takenName", "takenTs", (-due["neg"]).alias("dueSeq"),
                    due["name"].alias("dueName"), due["ts"].alias("dueTs")))


ENRICHMENT_VERSION_AUDIT_SQL = "WITH " + _HELD_SQL + """,
due AS (SELECT o.seq, max({'ts': v.productTs, 'neg': -v.seq}) AS d FROM taken o
        JOIN valid_versions v ON v.productId = o.productId AND v.productTs <= o.orderTs GROUP BY o.seq)
SELECT t.seq, t.productId, t.orderTs, t.takenSeq, a.productName AS takenName, a.productTs AS takenTs,
       b.seq AS dueSeq, b.productName AS dueName, b.productTs AS dueTs
FROM taken t JOIN valid_versions a ON a.seq = t.takenSeq LEFT JOIN due ON due.seq = t.seq
LEFT JOIN valid_versions b ON b.seq = -due.d.neg
WHERE b.seq IS DISTINCT FROM t.takenSeq
"""


# ---------------------------------------------------------------- waiting orders

def _hour(micros: Column) -> Column:
    """The UTC hour of a time in microseconds."""
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def _orders_with_first_version(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid order records with the arrival of their product's first version (null if none), and the versions.

    A version that arrives at the same instant as an order comes before it.  Both are
    checkpointed, so that the reports made from them do not decode the records again.
    """
    checkpoint_root(raw.sparkSession)

    def arrived(spec: S.TopicSpec) -> DataFrame:
        return S.decode_topic(raw, spec).select("productId", F.unix_micros("record_ts").alias("us"))

    versions = arrived(S.PRODUCTS_SPEC).checkpoint()
    firsts = versions.groupBy("productId").agg(F.min("us").alias("firstUs"))
    return arrived(S.ORDERS_SPEC).join(firsts, "productId", "left").checkpoint(), versions


def enrichment_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how long its orders waited to be enriched, by record times."""
    orders, _ = _orders_with_first_version(T.topic_messages(spark, tables_dir))
    waits = orders.where(F.col("firstUs").isNotNull()).select(
        "productId", F.greatest(F.col("firstUs") - F.col("us"), F.lit(0).cast("bigint")).alias("wait"))
    totals = waits.groupBy("productId").agg(
        F.count("*").alias("enrichedOrders"), _count_if(F.col("wait") > 0).alias("waitedOrders"),
        (F.sum("wait") / F.count("*")).alias("avgWaitUs"), F.max("wait").alias("maxWaitUs"))
    return totals.join(percentiles(waits, "productId", "wait", {"p50WaitUs": 50, "p95WaitUs": 95}), "productId").select(
        "productId", "enrichedOrders", "waitedOrders", "avgWaitUs", "p50WaitUs", "p95WaitUs", "maxWaitUs")


_FIRST_ARRIVALS_SQL = ORDERS_AND_VERSIONS_SQL + """,
f AS (SELECT productId, min(t) AS first FROM v GROUP BY productId),
w AS (SELECT o.productId, o.t, f.first, greatest(f.first - o.t, 0) AS wait FROM o LEFT JOIN f USING (productId))"""

ENRICHMENT_LATENCY_SQL = _FIRST_ARRIVALS_SQL + """
SELECT productId, count(*) AS enrichedOrders, count(*) FILTER (wait > 0) AS waitedOrders,
       sum(wait) / count(*) AS avgWaitUs, quantile_disc(wait, 0.5) AS p50WaitUs, quantile_disc(wait, 0.95) AS p95WaitUs,
       max(wait) AS maxWaitUs
FROM w WHERE first IS NOT NULL GROUP BY productId
"""


def waiting_orders_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, the orders held for products that have not arrived, to size the join's state."""
    orders, versions = _orders_with_first_version(T.topic_messages(spark, tables_dir))
    hour, held = _hour(F.col("us")).alias("hourStart"), F.col("firstUs").isNull() | (F.col("firstUs") > F.col("us"))
    waiting = orders.where(held)
    counts = ["arrived", "held", "released", "products"]
    arrivals = orders.groupBy(hour).agg(F.count("*").alias("arrived"), _count_if(held).alias("held"))
    releases = waiting.where(F.col("firstUs").isNotNull()).groupBy(_hour(F.col("firstUs")).alias("hourStart")).agg(
        F.count("*").alias("released"))
    # A product waits from its first held order until its first version.
    spans = waiting.groupBy("productId").agg(F.min("us").alias("us"), F.min("firstUs").alias("firstUs"))
    changes = (spans.select(hour, F.lit(1).alias("products"))
               .unionByName(spans.where(F.col("firstUs").isNotNull())
                            .select(_hour(F.col("firstUs")).alias("hourStart"), F.lit(-1).alias("products"))))
    hours = arrivals
    for part in (releases, changes, versions.select(hour).distinct()):
        hours = hours.unionByName(part, allowMissingColumns=True)
    hours = hours.groupBy("hourStart").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    so_far = Window.orderBy("hourStart")
    return hours.select("hourStart", "arrived", "held", "released",
                        F.sum(F.col("held") - F.col("released")).over(so_far).alias("waiting"),
                        F.sum("products").over(so_far).alias("waitingProducts"))


WAITING_ORDERS_HOURLY_SQL = _FIRST_ARRIVALS_SQL + """,
h AS (SELECT *, t // 3600000000 AS hour, first // 3600000000 AS firstHour, first IS NULL OR first > t AS held FROM w),
hours AS (SELECT hour FROM h UNION SELECT t // 3600000000 FROM v)
SELECT make_timestamp(x.hour * 3600000000) AS hourStart,
       (SELECT count(*) FROM h WHERE h.hour = x.hour) AS arrived,
       (SELECT count(*) FROM h WHERE h.hour = x.hour AND held) AS held,
       (SELECT count(*) FROM h WHERE firstHour = x.hour AND held) AS released,
       (SELECT count(*) FROM h WHERE held AND h.hour <= x.hour AND coalesce(firstHour > x.hour, TRUE)) AS waiting,
       (SELECT count(DISTINCT productId) FROM h
        WHERE held AND h.hour <= x.hour AND coalesce(firstHour > x.hour, TRUE)) AS waitingProducts
FROM hours x
"""


# ---------------------------------------------------------------- topics

_REASON_COLUMNS = {"malformed": "malformed", "unknown_field": "unknownField", "missing_field": "missingField",
                   "null_field": "nullField", "bad_type": "badType"}


def topic_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour, the records landed, repeated, valid, and rejected by reason."""
    checked = S.record_reasons(S.redelivery_counts(T.topic_messages(spark, tables_dir)))
    return checked.groupBy("topic", _hour(F.unix_micros("record_ts")).alias("hourStart")).agg(
        F.sum("copies").alias("landed"), F.count("*").alias("records"),
        _count_if(F.col("reason").isNull()).alias("valid"),
        *[_count_if(F.col("reason") == reason).alias(name) for reason, name in _REASON_COLUMNS.items()])


TOPIC_HEALTH_HOURLY_SQL = "WITH bad AS (" + QUARANTINE_BAD_MESSAGES_SQL + """),
d AS (SELECT topic, src_partition, src_offset, any_value(record_ts) AS record_ts, count(*) AS copies
      FROM topic_messages GROUP BY ALL)
SELECT d.topic, make_timestamp(epoch_us(record_ts) // 3600000000 * 3600000000) AS hourStart,
       sum(copies)::BIGINT AS landed, count(*) AS records, count(*) FILTER (reason IS NULL) AS valid,
       count(*) FILTER (reason = 'malformed') AS malformed, count(*) FILTER (reason = 'unknown_field') AS unknownField,
       count(*) FILTER (reason = 'missing_field') AS missingField, count(*) FILTER (reason = 'null_field') AS nullField,
       count(*) FILTER (reason = 'bad_type') AS badType
FROM d LEFT JOIN bad USING (topic, src_partition, src_offset) GROUP BY ALL
"""

ORACLE_SQL = {
    "window_completeness": WINDOW_COMPLETENESS_SQL,
    "watermark_delay_tradeoff": WATERMARK_DELAY_TRADEOFF_SQL,
    "restate_window_stats": RESTATE_WINDOW_STATS_SQL,
    "late_lag_by_partition": LATE_LAG_BY_PARTITION_SQL,
    "product_version_churn": PRODUCT_VERSION_CHURN_SQL,
    "enrichment_version_audit": ENRICHMENT_VERSION_AUDIT_SQL,
    "enrichment_latency": ENRICHMENT_LATENCY_SQL,
    "waiting_orders_hourly": WAITING_ORDERS_HOURLY_SQL,
    "topic_health_hourly": TOPIC_HEALTH_HOURLY_SQL,
}
