"""Streaming queries replayed over the stored tables.

Each query feeds its input table to a Structured Streaming query in micro-batches
cut at ranges of ``seq`` (``batches``: how many of equal width, or the first ``seq`` of each),
stops and restarts the query from its checkpoint between batches, closes the
last windows with an end-of-input marker, and returns what the query's sink
committed, read back as a table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators import ranking as R
from orderlog.plans.log_queries import ENRICH_ORDERS_SQL, PENDING_ORDERS_SQL
from orderlog.operators.enrich import valid_order_rows, valid_version_rows
from orderlog.sources import tables as T
from orderlog.sources.transport import print_lines
from orderlog.streaming import stateful as ST
from orderlog.streaming import windows as W
from orderlog.streaming.join import buffered_join, waiting_orders
from orderlog.streaming.replay import Batches, Replay, end_of_input, range_starts
from orderlog.streaming.sinks import late_report_batches, per_batch_output
from orderlog.streaming.windows import stream_window_stats

DEFAULT_BATCHES = 4
SLIDE_MS = 30_000


def _enriched_replay(spark: SparkSession, tables_dir: str, batches: Batches, purpose: str) -> tuple[Replay, DataFrame]:
    source = T.enriched_orders(spark, tables_dir)
    replay = Replay(spark, source, "seq", range_starts(source, "seq", batches), purpose)
    high, latest = source.agg(F.max("seq"), F.max("orderTs")).first()
    marker = spark.createDataFrame(
        [(high + 1, None, "", None, Decimal(0), end_of_input(latest), None)], source.schema)
    return replay, marker


def _append_to(path: str):
    def start(stream_df: DataFrame, checkpoint: str):
        return (stream_df.writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
    return start


def stream_tumbling_stats(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """One-minute tumbling statistics of the enriched-order stream, each window emitted once when closed."""
    replay, marker = _enriched_replay(spark, tables_dir, batches, "stream-tumbling")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _append_to(out)(stream_window_stats(stream_df), checkpoint)

    replay.run(start, end_marker=marker)
    return spark.read.parquet(out).select("productId", "windowStart", "windowEnd", "productName",
                                          "orderCount", "orderValue")


def stream_sliding_stats(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Sliding one-minute statistics (thirty-second slide) of the enriched-order stream."""
    replay, marker = _enriched_replay(spark, tables_dir, batches, "stream-sliding")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _append_to(out)(stream_window_stats(stream_df, slide=SLIDE_MS, with_name=False), checkpoint)

    replay.run(start, end_marker=marker)
    return spark.read.parquet(out).select("productId", "windowStart", "windowEnd", "orderCount", "orderValue")


def stream_running_totals(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Lifetime totals per product emitted as each of its one-minute windows closes in the stream."""
    replay, marker = _enriched_replay(spark, tables_dir, batches, "stream-running-totals")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _append_to(out)(W.stream_running_totals(stream_window_stats(stream_df)), checkpoint)

    replay.run(start, end_marker=marker)
    return spark.read.parquet(out).select("productId", "windowEnd", "productName", "orderCount", "orderValue")


def stream_late_orders(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Late rows of the enriched-order stream, judged against the watermark of earlier batches."""
    replay, _ = _enriched_replay(spark, tables_dir, batches, "stream-late")
    out = f"{replay.folder}/late"
    sink = late_report_batches(spark, out)

    def start(stream_df: DataFrame, checkpoint: str):
        return (stream_df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start())

    replay.run(start)
    return spark.read.parquet(out).select("seq", "orderId", "productId", "productName", "orderValue", "orderTs",
                                          "productTs", "watermark")


def _stream_top(spark: SparkSession, tables_dir: str, batches: Batches, n: int, report: bool) -> DataFrame:
    replay, marker = _enriched_replay(spark, tables_dir, batches, "stream-top")
    out = f"{replay.folder}/out"

    def rank(batch_df: DataFrame) -> DataFrame:
        ranked = R.top_products(batch_df, n)
        return R.top_report(ranked) if report else ranked

    stored = per_batch_output(out, rank)

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        stored(batch_df, batch_id)
        if report:
            print_lines(spark.read.parquet(f"{out}/batch_id={batch_id}").orderBy("windowEnd"), "report")

    def start(stream_df: DataFrame, checkpoint: str):
        stats = stream_window_stats(stream_df, slide=SLIDE_MS, with_name=False)
        return stats.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()

    replay.run(start, end_marker=marker)
    return spark.read.parquet(out)


def stream_top_products(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES,
                        n: int = 3) -> DataFrame:
    """Top-n products of each closed sliding window of the stream, each window ranked once."""
    return _stream_top(spark, tables_dir, batches, n, report=False).select(
        "windowEnd", "rank", "productId", "orderCount", "orderValue")


def stream_top_report(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Text report of each closed sliding window's top three products, printed whole as windows close."""
    return _stream_top(spark, tables_dir, batches, 3, report=True).select("windowEnd", "report")


# ---------------------------------------------------------------- stateful enrichment

def _order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and product versions as one arrival log, tagged by kind."""
    orders = valid_order_rows(T.order_stream(spark, tables_dir)).withColumn("kind", F.lit("order"))
    versions = valid_version_rows(T.product_changes(spark, tables_dir)).withColumn("kind", F.lit("version"))
    return orders.unionByName(versions, allowMissingColumns=True).select(
        "kind", "seq", "productId", "orderId", "orderValue", "orderTs", "productName", "productTs")


def run_stream_enrichment(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> tuple[str, str]:
    """Run the stateful enrichment over the replayed log; returns (output folder, checkpoint folder)."""
    log = _order_log(spark, tables_dir)
    replay = Replay(spark, log, "seq", range_starts(log, "seq", batches), "stream-enrich")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _append_to(out)(buffered_join(stream_df, ST.BufferedEnrichment()), checkpoint)

    replay.run(start)
    return out, replay.checkpoint


def stream_enrich_orders(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Orders enriched by the stateful streaming join, each emitted once when released."""
    out, _ = run_stream_enrichment(spark, tables_dir, batches)
    return spark.read.parquet(out).select("seq", "orderId", "productId", "productName", "orderValue", "orderTs",
                                          "productTs")


def stream_pending_orders(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Orders still waiting in the streaming join's state, read back from the state store."""
    _, checkpoint = run_stream_enrichment(spark, tables_dir, batches)
    return waiting_orders(spark, checkpoint)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _batched_marked_sql(batches: int) -> str:
    """Valid enriched orders with their micro-batch and the highest event time of earlier batches."""
    return f"""WITH valid AS (
  SELECT * FROM enriched_orders
  WHERE productId IS NOT NULL AND orderValue IS NOT NULL AND orderTs IS NOT NULL),
bounds AS (SELECT min(seq) AS lo, max(seq) AS hi FROM enriched_orders),
batched AS (SELECT v.*, (v.seq - b.lo) * {batches} // (b.hi - b.lo + 1) AS batch FROM valid v, bounds b),
batch_max AS (SELECT batch, max(orderTs) AS m FROM batched GROUP BY batch),
marked AS (
  SELECT x.*, (SELECT max(m) FROM batch_max y WHERE y.batch < x.batch) AS maxSeen FROM batched x)"""


STREAM_TUMBLING_STATS_SQL = _batched_marked_sql(DEFAULT_BATCHES) + """,
w AS (SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 AS windowStart FROM marked),
kept AS (SELECT * FROM w WHERE maxSeen IS NULL OR windowStart + 60000 > maxSeen)
SELECT productId, windowStart, windowStart + 60000 AS windowEnd, arg_min_null(productName, seq) AS productName,
       count(*) AS orderCount, sum(orderValue)::DECIMAL(38,2) AS orderValue
FROM kept GROUP BY productId, windowStart
"""

STREAM_SLIDING_STATS_SQL = _batched_marked_sql(DEFAULT_BATCHES) + """,
win AS (
  SELECT m.*, (orderTs - (orderTs % 30000 + 30000) % 30000) - k * 30000 AS windowStart
  FROM marked m, (VALUES (0), (1)) ks(k)),
kept AS (SELECT * FROM win WHERE windowStart + 60000 > orderTs
         AND (maxSeen IS NULL OR windowStart + 60000 > maxSeen))
SELECT productId, windowStart, windowStart + 60000 AS windowEnd, count(*) AS orderCount,
       sum(orderValue)::DECIMAL(38,2) AS orderValue
FROM kept GROUP BY productId, windowStart
"""

STREAM_RUNNING_TOTALS_SQL = _batched_marked_sql(DEFAULT_BATCHES) + """,
counted AS (
  SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 + 60000 AS windowEnd FROM marked),
kept AS (SELECT * FROM counted WHERE maxSeen IS NULL OR windowEnd > maxSeen),
stats AS (
  SELECT productId, windowEnd, count(*) AS orderCount, sum(orderValue) AS orderValue,
         arg_min_null(productName, seq) AS productName
  FROM kept GROUP BY productId, windowEnd)
SELECT productId, windowEnd,
       first_value(productName) OVER (PARTITION BY productId ORDER BY windowEnd) AS productName,
       sum(orderCount) OVER (PARTITION BY productId ORDER BY windowEnd)::BIGINT AS orderCount,
       sum(orderValue) OVER (PARTITION BY productId ORDER BY windowEnd)::DECIMAL(38,2) AS orderValue
FROM stats
"""

STREAM_LATE_ORDERS_SQL = _batched_marked_sql(DEFAULT_BATCHES) + """
SELECT seq, orderId, productId, productName, orderValue, orderTs, productTs, maxSeen - 1 AS watermark
FROM marked WHERE orderTs < maxSeen - 1
"""

_STREAM_TOP_SQL = _batched_marked_sql(DEFAULT_BATCHES) + """,
win AS (SELECT m.*, (orderTs - (orderTs % 30000 + 30000) % 30000) - k * 30000 + 60000 AS windowEnd
        FROM marked m, (VALUES (0), (1)) ks(k)),
kept AS (SELECT * FROM win WHERE windowEnd > orderTs AND (maxSeen IS NULL OR windowEnd > maxSeen)),
stats AS (SELECT productId, windowEnd, count(*) AS orderCount, sum(orderValue)::DECIMAL(38,2) AS orderValue
          FROM kept GROUP BY productId, windowEnd),
top AS (SELECT windowEnd, (row_number() OVER (PARTITION BY windowEnd ORDER BY orderCount DESC, productId))::INTEGER
               AS rank, productId, orderCount, orderValue FROM stats QUALIFY rank <= 3)"""

STREAM_TOP_PRODUCTS_SQL = _STREAM_TOP_SQL + """
SELECT windowEnd, rank, productId, orderCount, orderValue FROM top
"""

STREAM_TOP_REPORT_SQL = _STREAM_TOP_SQL + """
SELECT windowEnd,
       'WindowEnd: ' || strftime(make_timestamp(windowEnd * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
       CASE WHEN windowEnd % 1000 = 0 THEN '0'
            ELSE rtrim(lpad(((windowEnd % 1000 + 1000) % 1000)::VARCHAR, 3, '0'), '0') END || chr(10) ||
       string_agg('productId: ' || productId || ' orderCount: ' || orderCount::VARCHAR ||
                  ' orderValue: ' || orderValue::VARCHAR || chr(10), '' ORDER BY rank) AS report
FROM top GROUP BY windowEnd
"""

ORACLE_SQL = {
    "stream_tumbling_stats": STREAM_TUMBLING_STATS_SQL,
    "stream_sliding_stats": STREAM_SLIDING_STATS_SQL,
    "stream_running_totals": STREAM_RUNNING_TOTALS_SQL,
    "stream_late_orders": STREAM_LATE_ORDERS_SQL,
    "stream_top_products": STREAM_TOP_PRODUCTS_SQL,
    "stream_top_report": STREAM_TOP_REPORT_SQL,
    # The streaming join's result and its final state do not depend on batch boundaries.
    "stream_enrich_orders": ENRICH_ORDERS_SQL,
    "stream_pending_orders": PENDING_ORDERS_SQL,
}
