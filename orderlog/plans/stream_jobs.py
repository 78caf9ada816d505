"""Streaming jobs over raw topic records and stored logs, replayed with restarts.

Every micro-batch boundary is a stop and a restart from the checkpoint, so these
jobs show that progress, keyed state and sinks survive restarts: the final
committed output equals that of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.jobs import decoded_enriched, enrichment_stream, running_totals_stream, sliding_stats_stream
from orderlog.operators import ranking as R
from orderlog.plans.topic_jobs import (DECODE_ORDERS_SQL, JOIN_PRODUCTS_JOB_SQL, QUARANTINE_BAD_MESSAGES_SQL,
                                       _checked_sql, _typed_sql)
from orderlog.schemas import ENRICHED_FIELDS, ORDER, ORDER_FIELDS
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S
from orderlog.sources.encode import json_value
from orderlog.streaming.once import first_deliveries
from orderlog.streaming.replay import Batches, Replay, end_of_input, range_starts
from orderlog.streaming.sinks import late_report_batches, per_batch_output

DEFAULT_BATCHES = 4
SLIDE_MS = 30_000

# State keys for the positions of one log.  Few keys would leave some tasks with almost twice the
# mean; a prime number, so that evenly spaced positions reach all of them.
ORDER_LANES = 251


def _raw_replay(spark: SparkSession, tables_dir: str, topics: list[str] | None, position: str,
                batches: Batches, purpose: str) -> Replay:
    raw = T.topic_messages(spark, tables_dir)
    if topics is not None:
        raw = raw.where(F.col("topic").isin(*topics))
    if position == "storedPos":
        # Stored row order of the landed records.
        # The generated positions are stored, since another scan could number the rows differently.
        numbered = f"{new_run_folder(spark, purpose)}/numbered"
        raw.withColumn("storedPos", F.monotonically_increasing_id()).write.parquet(numbered)
        raw = spark.read.parquet(numbered)
    else:
        raw = raw.withColumn("arrivalUs", F.unix_micros("record_ts"))
    return Replay(spark, raw, position, range_starts(raw, position, batches), purpose)


def _file_sink(df: DataFrame, path: str, checkpoint: str):
    return (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").start())


# ---------------------------------------------------------------- raw record streams

def stream_dedup_redelivered(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Raw records with later landings of an already-passed record dropped, across batches."""
    replay = _raw_replay(spark, tables_dir, None, "storedPos", batches, "stream-dedup")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _file_sink(S.distinct_records(stream_df.drop("storedPos")), out, checkpoint)

    replay.run(start)
    return spark.read.parquet(out).select(*T.TOPIC_COLUMNS)


def stream_decode_quarantine(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Raw topics decoded as a stream: typed rows per topic, invalid records to quarantine."""
    replay = _raw_replay(spark, tables_dir, list(S.SPECS), "storedPos", batches, "stream-decode")
    decoded_root, quarantine_root = f"{replay.folder}/decoded", f"{replay.folder}/quarantine"

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for topic, spec in S.SPECS.items():
                valid = S.decode_topic(batch_df, spec, deduplicate=False)
                valid.write.mode("overwrite").parquet(f"{decoded_root}/{topic}/batch_id={batch_id}")
            S.quarantine(batch_df, deduplicate=False).write.mode("overwrite").parquet(
                f"{quarantine_root}/batch_id={batch_id}")
        finally:
            batch_df.unpersist()

    def start(stream_df: DataFrame, checkpoint: str):
        records = S.distinct_records(stream_df.drop("storedPos"))
        return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()

    replay.run(start)
    return spark.read.parquet(quarantine_root).select("topic", "src_partition", "src_offset", "value", "reason")


def resume_order_scan(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """The orders topic scanned as a stream that resumes from its checkpoint after every stop."""
    replay = _raw_replay(spark, tables_dir, [S.ORDERS_SPEC.topic], "arrivalUs", batches, "resume-orders")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        decoded = S.decode_topic(stream_df.drop("arrivalUs"), S.ORDERS_SPEC)
        return _file_sink(decoded.select("src_partition", "src_offset", *ORDER_FIELDS), out, checkpoint)

    replay.run(start)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- publishing

def publish_enriched_exactly_once(spark: SparkSession, tables_dir: str,
                                  batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Enriched orders written as JSON records through the file sink's commit log.

    The sink records each batch's files in its metadata log only after the batch
    commits, so readers of the folder see every record once and never a partial
    batch, whatever the stops and restarts.
    """
    source = T.enriched_orders(spark, tables_dir)
    replay = Replay(spark, source, "seq", range_starts(source, "seq", batches), "publish-enriched")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _file_sink(stream_df.select("seq", json_value(ENRICHED_FIELDS).alias("value")), out, checkpoint)

    replay.run(start)
    return spark.read.parquet(out)


def publish_orders_at_least_once(spark: SparkSession, tables_dir: str,
                                 batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """Orders written as JSON records, appended batch by batch (a retried batch may repeat)."""
    source = T.order_stream(spark, tables_dir)
    replay = Replay(spark, source, "seq", range_starts(source, "seq", batches), "publish-orders")
    out = f"{replay.folder}/out"

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select("seq", json_value(ORDER_FIELDS).alias("value")).write.mode("append").parquet(out)

    def start(stream_df: DataFrame, checkpoint: str):
        return stream_df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()

    replay.run(start)
    return spark.read.parquet(out).select("seq", "value")


def read_published_orders(records: DataFrame) -> DataFrame:
    """Typed orders from a stream of published records (seq, value) in which records may be repeated; each counts once."""
    order = F.from_json("value", ORDER)
    once = first_deliveries(records.select("seq", "value"), lanes=ORDER_LANES)
    return once.select("seq", order.alias("order")).select("seq", "order.*")


# ---------------------------------------------------------------- restartable jobs

def join_products_restart(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """The enrichment job as a restartable stream: held versions and waiting orders survive restarts."""
    replay = _raw_replay(spark, tables_dir, [S.ORDERS_SPEC.topic, S.PRODUCTS_SPEC.topic], "arrivalUs", batches,
                         "join-restart")
    out = f"{replay.folder}/out"

    def start(stream_df: DataFrame, checkpoint: str):
        return _file_sink(enrichment_stream(stream_df), out, checkpoint)

    replay.run(start)
    return spark.read.parquet(out)


def _enriched_records_replay(spark: SparkSession, tables_dir: str, batches: Batches, purpose: str):
    replay = _raw_replay(spark, tables_dir, [S.ENRICHED_SPEC.topic], "arrivalUs", batches, purpose)
    # End of input: one valid record dated after every window.
    end = end_of_input(S.decode_topic(replay.source, S.ENRICHED_SPEC).agg(F.max("orderTs")).first()[0])
    marker_value = ('{"orderId":null,"productId":"","productName":null,"orderValue":0,'
                    f'"orderTs":{end},"productTs":null}}')
    marker = replay.source.limit(1).select(
        F.lit(S.ENRICHED_SPEC.topic).alias("topic"), F.lit(-1).alias("src_partition"),
        F.lit(-1).cast("bigint").alias("src_offset"), F.timestamp_millis(F.lit(end)).alias("record_ts"),
        F.lit(None).cast("string").alias("msg_key"), F.lit(marker_value).alias("value"),
        F.lit(end * 1000).alias("arrivalUs"))
    return replay, marker


def aggregate_orders_restart(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """The aggregate job as restartable streams: running totals and a late report from one source."""
    replay, marker = _enriched_records_replay(spark, tables_dir, batches, "aggregate-restart")
    totals_out, late_out = f"{replay.folder}/totals", f"{replay.folder}/late"
    late_sink = late_report_batches(spark, late_out)

    def start(stream_df: DataFrame, checkpoint: str):
        records = decoded_enriched(stream_df)
        totals = running_totals_stream(records)
        late = (records.writeStream.foreachBatch(late_sink)
                .option("checkpointLocation", f"{checkpoint}/late").start())
        return [_file_sink(totals, totals_out, f"{checkpoint}/totals"), late]

    replay.run(start, end_marker=marker)
    return spark.read.parquet(totals_out).select("productId", "windowEnd", "productName", "orderCount", "orderValue")


def top_products_restart(spark: SparkSession, tables_dir: str, batches: Batches = DEFAULT_BATCHES) -> DataFrame:
    """The top-products job as a restartable stream: each window reported once, after it closes."""
    replay, marker = _enriched_records_replay(spark, tables_dir, batches, "top-restart")
    out = f"{replay.folder}/out"
    sink = per_batch_output(out, lambda stats: R.top_report(R.top_products(stats, 3)))

    def start(stream_df: DataFrame, checkpoint: str):
        stats = sliding_stats_stream(decoded_enriched(stream_df))
        return stats.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()

    replay.run(start, end_marker=marker)
    return spark.read.parquet(out).select("windowEnd", "report")


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_DEDUP_REDELIVERED_SQL = """
SELECT DISTINCT topic, src_partition, src_offset, record_ts, msg_key, value FROM topic_messages
"""

PUBLISH_ENRICHED_EXACTLY_ONCE_SQL = """
SELECT seq, json_object('orderId', orderId, 'productId', productId, 'productName', productName,
                        'orderValue', orderValue, 'orderTs', orderTs, 'productTs', productTs)::VARCHAR AS value
FROM enriched_orders
"""

PUBLISH_ORDERS_AT_LEAST_ONCE_SQL = """
SELECT seq, json_object('orderId', orderId, 'productId', productId, 'orderValue', orderValue,
                        'orderTs', orderTs)::VARCHAR AS value
FROM order_stream
"""


def _batched_records_sql(batches: int) -> str:
    """Valid enriched-order records with their micro-batch (equal ranges of record time) and
    the highest event time of earlier batches."""
    return "WITH " + _checked_sql(S.ENRICHED_SPEC) + f""",
bounds AS (SELECT min(epoch_us(record_ts)) AS lo, max(epoch_us(record_ts)) AS hi FROM topic_messages
           WHERE topic = '{S.ENRICHED_SPEC.topic}'),
e AS (SELECT src_partition, src_offset, epoch_us(record_ts) AS t,
             (epoch_us(record_ts) - b.lo) * {batches} // (b.hi - b.lo + 1) AS batch, """ + _typed_sql(S.ENRICHED_SPEC) + """
      FROM c, bounds b WHERE reason IS NULL),
batch_max AS (SELECT batch, max(orderTs) AS m FROM e GROUP BY batch),
marked AS (SELECT x.*, (SELECT max(m) FROM batch_max y WHERE y.batch < x.batch) AS maxSeen FROM e x)"""


AGGREGATE_ORDERS_RESTART_SQL = _batched_records_sql(DEFAULT_BATCHES) + """,
w AS (SELECT *, orderTs - ((orderTs % 60000) + 60000) % 60000 + 60000 AS windowEnd FROM marked),
kept AS (SELECT * FROM w WHERE maxSeen IS NULL OR windowEnd > maxSeen),
stats AS (SELECT productId, windowEnd, count(*) AS orderCount, sum(orderValue) AS orderValue,
                 arg_min_null(productName, (t, src_partition, src_offset)) AS productName
          FROM kept GROUP BY productId, windowEnd)
SELECT productId, windowEnd,
       first_value(productName) OVER (PARTITION BY productId ORDER BY windowEnd) AS productName,
       sum(orderCount) OVER (PARTITION BY productId ORDER BY windowEnd)::BIGINT AS orderCount,
       sum(orderValue) OVER (PARTITION BY productId ORDER BY windowEnd)::DECIMAL(38,2) AS orderValue
FROM stats
"""

TOP_PRODUCTS_RESTART_SQL = _batched_records_sql(DEFAULT_BATCHES) + """,
win AS (SELECT m.*, (orderTs - (orderTs % 30000 + 30000) % 30000) - k * 30000 + 60000 AS windowEnd
        FROM marked m, (VALUES (0), (1)) ks(k)),
kept AS (SELECT * FROM win WHERE windowEnd > orderTs AND (maxSeen IS NULL OR windowEnd > maxSeen)),
stats AS (SELECT productId, windowEnd, count(*) AS orderCount, sum(orderValue)::DECIMAL(38,2) AS orderValue
          FROM kept GROUP BY productId, windowEnd),
top AS (SELECT *, row_number() OVER (PARTITION BY windowEnd ORDER BY orderCount DESC, productId) AS rank
        FROM stats QUALIFY rank <= 3)
SELECT windowEnd,
       'WindowEnd: ' || strftime(make_timestamp(windowEnd * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
       CASE WHEN windowEnd % 1000 = 0 THEN '0'
            ELSE rtrim(lpad(((windowEnd % 1000 + 1000) % 1000)::VARCHAR, 3, '0'), '0') END || chr(10) ||
       string_agg('productId: ' || productId || ' orderCount: ' || orderCount::VARCHAR ||
                  ' orderValue: ' || orderValue::VARCHAR || chr(10), '' ORDER BY rank) AS report
FROM top GROUP BY windowEnd
"""

ORACLE_SQL = {
    "stream_dedup_redelivered": STREAM_DEDUP_REDELIVERED_SQL,
    "stream_decode_quarantine": QUARANTINE_BAD_MESSAGES_SQL,
    "resume_order_scan": DECODE_ORDERS_SQL,
    "publish_enriched_exactly_once": PUBLISH_ENRICHED_EXACTLY_ONCE_SQL,
    "publish_orders_at_least_once": PUBLISH_ORDERS_AT_LEAST_ONCE_SQL,
    "join_products_restart": JOIN_PRODUCTS_JOB_SQL,
    "aggregate_orders_restart": AGGREGATE_ORDERS_RESTART_SQL,
    "top_products_restart": TOP_PRODUCTS_RESTART_SQL,
}
