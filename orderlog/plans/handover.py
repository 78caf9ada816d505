"""Backfill, then live: history is enriched as a table, and the live join goes on from what it left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.jobs import JOIN_COLUMNS, enrichment_stream
from orderlog.operators import enrich as E
from orderlog.plans.topic_jobs import ARRIVAL, SIDE_ORDERS, SIDE_PRODUCTS, TAKEN_VERSIONS_SQL, arrival_width, published, with_arrival
from orderlog.schemas import ENRICHED_FIELDS
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S
from orderlog.streaming.replay import Batches, Replay, range_starts

HANDOVER = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)


def backfill(raw: DataFrame, folder: str) -> None:
    """Enrich the order records of ``raw`` with its product records, and keep what a live join needs to go on.

    Writes four tables under ``folder``: ``enriched``, ``quarantine``, ``held`` (the
    version that each product holds at the end) and ``waiting`` (orders whose product
    has not arrived).  All come from a fifth, ``checked``, so each record is parsed once.
    """
    rejected = F.col("reason").isNotNull()
    records = S.check_together(S.distinct_records(raw).drop("msg_key"), *S.SPECS.values())
    records.withColumn("value", F.when(rejected, F.col("value"))).write.parquet(f"{folder}/checked")
    checked = raw.sparkSession.read.parquet(f"{folder}/checked")
    checked.where(rejected).select(*S.IDENTITY, "value", "reason").write.parquet(f"{folder}/quarantine")

    def valid(spec: S.TopicSpec, side: int) -> DataFrame:
        rows = checked.where(~rejected & (F.col("topic") == spec.topic))
        return with_arrival(rows.select("record_ts", "src_partition", "src_offset", *spec.names), side)

    orders, products = valid(S.ORDERS_SPEC, SIDE_ORDERS), valid(S.PRODUCTS_SPEC, SIDE_PRODUCTS)
    scanned = E.scan_log(orders, products, ARRIVAL, arrival_width(checked))
    published(E.enriched_rows(scanned).select("src_partition", "src_offset", *ENRICHED_FIELDS)).write.parquet(f"{folder}/enriched")
    E.latest_products(products, ARRIVAL).write.parquet(f"{folder}/held")
    E.pending_orders(orders, products, ARRIVAL).write.parquet(f"{folder}/waiting")


def left_by_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The held versions and waiting orders under ``folder``, as the live join takes them over."""
    held = spark.read.parquet(f"{folder}/held").withColumn("kind", F.lit("version"))
    waiting = spark.read.parquet(f"{folder}/waiting").withColumn("kind", F.lit("order"))
    return waiting.unionByName(held, allowMissingColumns=True).select(*JOIN_COLUMNS)


def backfill_then_live_job(spark: SparkSession, tables_dir: str, handover: dt.datetime = HANDOVER, batches: Batches = 3) -> DataFrame:
    """Enrich all records that landed before ``handover`` in one run, then the rest as a live stream.

    The live join starts from the stored versions and waiting orders, so history is not
    replayed.  It is stopped and continued between micro-batches.  Returns every enriched
    order once, with the ``phase`` that published it: 'history' or 'live'.
    """
    raw = T.topic_messages(spark, tables_dir).where(F.col("topic").isin(S.ORDERS_SPEC.topic, S.PRODUCTS_SPEC.topic))
    folder = new_run_folder(spark, "backfill-then-live")
    before = F.col("record_ts") < F.lit(handover)
    backfill(raw.where(before), folder)

    rest = raw.where(~before).withColumn("arrivalUs", F.unix_micros("record_ts"))
    out, rejected = f"{folder}/live", f"{folder}/live-quarantine"
    history = spark.read.parquet(f"{folder}/enriched").withColumn("phase", F.lit("history"))
    if not rest.isEmpty():
        replay = Replay(spark, rest, "arrivalUs", range_starts(rest, "arrivalUs", batches), "live-join")

        def start(stream: DataFrame, checkpoint: str):
            def append(rows: DataFrame, path: str, name: str):
                return rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}").start()

            return [append(enrichment_stream(stream, left_by_backfill(spark, folder)), out, "join"),
                    # Only invalid records are remembered to leave out their copies.
                    append(S.distinct_records(S.quarantine(stream, deduplicate=False)), rejected, "quarantine")]

        replay.run(start)
        live = spark.read.schema(history.drop("phase").schema).parquet(out).withColumn("phase", F.lit("live"))
        history = history.unionByName(live)
    return history.select("src_partition", "src_offset", "phase", "value")


# The handover time in microseconds is that of HANDOVER.
BACKFILL_THEN_LIVE_JOB_SQL = TAKEN_VERSIONS_SQL + """,
arrived AS (SELECT productId, min(t) AS first_t FROM v GROUP BY productId)
SELECT t.src_partition, t.src_offset,
       CASE WHEN greatest(t.t, a.first_t) < 1748865600000000 THEN 'history' ELSE 'live' END AS phase,
       json_object('orderId', t.orderId, 'productId', t.productId, 'productName', v.productName,
                   'orderValue', t.orderValue, 'orderTs', t.orderTs, 'productTs', v.productTs)::VARCHAR AS value
FROM taken t JOIN v ON v.src_partition = t.tp AND v.src_offset = t.tof JOIN arrived a ON a.productId = t.productId
"""

ORACLE_SQL = {"backfill_then_live_job": BACKFILL_THEN_LIVE_JOB_SQL}
