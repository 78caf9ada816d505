"""The live order-stream jobs, wired to a topic transport, and their command line.

* ``orders_generator_job``: synthetic orders published to the orders topic.
* ``join_products_job``: orders enriched with the product version held at their
  arrival, published to the orders-with-products topic.
* ``aggregate_orders_job``: from enriched orders, a late report and lifetime
  running totals per product after each closed one-minute window.
* ``top_products_job``: from enriched orders, the text report of the three
  most-ordered products of each closed one-minute window sliding by 30 s.

Each job returns its running streaming queries.  Progress, keyed state and
window state live in the job's checkpoint folder, so a stopped job started
again with the same folder continues where it stopped.  Run one with::

    python -m orderlog.jobs join --transport kafka --bootstrap-servers host:9092 \\
        --checkpoint s3a://shared/checkpoints/join

or over landing folders with ``--transport files --input <folder> --output <folder>``.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlog.operators import ranking as R
from orderlog.plans.topic_jobs import SIDE_ORDERS, SIDE_PRODUCTS
from orderlog.schemas import ENRICHED_FIELDS, ORDER_FIELDS, TOPIC_ENRICHED, TOPIC_ORDERS, TOPIC_PRODUCTS
from orderlog.session import stateful_queries
from orderlog.sources import generator as G
from orderlog.sources import topics as S
from orderlog.sources import transport as X
from orderlog.sources.encode import json_value, record_texts
from orderlog.streaming import stateful as ST
from orderlog.streaming.join import buffered_join
from orderlog.streaming.once import first_deliveries
from orderlog.streaming.sinks import late_report_batches, per_batch_output
from orderlog.streaming.windows import stream_running_totals, stream_window_stats

ARRIVAL = ("arrivalUs", "src_partition", "src_offset")
JOIN_COLUMNS = ("kind", "arrivalUs", "side", "src_partition", "src_offset", "productId", "orderId", "orderValue",
                "orderTs", "productName", "productTs")
SLIDE_MS = 30_000


def _arrived(records: DataFrame) -> DataFrame:
    if "arrivalUs" in records.columns:
        return records
    return records.withColumn("arrivalUs", F.unix_micros("record_ts"))


def new_records(raw: DataFrame) -> DataFrame:
    """Raw records of a stream without those that were delivered before.

    Offsets already delivered are remembered as intervals, so a job that runs for
    years keeps a few numbers for each partition, not every record's identity.
    """
    # Times pass through the operator as numbers, which no time zone can shift.
    once = first_deliveries(_arrived(raw).drop("record_ts"), "src_offset", ("topic", "src_partition"))
    return once.withColumn("record_ts", F.timestamp_micros("arrivalUs"))


def _new_rows(raw: DataFrame, spec: S.TopicSpec) -> DataFrame:
    """Valid records of one topic, each delivery after the first left out."""
    return S.decode_topic(new_records(raw.where(F.col("topic") == spec.topic)), spec, deduplicate=False)


def enrichment_stream(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Raw orders and products records to enriched-order records (``src_partition``, ``src_offset``, ``value``).

    Records are decoded (invalid ones dropped), put in one arrival log keyed by
    product, and run through the buffered enrichment: the held version lives in
    value state, orders waiting for their product's first version in list state.
    A new join can start from the ``stored`` versions and waiting orders of an earlier
    run (columns ``JOIN_COLUMNS``) instead of a full replay.
    """
    records = new_records(raw.where(F.col("topic").isin(S.ORDERS_SPEC.topic, S.PRODUCTS_SPEC.topic)))
    is_order = F.col("topic") == S.ORDERS_SPEC.topic
    log = (S.decode_together(records, S.ORDERS_SPEC, S.PRODUCTS_SPEC)
           .withColumn("kind", F.when(is_order, "order").otherwise("version"))
           .withColumn("side", F.when(is_order, SIDE_ORDERS).otherwise(SIDE_PRODUCTS)).select(*JOIN_COLUMNS))
    processor = ST.BufferedEnrichment(order=("arrivalUs", "side", "src_partition", "src_offset"),
                                      carry=("src_partition", "src_offset"), emit_column=None)
    enriched = buffered_join(log, processor, stored=stored)
    return enriched.select("src_partition", "src_offset", json_value(ENRICHED_FIELDS).alias("value"))


def decoded_enriched(raw: DataFrame) -> DataFrame:
    """Valid records of the orders-with-products topic as typed rows with their arrival."""
    return _new_rows(raw, S.ENRICHED_SPEC).select("src_partition", "src_offset", "arrivalUs", "record_ts", *ENRICHED_FIELDS)


def running_totals_stream(enriched: DataFrame) -> DataFrame:
    """Lifetime totals per product, emitted as each of its one-minute windows closes."""
    return stream_running_totals(stream_window_stats(enriched, order=ARRIVAL))


def sliding_stats_stream(enriched: DataFrame) -> DataFrame:
    """Count and sum per product in one-minute windows sliding by 30 s, emitted once closed."""
    return stream_window_stats(enriched, slide=SLIDE_MS, with_name=False)


def quarantine_query(raw: DataFrame, folder: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write the invalid records that the jobs leave out, with their reasons, to ``folder``."""
    rejected = S.quarantine(new_records(raw), deduplicate=False)
    return _started(rejected.writeStream.format("parquet").option("path", folder)
                    .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"),
                    "quarantine", available_now)


def _started(writer, name: str, available_now: bool) -> StreamingQuery:
    """Start a query that runs until stopped, or with ``available_now`` until the input is worked off."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stateful_queries(SparkSession.active()):
        return writer.queryName(name).start()


def _transport_options(args: Mapping) -> dict:
    return {k: args[k] for k in ("bootstrap_servers",) if args.get(k)}


def orders_generator_job(spark: SparkSession, checkpoint: str, transport: str = X.KAFKA, *,
                         target: str | None = None, bootstrap_servers: str | None = None,
                         rows_per_second: int = G.ORDERS_PER_SECOND, seed: int = 0) -> list[StreamingQuery]:
    """Publish synthetic orders at ``rows_per_second`` to the orders topic, at least once."""
    orders = G.order_stream(spark, rows_per_second, seed)
    records = orders.select("seq", json_value(ORDER_FIELDS).alias("value"))
    writer = X.topic_writer(records, TOPIC_ORDERS, transport, checkpoint=checkpoint, folder=target,
                            bootstrap_servers=bootstrap_servers)
    return [writer.queryName("orders-generator").start()]


def join_products_job(spark: SparkSession, checkpoint: str, transport: str = X.KAFKA, *,
                      source: str | None = None, target: str | None = None, bootstrap_servers: str | None = None,
                      max_per_trigger: int | None = None, available_now: bool = False,
                      quarantine: str | None = None) -> list[StreamingQuery]:
    """Enrich the orders topic with the products topic and publish to orders-with-products.

    Over folders the output is written exactly once; over Kafka at least once.
    Invalid records of both topics go to the ``quarantine`` folder, if one is given.
    """
    raw = X.read_topic_stream(spark, [TOPIC_ORDERS, TOPIC_PRODUCTS], transport, folder=source,
                              bootstrap_servers=bootstrap_servers, max_per_trigger=max_per_trigger)
    enriched = enrichment_stream(raw)
    writer = X.topic_writer(enriched, TOPIC_ENRICHED, transport, checkpoint=checkpoint, folder=target,
                            bootstrap_servers=bootstrap_servers, position="src_offset", partition="src_partition")
    queries = [_started(writer, "join-products", available_now)]
    return queries + ([quarantine_query(raw, quarantine, checkpoint, available_now)] if quarantine else [])


def aggregate_orders_job(spark: SparkSession, checkpoint: str, transport: str = X.KAFKA, *,
                         source: str | None = None, target: str | None = None,
                         bootstrap_servers: str | None = None,
                         max_per_trigger: int | None = None, available_now: bool = False) -> list[StreamingQuery]:
    """Late report and running totals of the enriched-order topic, each a query with its own read of it.

    Both outputs go under ``target`` (``late_orders`` written per micro-batch,
    replacing a retried batch; ``running_totals`` through the file sink), or to
    the console when no output folder is given.
    """
    raw = X.read_topic_stream(spark, [TOPIC_ENRICHED], transport, folder=source,
                              bootstrap_servers=bootstrap_servers, max_per_trigger=max_per_trigger)
    enriched = decoded_enriched(raw)
    totals = running_totals_stream(enriched)
    if target:
        late = _started(enriched.writeStream.foreachBatch(late_report_batches(spark, f"{target}/late_orders"))
                        .option("checkpointLocation", f"{checkpoint}/late"), "late-orders", available_now)
        totals_query = _started(totals.writeStream.format("parquet").option("path", f"{target}/running_totals")
                                .option("checkpointLocation", f"{checkpoint}/totals").outputMode("append"),
                                "running-totals", available_now)
        return [late, totals_query]
    late_folder = f"{checkpoint}/late_orders"
    report = late_report_batches(spark, late_folder)

    def print_late(batch: DataFrame, batch_id: int) -> None:
        report(batch, batch_id)
        late_rows = spark.read.parquet(f"{late_folder}/batch_id={batch_id}")
        X.print_lines(record_texts(late_rows, "OrdersWithProducts", ()), "text")

    print_totals = X.console_batches(lambda batch: record_texts(batch, "OrdersStatistics", ()))
    return [_started(enriched.writeStream.foreachBatch(print_late).option("checkpointLocation", f"{checkpoint}/late"),
                     "late-orders", available_now),
            _started(totals.writeStream.foreachBatch(print_totals).option("checkpointLocation", f"{checkpoint}/totals"),
                     "running-totals", available_now)]


def top_products_job(spark: SparkSession, checkpoint: str, transport: str = X.KAFKA, *,
                     source: str | None = None, target: str | None = None, bootstrap_servers: str | None = None,
                     max_per_trigger: int | None = None, n: int = 3,
                     available_now: bool = False) -> list[StreamingQuery]:
    """Report the ``n`` most-ordered products of each closed sliding window, once per window."""
    raw = X.read_topic_stream(spark, [TOPIC_ENRICHED], transport, folder=source,
                              bootstrap_servers=bootstrap_servers, max_per_trigger=max_per_trigger)
    stats = sliding_stats_stream(decoded_enriched(raw))
    if target:
        sink = per_batch_output(f"{target}/top_report", lambda batch: R.top_report(R.top_products(batch, n)))
    else:
        sink = X.console_batches(lambda batch: R.top_report(R.top_products(batch, n)).orderBy("windowEnd").select("report"))
    return [_started(stats.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
                     "top-products", available_now)]


JOBS = {
    "generate": orders_generator_job,
    "join": join_products_job,
    "aggregate": aggregate_orders_job,
    "top": top_products_job,
}


def main(argv: list[str] | None = None) -> None:
    from orderlog.session import build_session

    parser = argparse.ArgumentParser(prog="python -m orderlog.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--checkpoint", required=True, help="shared folder for this job's progress and state")
    parser.add_argument("--transport", choices=[X.KAFKA, X.FILES], default=X.KAFKA)
    parser.add_argument("--bootstrap-servers", dest="bootstrap_servers")
    parser.add_argument("--input", help="landing folder read with --transport files")
    parser.add_argument("--output", help="landing or report folder written with --transport files")
    parser.add_argument("--quarantine", help="folder for the invalid records that the join job leaves out")
    parser.add_argument("--max-per-trigger", dest="max_per_trigger", type=int,
                        help="records (Kafka) or files (folder) of one micro-batch")
    parser.add_argument("--rows-per-second", dest="rows_per_second", type=int, default=G.ORDERS_PER_SECOND)
    args = vars(parser.parse_args(argv))
    spark = build_session(app_name=f"orderlog-{args['job']}")
    if args["quarantine"] and args["job"] != "join":
        parser.error("--quarantine belongs to the join job")
    kwargs = {"transport": args["transport"], "target": args["output"], **_transport_options(args)}
    if args["job"] == "generate":
        kwargs["rows_per_second"] = args["rows_per_second"]
    else:
        kwargs |= {"source": args["input"], "max_per_trigger": args["max_per_trigger"]}
    if args["quarantine"]:
        kwargs["quarantine"] = args["quarantine"]
    JOBS[args["job"]](spark, args["checkpoint"], **kwargs)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
