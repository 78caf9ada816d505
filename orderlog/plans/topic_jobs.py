"""Jobs over the raw landed topic records: decoding, quarantine, and the three
order-stream jobs (enrichment, aggregation with a late report, top products).

Raw records arrive on several partitions; their arrival order is the broker
record time, then (when two topics meet) products before orders, then the
partition and offset.  These columns replace the stored log's ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.operators import lateness as L
from orderlog.operators import ranking as R
from orderlog.operators import windows as W
from orderlog.operators.scan import width_for_rate
from orderlog.sources import tables as T
from orderlog.sources import topics as S
from orderlog.sources.encode import json_value
from orderlog.schemas import ENRICHED_FIELDS
from orderlog.session import checkpoint_root, new_run_folder

SLIDE_MS = 30_000

# Arrival-order columns of raw records: record time in microseconds, the side
# (products before orders at the same instant), then the topic position.
ARRIVAL = ["arrivalUs", "side", "src_partition", "src_offset"]
SIDE_PRODUCTS, SIDE_ORDERS = 0, 1


def arrival_width(raw: DataFrame) -> int:
    """Scan-bucket width for record times, measured on the raw records so that nothing is decoded for it."""
    return width_for_rate(raw, F.unix_micros("record_ts"))


def with_arrival(records: DataFrame, side: int) -> DataFrame:
    return records.withColumn("arrivalUs", F.unix_micros("record_ts")).withColumn("side", F.lit(side))


# ---------------------------------------------------------------- decoding

def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct records of the orders topic as typed orders."""
    return S.decode_orders(T.topic_messages(spark, tables_dir))


def decode_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct records of the products topic as typed product versions."""
    return S.decode_products(T.topic_messages(spark, tables_dir))


def decode_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct records of the orders-with-products topic as typed enriched orders."""
    return S.decode_enriched(T.topic_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct invalid record of the three topics with its rejection reason, written to a folder of its own.

    The folder is a new one under ``out_dir``, by default a folder of this run.
    """
    folder = out_dir or new_run_folder(spark, "bad-messages")
    S.quarantine(T.topic_messages(spark, tables_dir)).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def recover_quarantined_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair records whose only faults are unknown keys or quoted numbers; write them for replay and return them.

    Records that stay invalid are written as the quarantine that remains.  Outputs
    go to new folders under ``out_dir``, by default a folder of this run.
    """
    folder = out_dir or new_run_folder(spark, "recovered-messages")
    checkpoint_root(spark)
    rejected = S.quarantine(T.topic_messages(spark, tables_dir)).checkpoint()
    S.recovered(rejected).write.parquet(f"{folder}/recovered")
    recovered = spark.read.parquet(f"{folder}/recovered")
    rejected.join(recovered, S.IDENTITY, "left_anti").write.parquet(f"{folder}/quarantine")
    return recovered


def dedup_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed more than once collapsed to one row each, with their landing count."""
    return S.redelivery_counts(T.topic_messages(spark, tables_dir))


def replay_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current product dimension rebuilt from the products topic, replayed from its start.

    Held version per product: the first valid version, replaced only by a later
    arrival with a strictly greater version time.
    """
    products = with_arrival(S.decode_products(T.topic_messages(spark, tables_dir)), SIDE_PRODUCTS)
    latest = E.latest_products(products, ["arrivalUs", "src_partition", "src_offset"])
    return latest.select("productId", "productName", "productTs", "src_partition", "src_offset")


# ---------------------------------------------------------------- enrichment job

def enriched_records(raw: DataFrame) -> DataFrame:
    """Order records enriched with the product version held at their arrival."""
    orders = with_arrival(S.decode_topic(raw, S.ORDERS_SPEC), SIDE_ORDERS)
    products = with_arrival(S.decode_topic(raw, S.PRODUCTS_SPEC), SIDE_PRODUCTS)
    scanned = E.scan_log(orders, products, ARRIVAL, arrival_width(raw))
    return E.enriched_rows(scanned).select("src_partition", "src_offset", *ENRICHED_FIELDS)


def published(enriched: DataFrame) -> DataFrame:
    """Enriched order records as JSON for the orders-with-products topic."""
    return enriched.select("src_partition", "src_offset", json_value(ENRICHED_FIELDS).alias("value"))


def join_products_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The enrichment job: writes the enriched orders as JSON and the quarantine, and returns the former.

    Outputs go to new folders under ``out_dir``, by default a folder of this run.
    """
    raw = T.topic_messages(spark, tables_dir)
    folder = out_dir or new_run_folder(spark, "join-products")
    inputs = raw.where(F.col("topic").isin(S.ORDERS_SPEC.topic, S.PRODUCTS_SPEC.topic))
    S.quarantine(inputs).write.parquet(f"{folder}/quarantine")
    published(enriched_records(raw)).write.parquet(f"{folder}/{S.ENRICHED_SPEC.topic}")
    return spark.read.parquet(f"{folder}/{S.ENRICHED_SPEC.topic}")


# ---------------------------------------------------------------- aggregate and top jobs

def marked_enriched_records(raw: DataFrame) -> DataFrame:
    """Valid enriched-order records with the watermark in force at their arrival."""
    return _marked(S.decode_enriched(raw), arrival_width(raw))


def _marked(records: DataFrame, width: int) -> DataFrame:
    return L.with_watermark(records.withColumn("arrivalUs", F.unix_micros("record_ts")),
                            order=("arrivalUs", "src_partition", "src_offset"), width=width)


def aggregate_running_totals(marked: DataFrame) -> DataFrame:
    stats = W.window_stats(marked, L.MINUTE_MS, order=("arrivalUs", "src_partition", "src_offset"))
    return W.running_totals(stats)


def aggregate_late_report(marked: DataFrame) -> DataFrame:
    return L.late_orders(marked).select("src_partition", "src_offset", "record_ts", *ENRICHED_FIELDS, "watermark")


def aggregate_orders_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The aggregate job: writes late report, quarantine and running totals, and returns the totals.

    All three come from one read: the checked records are checkpointed, so nothing
    is decoded again, and so are the valid ones with their watermark.  Outputs go to new folders under ``out_dir``, by default a
    folder of this run.
    """
    folder = out_dir or new_run_folder(spark, "aggregate-orders")
    raw = T.topic_messages(spark, tables_dir)
    checked = S.check_topic(S.distinct_records(raw), S.ENRICHED_SPEC).checkpoint()
    rejected = F.col("reason").isNotNull()
    checked.where(rejected).select(*S.IDENTITY, "value", "reason").write.parquet(f"{folder}/quarantine")
    valid = checked.where(~rejected).select("src_partition", "src_offset", "record_ts", *ENRICHED_FIELDS)
    marked = _marked(valid, arrival_width(checked)).checkpoint()
    aggregate_late_report(marked).write.parquet(f"{folder}/late_orders")
    aggregate_running_totals(marked).write.parquet(f"{folder}/running_totals")
    return spark.read.parquet(f"{folder}/running_totals")


def top_products_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-products job: writes a text report of the top three products per sliding window, and returns it.

    The text goes to a new folder under ``out_dir``, by default a folder of this run.
    """
    folder = out_dir or new_run_folder(spark, "top-products")
    stats = W.window_stats(marked_enriched_records(T.topic_messages(spark, tables_dir)), L.MINUTE_MS, SLIDE_MS,
                           with_name=False)
    R.top_report(R.top_products(stats, 3)).write.parquet(f"{folder}/top_report")
    reports = spark.read.parquet(f"{folder}/top_report")
    reports.select("report").write.text(f"{folder}/text")
    return reports


def periodic_marked_records(raw: DataFrame, interval_ms: int = L.PERIODIC_INTERVAL_MS) -> DataFrame:
    """Valid enriched-order records with the periodically emitted watermark in force at their arrival."""
    records = S.decode_enriched(raw).withColumn("arrivalUs", F.unix_micros("record_ts"))
    partitions = sorted(r[0] for r in records.select("src_partition").distinct().collect())
    return L.periodic_watermark(records, partitions, interval_ms)


def periodic_watermark_late_report(spark: SparkSession, tables_dir: str,
                                   interval_ms: int = L.PERIODIC_INTERVAL_MS) -> DataFrame:
    """The live late report as a periodically emitted watermark would produce it.

    The watermark is emitted every ``interval_ms`` of record time as the minimum,
    over the topic's partitions, of each partition's highest event time minus 1;
    a record is late when its event time is below the watermark in force at its
    arrival.  Unlike the strict form (``late_orders``), results depend on how
    records spread over partitions and on their arrival times.
    """
    marked = periodic_marked_records(T.topic_messages(spark, tables_dir), interval_ms)
    return (marked.where(F.col("orderTs") < F.col("watermark"))
            .select("src_partition", "src_offset", "record_ts", *ENRICHED_FIELDS, "watermark"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _checked_sql(spec: S.TopicSpec) -> str:
    """DuckDB statement giving each distinct record of one topic with its rejection reason."""
    names = ", ".join(f"'{n}'" for n in spec.names)
    required = ", ".join(f"'{n}'" for n in spec.required)
    null_field = " OR ".join(f"json_type(value, '$.{n}') = 'NULL'" for n in spec.required)
    type_rules = {
        S.TEXT: "json_type(value, '$.{n}') NOT IN ('VARCHAR', 'NULL')",
        S.INTEGER: ("(json_type(value, '$.{n}') NOT IN ('UBIGINT', 'BIGINT', 'NULL') OR "
                    "(json_type(value, '$.{n}') <> 'NULL' AND "
                    "TRY_CAST(json_extract_string(value, '$.{n}') AS BIGINT) IS NULL))"),
        S.AMOUNT: ("(json_type(value, '$.{n}') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') OR "
                   "(json_type(value, '$.{n}') <> 'NULL' AND "
                   "TRY_CAST(json_extract_string(value, '$.{n}') AS DECIMAL(18,2)) IS NULL))"),
    }
    bad_type = " OR ".join("coalesce(" + type_rules[k].format(n=n) + ", FALSE)" for n, k in spec.fields)
    return f"""
d AS (SELECT DISTINCT topic, src_partition, src_offset, record_ts, msg_key, value
      FROM topic_messages WHERE topic = '{spec.topic}'),
p AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS ks
      FROM d),
c AS (SELECT *, CASE
        WHEN ks IS NULL THEN 'malformed'
        WHEN len(list_filter(ks, lambda k: NOT list_contains([{names}], k))) > 0 THEN 'unknown_field'
        WHEN NOT list_has_all(ks, [{required}]) THEN 'missing_field'
        WHEN {null_field} THEN 'null_field'
        WHEN {bad_type} THEN 'bad_type'
      END AS reason FROM p)"""


def _typed_sql(spec: S.TopicSpec) -> str:
    cast = {S.TEXT: "VARCHAR", S.INTEGER: "BIGINT", S.AMOUNT: "DECIMAL(18,2)"}
    return ", ".join(f"json_extract_string(value, '$.{n}')::{cast[k]} AS {n}" for n, k in spec.fields)


DECODE_ORDERS_SQL = ("WITH " + _checked_sql(S.ORDERS_SPEC) + "\nSELECT src_partition, src_offset, "
                     + _typed_sql(S.ORDERS_SPEC) + " FROM c WHERE reason IS NULL")

DECODE_PRODUCTS_SQL = ("WITH " + _checked_sql(S.PRODUCTS_SPEC) + "\nSELECT src_partition, src_offset, record_ts, "
                       "msg_key, " + _typed_sql(S.PRODUCTS_SPEC) + " FROM c WHERE reason IS NULL")

DECODE_ENRICHED_ORDERS_SQL = ("WITH " + _checked_sql(S.ENRICHED_SPEC) + "\nSELECT src_partition, src_offset, "
                              "record_ts, " + _typed_sql(S.ENRICHED_SPEC) + " FROM c WHERE reason IS NULL")

QUARANTINE_BAD_MESSAGES_SQL = "\nUNION ALL\n".join(
    "SELECT topic, src_partition, src_offset, value, reason FROM (WITH " + _checked_sql(spec)
    + "\nSELECT * FROM c WHERE reason IS NOT NULL)" for spec in (S.ORDERS_SPEC, S.PRODUCTS_SPEC, S.ENRICHED_SPEC))


def _recovered_sql(spec: S.TopicSpec) -> str:
    """DuckDB statement giving the invalid records of one topic that a repair makes valid."""
    rules = [f"json_type(value, '$.{n}') <> 'NULL'" for n in spec.required]
    for n, kind in spec.fields:
        found, text = f"json_type(value, '$.{n}')", f"json_extract_string(value, '$.{n}')"
        if kind == S.TEXT:
            rule = f"{found} = 'VARCHAR'"
        else:
            types, sql_type, number = (("'UBIGINT', 'BIGINT'", "BIGINT", S.INTEGER_TEXT) if kind == S.INTEGER else
                                       ("'UBIGINT', 'BIGINT', 'DOUBLE'", "DECIMAL(18,2)", S.NUMBER_TEXT))
            rule = (f"({found} IN ({types}) OR {found} = 'VARCHAR' AND regexp_full_match({text}, '{number}')) "
                    f"AND TRY_CAST({text} AS {sql_type}) IS NOT NULL")
        rules.append(f"coalesce({found} = 'NULL' OR {rule}, TRUE)")
    names = ", ".join(f"'{n}', {n}" for n in spec.names)
    return ("SELECT topic, src_partition, src_offset, reason, json_object(" + names + ")::VARCHAR AS value FROM (WITH "
            + _checked_sql(spec) + "\nSELECT topic, src_partition, src_offset, reason, " + _typed_sql(spec)
            + " FROM (SELECT * FROM c WHERE reason IS NOT NULL AND ks IS NOT NULL AND " + " AND ".join(rules) + "))")


RECOVER_QUARANTINED_MESSAGES_SQL = "\nUNION ALL\n".join(map(_recovered_sql, S.SPECS.values()))

DEDUP_REDELIVERED_MESSAGES_SQL = """
SELECT topic, src_partition, src_offset, record_ts, msg_key, value, count(*) AS copies
FROM topic_messages GROUP BY ALL
"""

REPLAY_PRODUCT_DIMENSION_SQL = "WITH " + _checked_sql(S.PRODUCTS_SPEC) + """,
v AS (SELECT src_partition, src_offset, epoch_us(record_ts) AS t, """ + _typed_sql(S.PRODUCTS_SPEC) + """
      FROM c WHERE reason IS NULL)
SELECT productId, arg_min_null(productName, (-productTs, t, src_partition, src_offset)) AS productName,
       max(productTs) AS productTs,
       arg_min_null(src_partition, (-productTs, t, src_partition, src_offset)) AS src_partition,
       arg_min_null(src_offset, (-productTs, t, src_partition, src_offset)) AS src_offset
FROM v GROUP BY productId
"""

ORDERS_AND_VERSIONS_SQL = ("WITH " + _checked_sql(S.ORDERS_SPEC).replace("\nd AS", "\nod AS").replace(
    "FROM d)", "FROM od)").replace("\np AS", "\nop AS").replace("FROM p)", "FROM op)").replace("\nc AS", "\noc AS")
    + "," + _checked_sql(S.PRODUCTS_SPEC) + """,
o AS (SELECT src_partition, src_offset, epoch_us(record_ts) AS t, 1 AS side, """ + _typed_sql(S.ORDERS_SPEC) + """
      FROM oc WHERE reason IS NULL),
v AS (SELECT src_partition, src_offset, epoch_us(record_ts) AS t, 0 AS side, """ + _typed_sql(S.PRODUCTS_SPEC) + """
      FROM c WHERE reason IS NULL)""")

TAKEN_VERSIONS_SQL = ORDERS_AND_VERSIONS_SQL + """,
log AS (
  SELECT productId, t, side, src_partition, src_offset, NULL::BIGINT AS productTs FROM o
  UNION ALL SELECT productId, t, side, src_partition, src_offset, productTs FROM v),
held AS (
  SELECT *, max(CASE WHEN side = 0 THEN {'ts': productTs, 't': -t, 'p': -src_partition, 'o': -src_offset} END)
            OVER (PARTITION BY productId ORDER BY t, side, src_partition, src_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM log),
firsts AS (SELECT productId, arg_min(src_partition, (t, src_partition, src_offset)) AS fp,
                  arg_min(src_offset, (t, src_partition, src_offset)) AS fo FROM v GROUP BY productId),
taken AS (
  SELECT o.*, CASE WHEN h.h IS NOT NULL THEN -h.h.p ELSE f.fp END AS tp,
              CASE WHEN h.h IS NOT NULL THEN -h.h.o ELSE f.fo END AS tof
  FROM o JOIN held h ON h.side = 1 AND h.src_partition = o.src_partition AND h.src_offset = o.src_offset
  JOIN firsts f ON f.productId = o.productId)
"""

JOIN_PRODUCTS_JOB_SQL = TAKEN_VERSIONS_SQL + """
SELECT t.src_partition, t.src_offset,
       json_object('orderId', t.orderId, 'productId', t.productId, 'productName', v.productName,
                   'orderValue', t.orderValue, 'orderTs', t.orderTs, 'productTs', v.productTs)::VARCHAR AS value
FROM taken t JOIN v ON v.src_partition = t.tp AND v.src_offset = t.tof
"""

_MARKED_RECORDS_SQL = "WITH " + _checked_sql(S.ENRICHED_SPEC) + """,
e AS (SELECT src_partition, src_offset, record_ts, epoch_us(record_ts) AS t, """ + _typed_sql(S.ENRICHED_SPEC) + """
      FROM c WHERE reason IS NULL),
marked AS (
  SELECT *, max(orderTs) OVER (ORDER BY t, src_partition, src_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS maxSeen
  FROM e)"""

AGGREGATE_ORDERS_JOB_SQL = _MARKED_RECORDS_SQL + """,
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

TOP_PRODUCTS_JOB_SQL = _MARKED_RECORDS_SQL + """,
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

PERIODIC_WATERMARKS_SQL = "WITH " + _checked_sql(S.ENRICHED_SPEC) + """,
e AS (SELECT src_partition, src_offset, record_ts, floor(epoch_us(record_ts) / 200000)::BIGINT AS tick, """ + \
    _typed_sql(S.ENRICHED_SPEC) + """ FROM c WHERE reason IS NULL),
pt AS (SELECT src_partition AS p, tick, max(orderTs) AS m FROM e GROUP BY ALL),
parts AS (SELECT DISTINCT src_partition AS p FROM e),
ticks AS (SELECT DISTINCT tick FROM e),
grid AS (SELECT parts.p, ticks.tick FROM parts CROSS JOIN ticks),
mp AS (SELECT g.p, g.tick, (SELECT max(m) FROM pt WHERE pt.p = g.p AND pt.tick < g.tick) AS m FROM grid g),
w AS (SELECT tick, CASE WHEN count(m) = count(*) THEN min(m) - 1 END AS watermark FROM mp GROUP BY tick)"""

PERIODIC_WATERMARK_LATE_REPORT_SQL = PERIODIC_WATERMARKS_SQL + """
SELECT src_partition, src_offset, record_ts, orderId, productId, productName, orderValue, orderTs, productTs,
       watermark
FROM e JOIN w USING (tick) WHERE orderTs < watermark
"""

ORACLE_SQL = {
    "periodic_watermark_late_report": PERIODIC_WATERMARK_LATE_REPORT_SQL,
    "decode_orders": DECODE_ORDERS_SQL,
    "decode_products": DECODE_PRODUCTS_SQL,
    "decode_enriched_orders": DECODE_ENRICHED_ORDERS_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "recover_quarantined_messages": RECOVER_QUARANTINED_MESSAGES_SQL,
    "dedup_redelivered_messages": DEDUP_REDELIVERED_MESSAGES_SQL,
    "replay_product_dimension": REPLAY_PRODUCT_DIMENSION_SQL,
    "join_products_job": JOIN_PRODUCTS_JOB_SQL,
    "aggregate_orders_job": AGGREGATE_ORDERS_JOB_SQL,
    "top_products_job": TOP_PRODUCTS_JOB_SQL,
}
