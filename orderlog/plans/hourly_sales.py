"""Sales per product and hour, kept up to date by a job that runs every hour.

A run takes the enriched-order records of one hour of record time that no earlier
run took, and adds what they sold to the hours in which the orders were placed.
Orders that arrive hours late thus correct the hours they belong to, and nothing
stored is rewritten: a run appends its own sums, and readers add them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from orderlog.plans.topic_jobs import DECODE_ENRICHED_ORDERS_SQL
from orderlog.schemas import MONEY_SUM
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S
from orderlog.sources.ledger import RunLedger

HOUR_S = 3600
HOUR_MS = HOUR_S * 1000

SALES_SCHEMA = T_.StructType([
    T_.StructField("productId", T_.StringType()), T_.StructField("hourStart", T_.LongType()),
    T_.StructField("runHour", T_.LongType()), T_.StructField("orderCount", T_.LongType()),
    T_.StructField("orderValue", MONEY_SUM)])


def _hour_start(hour: Column) -> Column:
    return F.timestamp_seconds(hour * HOUR_S)


def sales_of(orders: DataFrame, run_hour: int) -> DataFrame:
    """Count and value of orders per product and epoch-aligned hour of their own time."""
    hour = F.col("orderTs") - F.pmod(F.col("orderTs"), F.lit(HOUR_MS))
    return (orders.groupBy("productId", hour.alias("hourStart"))
            .agg(F.count(F.lit(1)).alias("orderCount"), F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"))
            .withColumn("runHour", F.lit(run_hour).cast("bigint")).select(*SALES_SCHEMA.fieldNames()))


def run_hour(ledger: RunLedger, raw: DataFrame, hour: int) -> None:
    """Add the records of one hour (hours since 1970) that no run took; without any, nothing changes.

    Only this hour is read, and only new records are decoded.  Invalid ones go to the
    quarantine with their reason.
    """
    landed = raw.where((F.col("topic") == S.ENRICHED_SPEC.topic) & (F.col("record_ts") >= _hour_start(F.lit(hour)))
                       & (F.col("record_ts") < _hour_start(F.lit(hour + 1))))
    checked = S.check_topic(S.distinct_records(ledger.untaken(landed)), S.ENRICHED_SPEC).persist()
    try:
        if not checked.isEmpty():
            rejected = F.col("reason").isNotNull()
            ledger.add_run(sales_of(checked.where(~rejected), hour), checked, hour,
                           quarantine=checked.where(rejected).select(*S.IDENTITY, "value", "reason"))
    finally:
        checked.unpersist()


def stored_sales(ledger: RunLedger) -> DataFrame:
    """Sales per product and hour over all runs, with the first, the last and the number of runs that added to them."""
    return ledger.rows().groupBy("productId", "hourStart").agg(
        F.sum("orderCount").alias("orderCount"),
        F.sum("orderValue").cast(MONEY_SUM).alias("orderValue"),
        _hour_start(F.min("runHour")).alias("firstRun"),
        _hour_start(F.max("runHour")).alias("lastRun"),
        F.count_distinct("runHour").alias("runs"))


def hourly_sales_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                     since: dt.datetime | None = None) -> DataFrame:
    """Work off the topic hour by hour and return the stored sales.

    With the ``root`` of earlier runs, it goes on at the last hour they took.
    ``since`` goes back further, for records that reached the table long after their
    record time; what was taken before is left out there too.
    """
    ledger = RunLedger(spark, root or new_run_folder(spark, "hourly-sales"), SALES_SCHEMA)
    raw = T.topic_messages(spark, tables_dir)
    first = ledger.last_hour() if since is None else int(since.timestamp() // HOUR_S)
    landed = raw.where(F.col("topic") == S.ENRICHED_SPEC.topic)
    if first is not None:
        landed = landed.where(F.col("record_ts") >= _hour_start(F.lit(first)))
    hours = landed.select(F.floor(F.unix_micros("record_ts") / (HOUR_S * 1_000_000))).distinct().collect()
    for hour in sorted(row[0] for row in hours):
        run_hour(ledger, raw, hour)
    return stored_sales(ledger)


# ---------------------------------------------------------------- reference SQL (DuckDB)

HOURLY_SALES_JOB_SQL = """
SELECT productId, orderTs - (orderTs % 3600000 + 3600000) % 3600000 AS hourStart, count(*) AS orderCount,
       sum(orderValue)::DECIMAL(38,2) AS orderValue, min(date_trunc('hour', record_ts)) AS firstRun,
       max(date_trunc('hour', record_ts)) AS lastRun, count(DISTINCT date_trunc('hour', record_ts)) AS runs
FROM (""" + DECODE_ENRICHED_ORDERS_SQL + """)
GROUP BY ALL
"""

ORACLE_SQL = {"hourly_sales_job": HOURLY_SALES_JOB_SQL}
