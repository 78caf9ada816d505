"""Correction of enriched orders that were published while some records lay in quarantine.

A record that is repaired later belongs where it landed: an order should have been
enriched then, and a product version should have been taken by the orders after it
and by those that waited.  Only products with a repaired record are enriched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.plans import topic_jobs as J
from orderlog.schemas import ENRICHED_FIELDS
from orderlog.session import new_run_folder
from orderlog.sources import tables as T
from orderlog.sources import topics as S

POSITION = ["src_partition", "src_offset"]


def replayed_records(raw: DataFrame, recovered: DataFrame) -> DataFrame:
    """The repaired records with their repaired value and everything else as it landed."""
    return (S.distinct_records(raw).drop("value")
            .join(recovered.select(*S.IDENTITY, "value"), S.IDENTITY).select(*raw.columns))


def corrected_orders(raw: DataFrame, replayed: DataFrame) -> DataFrame:
    """Published form of every order whose product has a replayed order or version.

    Replayed records take part at their own place in the arrival order.
    """
    late_orders, late_versions = (S.decode_topic(replayed, spec) for spec in (S.ORDERS_SPEC, S.PRODUCTS_SPEC))
    touched = late_orders.select("productId").union(late_versions.select("productId")).distinct()

    def log(spec: S.TopicSpec, late: DataFrame, side: int) -> DataFrame:
        rows = S.decode_topic(raw, spec).unionByName(late)
        return J.with_arrival(rows.join(touched, "productId", "left_semi"), side)

    scanned = E.scan_log(log(S.ORDERS_SPEC, late_orders, J.SIDE_ORDERS),
                         log(S.PRODUCTS_SPEC, late_versions, J.SIDE_PRODUCTS), J.ARRIVAL, J.arrival_width(raw))
    return J.published(E.enriched_rows(scanned).select(*POSITION, *ENRICHED_FIELDS))


def corrections_of(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Orders whose corrected value is not the published one, with both values."""
    both = corrected.withColumnRenamed("value", "newValue").join(
        published.select(*POSITION, F.col("value").alias("oldValue")), POSITION, "left")
    change = F.when(F.col("oldValue").isNull(), "added").otherwise("changed")
    return (both.where(~F.col("newValue").eqNullSafe(F.col("oldValue")))
            .select(*POSITION, change.alias("change"), "oldValue", "newValue"))


def apply_corrections(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Published orders with their corrected values; applying the same corrections again changes nothing."""
    kept = published.join(corrections.select(*POSITION), POSITION, "left_anti")
    return kept.unionByName(corrections.select(*POSITION, F.col("newValue").alias("value")))


def correct_published_orders_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 published_dir: str | None = None) -> DataFrame:
    """Repair the quarantine, replay it, and write and return the corrections of the published orders.

    ``published_dir`` holds what the enrichment job published; without it, that job runs
    first.  New folders under ``out_dir`` (by default a folder of this run) take the
    ``recovered`` records, the ``quarantine`` that remains, the ``replayed`` records, the
    ``corrections`` and the corrected ``orders-with-products``.
    """
    folder = out_dir or new_run_folder(spark, "correct-published")
    raw = T.topic_messages(spark, tables_dir)
    published = (spark.read.parquet(published_dir) if published_dir
                 else J.join_products_job(spark, tables_dir, f"{folder}/published"))
    recovered = J.recover_quarantined_messages(spark, tables_dir, folder)
    replayed_records(raw, recovered).write.parquet(f"{folder}/replayed")
    corrected = corrected_orders(raw, spark.read.parquet(f"{folder}/replayed"))
    corrections_of(published, corrected).write.parquet(f"{folder}/corrections")
    corrections = spark.read.parquet(f"{folder}/corrections")
    apply_corrections(published, corrections).write.parquet(f"{folder}/{S.ENRICHED_SPEC.topic}")
    return corrections


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORRECT_PUBLISHED_ORDERS_JOB_SQL = """
WITH repaired_messages AS MATERIALIZED (
  SELECT m.* REPLACE (coalesce(r.value, m.value) AS value) FROM topic_messages m
  LEFT JOIN (SELECT topic, src_partition, src_offset, value FROM (""" + J.RECOVER_QUARANTINED_MESSAGES_SQL + """)) r
  USING (topic, src_partition, src_offset))
SELECT c.src_partition, c.src_offset, CASE WHEN p.value IS NULL THEN 'added' ELSE 'changed' END AS change,
       p.value AS oldValue, c.value AS newValue
FROM (""" + J.JOIN_PRODUCTS_JOB_SQL.replace("FROM topic_messages", "FROM repaired_messages") + """) c
LEFT JOIN (""" + J.JOIN_PRODUCTS_JOB_SQL + """) p USING (src_partition, src_offset)
WHERE p.value IS DISTINCT FROM c.value
"""

ORACLE_SQL = {"correct_published_orders_job": CORRECT_PUBLISHED_ORDERS_JOB_SQL}
