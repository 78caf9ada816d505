"""Stored tables opened again after the log has grown, and replays cut at given positions."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlog.plans import incremental, log_queries, stream_queries
from orderlog.sources.versioned import MergedTable


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


@pytest.fixture(scope="module")
def half_log(spark, small_tables):
    """The first half of the product changelog and of the enriched orders."""
    folder = tempfile.mkdtemp(prefix="orderlog-half-")
    for name in ("product_changes", "enriched_orders"):
        log = spark.read.parquet(os.path.join(small_tables, f"{name}.parquet"))
        middle = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
        log.where(F.col("seq") <= middle).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def last_totals(spark, tables):
    return (log_queries.running_totals(spark, tables).groupBy("productId")
            .agg(F.max("windowEnd").alias("lastWindowEnd"), F.max("orderCount").alias("orderCount")))


def test_dimension_follows_a_grown_changelog(spark, small_tables, half_log):
    root = tempfile.mkdtemp(prefix="orderlog-dimension-")
    half = incremental.upsert_product_dimension(spark, half_log, 2, root)
    assert same_rows(half, log_queries.latest_products(spark, half_log))
    grown = incremental.upsert_product_dimension(spark, small_tables, 2, root)
    assert same_rows(grown, log_queries.latest_products(spark, small_tables))
    again = incremental.upsert_product_dimension(spark, small_tables, 2, root)
    assert same_rows(again, grown)


def test_totals_follow_a_grown_log(spark, small_tables, half_log):
    root = tempfile.mkdtemp(prefix="orderlog-totals-")
    incremental.incremental_running_totals(spark, half_log, 2, root)
    grown = incremental.incremental_running_totals(spark, small_tables, [0, 10, 3000], root)
    assert same_rows(grown.select("productId", "lastWindowEnd", "orderCount"), last_totals(spark, small_tables))


def test_merged_table_keeps_every_state_and_rewrites_little(spark):
    folder = tempfile.mkdtemp(prefix="orderlog-merged-")
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    table = MergedTable(spark, folder, schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read().count() == 0
    expected, states = Counter(), []
    for batch in range(11):
        added = {"every": 1, f"only {batch}": batch}
        table.commit(batch, spark.createDataFrame(list(added.items()), schema))
        if batch % 4 == 1:  # a batch that runs again replaces what it wrote
            table.commit(batch, spark.createDataFrame(list(added.items()), schema))
        expected.update(added)
        states.append(dict(expected))
        assert {r.k: r.n for r in table.read().collect()} == {"only 0": 0} | states[-1]
    assert {r.k: r.n for r in table.read(5).collect()} == {"only 0": 0} | states[5]
    # Of eleven batches' own rows, the ninth's are stored by the ninth and tenth commit alone.
    assert spark.read.parquet(folder + "/rows=*").where("k = 'only 8'").count() == 2
    assert spark.read.parquet(folder + "/rows=10").count() == 2


def test_one_row_per_batch_equals_the_table_form(spark):
    """Invented orders; 61000 closes the first minute, so the order after it is dropped."""
    folder = tempfile.mkdtemp(prefix="orderlog-few-")
    rows = [(1, "a", "p", "n", 1000), (4, "b", "p", "n", 61000), (5, "c", "p", "n", 2000), (9, "d", "q", "m", 62000)]
    (spark.createDataFrame(rows, "seq bigint, orderId string, productId string, productName string, orderTs bigint")
     .select("seq", "orderId", "productId", "productName", F.lit("1.50").cast("decimal(18,2)").alias("orderValue"),
             "orderTs", F.lit(1).cast("bigint").alias("productTs"))
     .write.parquet(os.path.join(folder, "enriched_orders.parquet")))
    got = stream_queries.stream_tumbling_stats(spark, folder, [1, 4, 5, 9])
    counts = {(r.productId, r.windowEnd): r.orderCount for r in got.collect()}
    assert counts == {("p", 60000): 1, ("p", 120000): 1, ("q", 120000): 1}
    assert same_rows(got, log_queries.tumbling_stats(spark, folder))
