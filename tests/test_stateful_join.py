"""The streaming join when a product has far more rows in a micro-batch than are joined together."""

import pytest
from pyspark.sql import functions as F

from orderlog.operators import enrich
from orderlog.plans import log_queries, stream_queries
from orderlog.session import stateful_queries
from orderlog.streaming import stateful, windows
from orderlog.streaming.join import GROUPS, SPREAD, buffered_join, waiting_orders

FRAME_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("batches", [1, 3])
def test_parked_orders_join_as_in_the_table_form(spark, small_tables, monkeypatch, batches):
    monkeypatch.setattr(stateful, "PARK_ROWS", 20)
    before = spark.conf.get(FRAME_ROWS)
    spark.conf.set(FRAME_ROWS, "7")
    try:
        got = stream_queries.stream_enrich_orders(spark, small_tables, batches=batches).collect()
    finally:
        spark.conf.set(FRAME_ROWS, before)
    expected = log_queries.enrich_orders(spark, small_tables)
    assert max(r["count"] for r in expected.groupBy("productId").count().collect()) > 3 * 20
    assert sorted(map(str, got)) == sorted(map(str, expected.select(*got[0].__fields__).collect()))


def test_a_hot_product_uses_many_state_keys(spark, small_tables, tmp_path):
    log = stream_queries._order_log(spark, small_tables)
    # Made up: nine tenths of the orders belong to one product.
    hot = F.when((F.col("kind") == "order") & (F.col("seq") % 10 > 0), F.lit("100")).otherwise(F.col("productId"))
    log = log.withColumn("productId", hot)
    log.write.parquet(f"{tmp_path}/log")
    with stateful_queries(spark):
        query = (buffered_join(spark.readStream.schema(log.schema).parquet(f"{tmp_path}/log"), stateful.BufferedEnrichment())
                 .writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start())
        query.awaitTermination()
        state = spark.read.format("statestore").option("path", f"{tmp_path}/ck").option("stateVarName", stateful.HELD_STATE).load()
        held = [stateful.unpacked(r.value.versions)["productId"].tolist() for r in state.collect()]
        assert sum(products.count("100") for products in held) == SPREAD
    sides = [log.where(F.col("kind") == kind) for kind in ("order", "version")]
    got = spark.read.parquet(f"{tmp_path}/out")
    expected = enrich.enrich_orders(*sides)
    assert sorted(map(str, got.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_products_share_state_keys(spark, tmp_path):
    """Made up: 3,000 products of one version and one order, half of them ordered before the product arrives."""
    rows = spark.range(6000).selectExpr("id % 3000 AS p", "id AS seq").selectExpr(
        "IF((seq < 3000) = (p % 2 = 0), 'order', 'version') AS kind", "seq", "string(p) AS productId", "string(seq) AS orderId",
        "cast(p AS decimal(18,2)) AS orderValue", "seq AS orderTs", "concat('v', p) AS productName", "p AS productTs")
    log = f"{tmp_path}/log"
    rows.limit(0).write.parquet(log)
    with stateful_queries(spark):
        for part in ("seq < 3000", "seq >= 3000"):
            rows.where(part).write.mode("append").parquet(log)
            query = (buffered_join(spark.readStream.schema(rows.schema).parquet(log), stateful.BufferedEnrichment())
                     .writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start())
            query.awaitTermination()
            assert waiting_orders(spark, f"{tmp_path}/ck").count() == (1500 if part == "seq < 3000" else 0)
        state = spark.read.format("statestore").option("path", f"{tmp_path}/ck").option("stateVarName", stateful.HELD_STATE).load()
        assert state.count() <= GROUPS * SPREAD
    got = {(r.productId, r.productName, r.emitSeq, r.orderValue) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(str(p), f"v{p}", p + 3000, p) for p in range(3000)}


def test_running_totals_of_many_products_share_state_keys(spark, tmp_path):
    """Made up: 2,000 products with one window in each of two runs."""
    stats = spark.range(4000).selectExpr("string(id % 2000) AS productId", "id AS windowEnd", "string(id) AS productName",
                                         "id % 3 AS orderCount", "cast(id AS decimal(38,2)) AS orderValue")
    source = f"{tmp_path}/in"
    with stateful_queries(spark):
        for part in ("windowEnd < 2000", "windowEnd >= 2000"):
            stats.where(part).write.mode("append").parquet(source)
            query = (windows.stream_running_totals(spark.readStream.schema(stats.schema).parquet(source)).writeStream.format("parquet")
                     .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start())
            query.awaitTermination()
        state = spark.read.format("statestore").option("path", f"{tmp_path}/ck").option("stateVarName", "totals").load()
        assert state.count() <= windows.TOTALS_GROUPS
    got = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(str(i % 2000), i, str(i % 2000), i % 3 + (i - 2000) % 3 * (i >= 2000), i + (i - 2000) * (i >= 2000)) for i in range(4000)}
