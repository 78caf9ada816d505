"""Order generation, topic transports and JSON encoding laws."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from orderlog.plans import log_queries
from orderlog.schemas import ENRICHED_ORDER, ORDER
from orderlog.sources import generator as G
from orderlog.sources import topics as S
from orderlog.sources import transport as X
from orderlog.sources.encode import encode_orders


def test_generated_orders_do_not_depend_on_partitioning(spark):
    a = G.generate_orders(spark, 20_000, seed=7, partitions=3)
    b = G.generate_orders(spark, 20_000, seed=7, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    other = G.generate_orders(spark, 20_000, seed=8, partitions=3)
    assert other.exceptAll(a).count() > 0


def test_generated_orders_stay_in_their_ranges(spark):
    orders = G.generate_orders(spark, 50_000, seed=1, start_ms=60_000, step_ms=250)
    r = orders.agg(F.min(F.col("orderId").cast("int")).alias("lo_o"), F.max(F.col("orderId").cast("int")).alias("hi_o"),
                   F.countDistinct("productId").alias("products"), F.min("orderValue").alias("lo_v"),
                   F.max("orderValue").alias("hi_v"), F.min("orderTs").alias("lo_t"), F.max("orderTs").alias("hi_t"),
                   F.count(F.when(F.col("orderValue").isNull(), 1)).alias("nulls")).first()
    assert (r.lo_o, r.hi_o) == (1000, 1999)
    assert r.products == 10
    assert 0 <= r.lo_v and r.hi_v <= 100 and r.nulls == 0
    assert (r.lo_t, r.hi_t) == (60_000, 60_000 + 49_999 * 250)
    assert orders.schema["orderValue"].dataType == ORDER["orderValue"].dataType


def test_generated_orders_decode_after_encoding(spark):
    orders = G.generate_orders(spark, 2_000, seed=3)
    raw = encode_orders(orders).select(F.lit("orders").alias("topic"), F.lit(0).alias("src_partition"),
                                       F.col("seq").alias("src_offset"), F.current_timestamp().alias("record_ts"),
                                       F.lit(None).cast("string").alias("msg_key"), "value")
    decoded = S.decode_orders(raw).select(F.col("src_offset").alias("seq"), "orderId", "productId", "orderValue",
                                          "orderTs")
    assert decoded.exceptAll(orders).count() == 0 and orders.exceptAll(decoded).count() == 0


def test_rate_stream_generates_orders(spark):
    stream = G.order_stream(spark, rows_per_second=50)
    query = stream.writeStream.format("memory").queryName("generated_orders").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("generated_orders").count() < 20:
            time.sleep(1)
    finally:
        query.stop()
    got = spark.table("generated_orders")
    assert got.count() >= 20
    assert got.where(F.col("productId").cast("int").between(100, 109)).count() == got.count()


def test_kafka_columns_map_to_raw_records(spark):
    # Made-up rows in the Kafka source's layout.
    kafka = spark.createDataFrame(
        [("orders", 2, 41, None, b"k", b'{"orderId":"1","productId":"100","orderValue":1.00,"orderTs":5}')],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    row = X.kafka_records(kafka).first()
    assert (row.topic, row.src_partition, row.src_offset, row.msg_key) == ("orders", 2, 41, "k")
    assert S.decode_orders(X.kafka_records(kafka)).first().orderTs == 5


def test_folder_transport_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="orderlog-transport-")
    source_dir, landed, checkpoint = (os.path.join(folder, n) for n in ("source", "landed", "checkpoint"))
    orders = G.generate_orders(spark, 500, seed=5)
    encode_orders(orders).write.parquet(source_dir)
    records = spark.readStream.schema("seq bigint, value string").parquet(source_dir)
    writer = X.topic_writer(records, "orders", X.FILES, checkpoint=checkpoint, folder=landed, exactly_once=True)
    writer.trigger(availableNow=True).start().awaitTermination()
    # Running the same query again from its checkpoint adds nothing.
    writer.trigger(availableNow=True).start().awaitTermination()
    raw = X.read_topics(spark, ["orders"], X.FILES, folder=landed)
    assert raw.count() == 500
    back = S.decode_orders(raw).select(F.col("src_offset").alias("seq"), "orderId", "productId", "orderValue",
                                       "orderTs")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0

    streamed = X.read_topic_stream(spark, ["orders", "products"], X.FILES, folder=landed, max_per_trigger=1)
    q = streamed.writeStream.format("memory").queryName("landed_orders").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("landed_orders").count() == 500


def test_kafka_exactly_once_is_refused(spark):
    stream = G.order_stream(spark).select(F.col("seq").cast("string").alias("value"))
    try:
        X.topic_writer(stream, "orders", X.KAFKA, checkpoint="unused", bootstrap_servers="unused:9092",
                       exactly_once=True)
    except ValueError as err:
        assert "at least once" in str(err)
    else:
        raise AssertionError("exactly-once Kafka publication must be refused")


def _decoded_with(df, schema):
    return df.select("seq", F.from_json("value", schema).alias("r")).select("seq", "r.*")


def test_encoded_orders_decode_exactly(spark, data_root):
    for scale in ("sf0.001", "odd"):
        tables = os.path.join(data_root, scale)
        source = spark.read.parquet(os.path.join(tables, "order_stream.parquet")).select(
            "seq", *[F.col(f.name).cast(f.dataType) for f in ORDER.fields])
        encoded = log_queries.encode_orders_json(spark, tables)
        assert encoded.columns == ["seq", "value"]
        assert encoded.count() == source.count()
        back = _decoded_with(encoded, ORDER)
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
        assert encoded.where(F.col("value").contains(": ") | F.col("value").contains(", ")).count() == 0
        keys = encoded.select(F.json_object_keys("value").alias("k")).distinct().collect()
        assert [r.k for r in keys] == [["orderId", "productId", "orderValue", "orderTs"]]


def test_encoded_enriched_orders_decode_exactly(spark, data_root):
    for scale in ("sf0.001", "odd"):
        tables = os.path.join(data_root, scale)
        source = spark.read.parquet(os.path.join(tables, "enriched_orders.parquet")).select(
            "seq", *[F.col(f.name).cast(f.dataType) for f in ENRICHED_ORDER.fields])
        encoded = log_queries.encode_enriched_json(spark, tables)
        back = _decoded_with(encoded, ENRICHED_ORDER)
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
