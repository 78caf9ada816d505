"""Stateful streams and decoding in a session that sets no options of its own."""

from orderlog.plans import log_queries, stream_queries
from orderlog.session import STATE_STORE
from orderlog.sources import topics
from orderlog.streaming.replay import end_of_input


def test_stateful_streams_need_no_session_option(spark, small_tables):
    before = spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)
    try:
        assert "RocksDB" not in spark.conf.get(STATE_STORE)
        got = stream_queries.stream_pending_orders(spark, small_tables, batches=2)
        expected = log_queries.pending_orders(spark, small_tables)
        assert sorted(r.seq for r in got.collect()) == sorted(r.seq for r in expected.collect())
    finally:
        spark.conf.set(STATE_STORE, before)


def test_text_after_the_object_is_malformed(spark):
    # Made-up records: one valid object, then objects followed by something else.
    order = '{"orderId":"1000","productId":"100","orderValue":1.5,"orderTs":1}'
    values = [order, f" {order}\n", f"{order} junk", order * 2, f"{order},{order}", f"{order}]", "", None]
    rows = [("orders", 0, i, None, None, v) for i, v in enumerate(values)]
    schema = "topic string, src_partition int, src_offset long, record_ts timestamp, msg_key string, value string"
    checked = topics.check_topic(spark.createDataFrame(rows, schema), topics.ORDERS_SPEC)
    assert [r.reason for r in checked.orderBy("src_offset").collect()] == [None, None] + ["malformed"] * 6


def test_end_marker_follows_late_data():
    assert end_of_input(4_200_000_000_000) > 4_200_000_000_000 + 60_000
    assert end_of_input(None) == end_of_input(0)
