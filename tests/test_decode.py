"""Decoding of raw topic records: valid shapes, each rejection reason, and JSON round trips."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlog.sources import topics as S
from orderlog.sources.encode import encode_enriched, encode_orders, record_texts

RAW_DDL = "topic string, src_partition int, src_offset bigint, record_ts timestamp, msg_key string, value string"
TS = dt.datetime(2025, 6, 2, 0, 0, 0)

# Record values below are made up for the test.
ORDER_CASES = [
    ('{"orderId":"1001","productId":"100","orderValue":5.50,"orderTs":1000}', None),
    ('  {"orderTs":1000 , "orderValue": 1.005, "productId":"100"}\n', None),
    ('{"orderId":null,"productId":"caf\\u00e9","orderValue":5.5e1,"orderTs":1000}', None),
    ('{"orderId":"1001","productId":"100","orderValue":5.50}', "missing_field"),
    ('{"orderId":"1001","productId":"100","orderValue":5.50,"orderTs":1000,"x":1}', "unknown_field"),
    ('{"orderId":"1001","productId":"100","orderValue":5.50,"OrderTs":1000}', "unknown_field"),
    ('{"orderId":"1001","productId":"100","orderValue":null,"orderTs":1000}', "null_field"),
    ('{"orderId":"1001","productId":"100","orderValue":"5.50","orderTs":1000}', "bad_type"),
    ('{"orderId":1001,"productId":"100","orderValue":5.50,"orderTs":1000}', "bad_type"),
    ('{"orderId":"1001","productId":"100","orderValue":5.50,"orderTs":1000.5}', "bad_type"),
    ('{bad', "malformed"),
    ('[1,2]', "malformed"),
    ('null', "malformed"),
    ('', "malformed"),
    (None, "malformed"),
]


def raw_records(spark, topic, values, copies=1):
    rows = [(topic, 0, i, TS, None, v) for i, v in enumerate(values) for _ in range(copies)]
    return spark.createDataFrame(rows, RAW_DDL)


def test_order_reasons(spark):
    raw = raw_records(spark, "orders", [v for v, _ in ORDER_CASES], copies=2)
    reasons = {r.src_offset: r.reason for r in S.quarantine(raw).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(ORDER_CASES) if reason}
    assert reasons == expected
    decoded = {r.src_offset: r for r in S.decode_orders(raw).collect()}
    assert sorted(decoded) == [0, 1, 2]
    assert decoded[1].orderValue == Decimal("1.01") and decoded[1].orderId is None
    assert decoded[2].productId == "café" and decoded[2].orderValue == Decimal("55.00")


def test_repairable_records_are_recovered(spark):
    # Record values are made up for the test.
    order = '{"orderId":%s,"productId":"100","orderValue":%s,"orderTs":%s%s}'
    values = [order % case for case in [
        ('"1"', '"5.505"', "1000", ""), ("null", "5", '"1000"', ',"x":{"y":[1]}'), ('"a\\"茶"', '"1e2"', "7", ',"OrderTs":8'),
        ('"1"', '" 5"', "1000", ""), ('"1"', "5", '"1000.0"', ""), ('"1"', "5", '"1000\\n"', ""), ("1", '"5"', "1000", ""),
        ('"1"', '"05"', "1000", ""), ('"1"', "null", "1000", ',"x":1')]]
    values += ['{"orderValue":5,"productId":"100","orderTs":"-3"}', '{"productId":"100","orderValue":5,"x":1}', "{bad", None]
    rejected = S.quarantine(raw_records(spark, "orders", values))
    assert rejected.count() == len(values)
    found = {r.src_offset: (r.reason, r.value) for r in S.recovered(rejected).collect()}
    assert found == {
        0: ("bad_type", order % ('"1"', "5.51", "1000", "")), 1: ("unknown_field", order % ("null", "5.00", "1000", "")),
        2: ("unknown_field", order % ('"a\\"茶"', "100.00", "7", "")), 9: ("bad_type", order % ("null", "5.00", "-3", ""))}


def test_strict_mode_fails(spark):
    raw = raw_records(spark, "orders", [ORDER_CASES[0][0], "{bad"])
    with pytest.raises(Exception, match="invalid orders record"):
        S.decode_orders(raw, strict=True).collect()
    assert S.decode_orders(raw_records(spark, "orders", [ORDER_CASES[0][0]]), strict=True).count() == 1


def test_redelivery_counts(spark):
    raw = raw_records(spark, "products", ['{"productId":"1","productTs":5}', '{"productId":"1","productTs":5}'],
                      copies=3)
    rows = S.redelivery_counts(raw).collect()
    assert sorted((r.src_offset, r.copies) for r in rows) == [(0, 3), (1, 3)]


def test_encode_round_trip(spark):
    # Names and ids below are made up for the test.
    enriched = spark.createDataFrame([
        (1, "1001", "100", 'Kettle "Pro"\t茶碗 ' + "x" * 1500, Decimal("10.00"), 1000, 500),
        (2, None, "100", None, Decimal("-0.50"), None, None),
    ], "seq bigint, orderId string, productId string, productName string, orderValue decimal(18,2), "
       "orderTs bigint, productTs bigint")
    encoded = {r.seq: r.value for r in encode_enriched(enriched).collect()}
    assert encoded[2] == ('{"orderId":null,"productId":"100","productName":null,"orderValue":-0.50,'
                          '"orderTs":null,"productTs":null}')
    assert "茶碗" in encoded[1]
    raw = spark.createDataFrame([("orders-with-products", 0, s, TS, None, v) for s, v in encoded.items()], RAW_DDL)
    back = {r.src_offset: r for r in S.decode_topic(raw, S.ENRICHED_SPEC).collect()}
    original = {r.seq: r for r in enriched.collect()}
    assert back[1].productName == original[1].productName and back[1].orderValue == Decimal("10.00")
    orders = enriched.select("seq", "orderId", "productId", "orderValue", "orderTs")
    assert encode_orders(orders).where("seq = 1").first().value == (
        '{"orderId":"1001","productId":"100","orderValue":10.00,"orderTs":1000}')
    texts = {r.seq: r.text for r in record_texts(orders, "Orders").collect()}
    assert texts[2] == "Orders{orderId='null', productId='100', orderValue='-0.50', orderTs='null'}"


def test_topics_decoded_together_give_the_rows_of_each(spark, small_tables):
    records = S.distinct_records(spark.read.parquet(f"{small_tables}/topic_messages.parquet"))
    together = S.decode_together(records, S.ORDERS_SPEC, S.PRODUCTS_SPEC)
    for spec in (S.ORDERS_SPEC, S.PRODUCTS_SPEC):
        alone = S.decode_topic(records, spec, deduplicate=False)
        own = together.where(F.col("topic") == spec.topic).select(*alone.columns)
        assert sorted(map(str, own.collect())) == sorted(map(str, alone.collect()))
