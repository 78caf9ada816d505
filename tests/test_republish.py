"""Published orders after quarantined records were repaired."""

import datetime as dt
import json
import os
import tempfile

from orderlog.plans import republish, topic_jobs

# Made-up records; quoted times are faults that can be repaired, a missing time is not.
ORDER = {"orderId": "o", "productId": "p", "orderValue": 2.5, "orderTs": 5}
VERSION = {"productId": "p", "productName": "first", "productTs": 1}
LOG = [
    ("orders", 0, ORDER | {"productId": "q"}),
    ("orders", 1, ORDER),
    ("products", 0, VERSION),
    ("orders", 2, ORDER),
    ("products", 1, VERSION | {"productName": "second", "productTs": "2"}),
    ("orders", 3, ORDER),
    ("orders", 4, ORDER | {"orderTs": "6"}),
    ("products", 2, {"productId": "q", "productName": "only", "productTs": "3"}),
    ("orders", 5, {"productId": "p", "orderValue": 1}),
    ("products", 3, {"productId": "r", "productName": "untouched", "productTs": 1}),
    ("orders", 6, ORDER | {"productId": "r"}),
]


def topic_folder(spark, log):
    folder = tempfile.mkdtemp(prefix="orderlog-published-")
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(topic, 0, offset, start + dt.timedelta(seconds=i), None, json.dumps(value))
            for i, (topic, offset, value) in enumerate(log)]
    schema = "topic string, src_partition int, src_offset bigint, record_ts timestamp, msg_key string, value string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "topic_messages.parquet"))
    return folder


def names(published, column="value"):
    return {r.src_offset: json.loads(r[column])["productName"] for r in published.collect()}


def test_repaired_records_count_from_where_they_landed(spark):
    out = tempfile.mkdtemp(prefix="orderlog-corrected-")
    corrections = republish.correct_published_orders_job(spark, topic_folder(spark, LOG), out)
    assert {r.src_offset: r.change for r in corrections.collect()} == {0: "added", 3: "changed", 4: "added"}
    assert names(corrections, "newValue") == {0: "only", 3: "second", 4: "second"}

    corrected = spark.read.parquet(f"{out}/orders-with-products")
    repaired = [(topic, offset, {k: int(v) if k.endswith("Ts") else v for k, v in value.items()})
                for topic, offset, value in LOG]
    clean = topic_jobs.join_products_job(spark, topic_folder(spark, repaired))
    assert sorted(corrected.collect()) == sorted(clean.collect())
    assert sorted(republish.apply_corrections(corrected, corrections).collect()) == sorted(corrected.collect())
    assert [(r.topic, r.src_offset) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("orders", 5)]


def test_nothing_to_correct_after_the_corrections(spark):
    tables, out = topic_folder(spark, LOG), tempfile.mkdtemp(prefix="orderlog-corrected-")
    republish.correct_published_orders_job(spark, tables, f"{out}/first")
    again = republish.correct_published_orders_job(spark, tables, f"{out}/second", f"{out}/first/orders-with-products")
    assert again.isEmpty()
