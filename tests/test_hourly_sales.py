"""The hourly job over a topic that grows between its runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlog.plans import hourly_sales
from orderlog.sources.ledger import RunLedger, offset_intervals


def taken_offsets(root, spark):
    taken = RunLedger(spark, root, hourly_sales.SALES_SCHEMA).taken()
    return taken.agg(F.sum(F.col("lastOffset") - F.col("firstOffset") + 1)).first()[0]


# Made-up records: copies, a late order, a bad record, and two that share hour 1.
RECORDS = [
    (0, 0, 0.1, "a", 100), (0, 0, 0.1, "a", 100), (0, 1, 0.9, "b", 3_600_000),
    (0, 2, 1.1, "a", 200), (1, 0, 1.2, None, 0), (0, 3, 1.9, "a", 3_700_000), (1, 1, 2.5, "a", -1),
]


def topic_folder(spark, records):
    folder = tempfile.mkdtemp(prefix="orderlog-hours-")
    rows = [("orders-with-products", part, offset, dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc), None,
             "not json" if product is None else
             f'{{"orderId":"o","productId":"{product}","productName":"n","orderValue":1.5,"orderTs":{ts},"productTs":1}}')
            for part, offset, hour, product, ts in records]
    schema = "topic string, src_partition int, src_offset bigint, record_ts timestamp, msg_key string, value string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "topic_messages.parquet"))
    return folder


def sold(frame):
    rows = frame.select("productId", "hourStart", "orderCount", F.unix_seconds("firstRun"), F.unix_seconds("lastRun"), "runs")
    return {(r[0], r[1]): (r[2], r[3] // 3600, r[4] // 3600, r[5]) for r in rows.collect()}


WHOLE = {("a", 0): (2, 0, 1, 2), ("b", 3_600_000): (1, 0, 0, 1), ("a", 3_600_000): (1, 1, 1, 1),
         ("a", -3_600_000): (1, 2, 2, 1)}


def test_late_orders_correct_their_own_hour(spark):
    root = tempfile.mkdtemp(prefix="orderlog-sales-")
    assert sold(hourly_sales.hourly_sales_job(spark, topic_folder(spark, RECORDS), root)) == WHOLE
    quarantine = RunLedger(spark, root, hourly_sales.SALES_SCHEMA).rows("quarantine")
    assert [(r.src_partition, r.src_offset, r.reason) for r in quarantine.collect()] == [(1, 0, "malformed")]


def test_a_grown_topic_adds_only_its_new_records(spark):
    """The topic grows in the middle of hour 1, and brings a copy of a record from hour 0."""
    root = tempfile.mkdtemp(prefix="orderlog-sales-")
    hourly_sales.hourly_sales_job(spark, topic_folder(spark, RECORDS[:4]), root)
    assert taken_offsets(root, spark) == 3
    grown = topic_folder(spark, RECORDS + RECORDS[:1])
    assert sold(hourly_sales.hourly_sales_job(spark, grown, root)) == WHOLE
    assert taken_offsets(root, spark) == 6
    runs = os.listdir(f"{root}/taken")
    start = dt.datetime.fromtimestamp(0, dt.timezone.utc)
    assert sold(hourly_sales.hourly_sales_job(spark, grown, root, since=start)) == WHOLE
    assert os.listdir(f"{root}/taken") == runs


def test_records_that_land_after_later_hours_are_added_on_request(spark):
    root = tempfile.mkdtemp(prefix="orderlog-sales-")
    hourly_sales.hourly_sales_job(spark, topic_folder(spark, RECORDS[:2] + RECORDS[3:]), root)
    whole = topic_folder(spark, RECORDS)
    assert ("b", 3_600_000) not in sold(hourly_sales.hourly_sales_job(spark, whole, root))
    start = dt.datetime.fromtimestamp(0, dt.timezone.utc)
    assert sold(hourly_sales.hourly_sales_job(spark, whole, root, since=start)) == WHOLE


def test_a_run_stopped_before_its_position_is_saved_does_not_count(spark, monkeypatch):
    root, folder = tempfile.mkdtemp(prefix="orderlog-sales-"), topic_folder(spark, RECORDS)

    def stopped(records):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("orderlog.sources.ledger.offset_intervals", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            hourly_sales.hourly_sales_job(spark, folder, root)
    assert os.listdir(f"{root}/rows")
    assert sold(hourly_sales.hourly_sales_job(spark, folder, root)) == WHOLE


def test_intervals_are_cut_at_gaps_and_blocks(spark):
    offsets = [0, 1, 2, 5, 4095, 4096, 4097]
    records = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, src_partition int, src_offset bigint")
    got = sorted((r.firstOffset, r.lastOffset) for r in offset_intervals(records).collect())
    assert got == [(0, 2), (5, 5), (4095, 4095), (4096, 4097)]
