"""What the batch jobs write, read back, and exact percentiles."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlog import jobs
from orderlog.operators import quantiles
from orderlog.plans import log_queries, report_jobs, topic_jobs
from orderlog.sources import transport as X
from orderlog.streaming.sinks import late_report_batches


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_raw_topics_to_reports(spark, small_tables):
    out = tempfile.mkdtemp(prefix="orderlog-reports-")
    outcomes = report_jobs.orders_to_reports_job(spark, small_tables, out).cache()
    position = ["src_partition", "src_offset"]

    def written(name):
        return spark.read.parquet(os.path.join(out, name))

    assert same_rows(written("orders-with-products"), topic_jobs.join_products_job(spark, small_tables))
    assert same_rows(written("late_orders").select(*position), outcomes.where("late").select(*position))
    assert same_rows(written("pending").select(*position), outcomes.where("outcome = 'pending'").select(*position))
    rejected = topic_jobs.quarantine_bad_messages(spark, small_tables).where("topic <> 'orders-with-products'")
    assert same_rows(written("quarantine"), rejected)
    last = written("running_totals").groupBy("productId").agg(F.max("orderCount").alias("n"))
    assert last.agg(F.sum("n")).first()[0] == outcomes.where("counted").count()
    assert written("top_report").where(~F.col("report").startswith("WindowEnd: ")).isEmpty()


def test_stored_log_to_reports(spark, small_tables):
    out = tempfile.mkdtemp(prefix="orderlog-reports-")
    report_jobs.end_to_end_orders(spark, small_tables, out)
    late = spark.read.parquet(os.path.join(out, "late_orders"))
    expected = log_queries.enrich_then_late_orders(spark, small_tables)
    assert same_rows(late.select("seq", "watermark"), expected)
    assert same_rows(spark.read.parquet(os.path.join(out, "pending")), log_queries.pending_orders(spark, small_tables))


def test_late_report_and_text_report_are_written(spark, small_tables):
    out = tempfile.mkdtemp(prefix="orderlog-jobs-")
    topic_jobs.aggregate_orders_job(spark, small_tables, f"{out}/aggregate")
    marked = topic_jobs.marked_enriched_records(topic_jobs.T.topic_messages(spark, small_tables))
    assert same_rows(spark.read.parquet(f"{out}/aggregate/late_orders"), topic_jobs.aggregate_late_report(marked))
    reports = topic_jobs.top_products_job(spark, small_tables, f"{out}/top")
    text = spark.read.text(f"{out}/top/text")
    assert text.where(F.col("value").startswith("WindowEnd: ")).count() == reports.count()


def test_recovered_and_remaining_records_are_the_quarantine(spark, small_tables):
    out = tempfile.mkdtemp(prefix="orderlog-recovered-")
    recovered = topic_jobs.recover_quarantined_messages(spark, small_tables, out)
    position = ["topic", "src_partition", "src_offset", "reason"]
    remaining = spark.read.parquet(f"{out}/quarantine")
    rejected = topic_jobs.quarantine_bad_messages(spark, small_tables)
    assert same_rows(recovered.select(*position).union(remaining.select(*position)), rejected.select(*position))
    assert topic_jobs.S.quarantine(recovered).isEmpty()


@pytest.mark.parametrize("bin_size", [1, 7, 1 << 20])
def test_percentiles_are_exact(spark, monkeypatch, bin_size):
    monkeypatch.setattr(quantiles, "BIN", bin_size)
    values = {"one": [5], "few": [3, 1, 2, 2], "many": [(i * 37) % 101 for i in range(200)]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v bigint")
    names = {"p50": 50, "p95": 95, "p99": 99, "p100": 100}
    got = {r.k: r.asDict() for r in quantiles.percentiles(df, "k", "v", names).collect()}
    for key, vs in values.items():
        for name, p in names.items():
            assert got[key][name] == sorted(vs)[-(-len(vs) * p // 100) - 1], (key, name)


def test_lines_are_printed_whole(spark, capsys):
    # Invented lines: more than Spark's own printing shows by default, one of them long.
    texts = ["x" * 5000, *(f"line {i}" for i in range(3000))]
    X.print_lines(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    assert capsys.readouterr().out.splitlines() == texts


def test_top_job_prints_its_reports(spark, small_tables, capsys):
    folder = tempfile.mkdtemp(prefix="orderlog-console-")
    messages = topic_jobs.T.topic_messages(spark, small_tables)
    messages.where("topic = 'orders-with-products'").write.parquet(f"{folder}/landing")
    for query in jobs.top_products_job(spark, f"{folder}/checkpoint", X.FILES, source=f"{folder}/landing", available_now=True):
        query.awaitTermination()
    written = jobs.top_products_job(spark, f"{folder}/checkpoint2", X.FILES, source=f"{folder}/landing",
                                    target=f"{folder}/reports", available_now=True)
    for query in written:
        query.awaitTermination()
    reports = spark.read.parquet(f"{folder}/reports/top_report")
    assert capsys.readouterr().out.count("WindowEnd: ") == reports.count() > 0


def test_kafka_records_name_their_source(spark):
    records = spark.createDataFrame([(7, "{}")], "seq bigint, value string")
    row = X.published_columns(records, "seq").first()
    assert row.value == "{}" and [(h.key, bytes(h.value)) for h in row.headers] == [("position", b"7")]


def test_late_report_needs_the_previous_maximum(spark):
    """Invented orders: batch 1 judges by batch 0, and a lost maximum is an error, not an empty report."""
    folder = tempfile.mkdtemp(prefix="orderlog-late-")
    write = late_report_batches(spark, folder)

    def orders(*times):
        return spark.createDataFrame([("p", 1, t) for t in times], "productId string, orderValue int, orderTs bigint")

    write(orders(100, 50), 0)
    write(orders(98, 99, 70), 1)
    write(orders(98, 99), 2)
    late = spark.read.parquet(folder)
    assert sorted((r.batch_id, r.orderTs, r.watermark) for r in late.collect()) == [(1, 70, 99), (1, 98, 99), (2, 98, 99)]
    with pytest.raises(RuntimeError):
        write(orders(1), 4)


def test_lines_reach_the_console_many_at_a_time(spark, capsys, monkeypatch):
    fetched = []
    texts = spark.range(0, 20_000, 1, 2).selectExpr("IF(id = 7, NULL, concat('é ', id)) AS text")
    rows = type(texts).toLocalIterator

    def counted(df, *args, **kwargs):
        for row in rows(df, *args, **kwargs):
            fetched.append(row)
            yield row

    monkeypatch.setattr(type(texts), "toLocalIterator", counted)
    X.print_lines(texts, "text")
    assert capsys.readouterr().out.splitlines() == ["None" if i == 7 else f"é {i}" for i in range(20_000)]
    assert len(fetched) <= 20
