"""The live jobs over landing folders: enrichment, aggregate and top-products, run until caught up."""

import os
import tempfile

from pyspark.sql import functions as F

from orderlog import jobs
from orderlog.plans import topic_jobs
from orderlog.session import STATE_STORE
from orderlog.sources import tables as T
from orderlog.sources import transport as X
from orderlog.sources.encode import record_texts


def _finish(queries):
    for q in queries:
        q.awaitTermination()


def test_aggregate_job_prints_every_row(spark, small_tables, capsys):
    folder = tempfile.mkdtemp(prefix="orderlog-console-")
    T.topic_messages(spark, small_tables).where("topic = 'orders-with-products'").write.parquet(f"{folder}/in")
    before = spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)  # a session that was not built for stateful queries
    try:
        _finish(jobs.aggregate_orders_job(spark, f"{folder}/printed", X.FILES, source=f"{folder}/in", max_per_trigger=1, available_now=True))
    finally:
        spark.conf.set(STATE_STORE, before)
    printed = capsys.readouterr().out.splitlines()
    _finish(jobs.aggregate_orders_job(spark, f"{folder}/stored", X.FILES, source=f"{folder}/in", target=f"{folder}/out", max_per_trigger=1, available_now=True))
    totals = record_texts(spark.read.parquet(f"{folder}/out/running_totals"), "OrdersStatistics", ())
    late = record_texts(spark.read.parquet(f"{folder}/out/late_orders"), "OrdersWithProducts", ())
    assert sorted(printed) == sorted(r.text for r in totals.union(late).collect())
    assert any(line.startswith("OrdersStatistics{") for line in printed)


def test_jobs_over_landing_folders(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="orderlog-jobs-")
    landing, enriched_dir, reports = (os.path.join(folder, n) for n in ("landing", "enriched", "reports"))
    raw = T.topic_messages(spark, small_tables)
    raw.where(F.col("topic").isin("orders", "products")).write.parquet(landing)

    _finish(jobs.join_products_job(spark, os.path.join(folder, "ck-join"), X.FILES, source=landing,
                                   target=enriched_dir, available_now=True,
                                   quarantine=os.path.join(folder, "quarantine")))
    rejected = spark.read.parquet(os.path.join(folder, "quarantine"))
    left_out = topic_jobs.quarantine_bad_messages(spark, small_tables).where("topic <> 'orders-with-products'")
    assert sorted(map(str, rejected.collect())) == sorted(map(str, left_out.select(*rejected.columns).collect()))
    published = X.read_topics(spark, ["orders-with-products"], X.FILES, folder=enriched_dir).select(
        "src_partition", "src_offset", "value")
    expected = topic_jobs.join_products_job(spark, small_tables)
    assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0

    _finish(jobs.aggregate_orders_job(spark, os.path.join(folder, "ck-agg"), X.FILES, source=enriched_dir,
                                      target=reports, available_now=True))
    totals = spark.read.parquet(os.path.join(reports, "running_totals"))
    valid = published.count()
    assert totals.count() > 0
    last = totals.groupBy("productId").agg(F.max("orderCount").alias("n"))
    assert last.agg(F.sum("n")).first()[0] <= valid
    steps = totals.selectExpr("productId", "windowEnd", "orderCount",
                              "lag(orderCount) over (partition by productId order by windowEnd) as before")
    assert steps.where("before is not null and orderCount < before").count() == 0

    _finish(jobs.top_products_job(spark, os.path.join(folder, "ck-top"), X.FILES, source=enriched_dir,
                                  target=reports, available_now=True))
    top = spark.read.parquet(os.path.join(reports, "top_report"))
    assert top.count() > 0
    assert top.where(~F.col("report").startswith("WindowEnd: ")).count() == 0
    assert top.groupBy("windowEnd").count().where("count > 1").count() == 0
