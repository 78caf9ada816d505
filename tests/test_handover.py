"""A backfill followed by the live join, and once-only reading of repeated records."""

import datetime as dt

import pytest

from orderlog.plans import handover, topic_jobs
from orderlog.session import stateful_queries
from orderlog.sources import tables, topics
from orderlog.streaming import once, replay


@pytest.mark.parametrize("at", [dt.datetime(2000, 1, 1), dt.datetime(2025, 6, 2, 9, 30), dt.datetime(2100, 1, 1)])
def test_handover_at_any_time_enriches_alike(spark, small_tables, at):
    got = handover.backfill_then_live_job(spark, small_tables, at.replace(tzinfo=dt.timezone.utc), batches=1).collect()
    whole = topic_jobs.join_products_job(spark, small_tables).collect()
    assert sorted((r.src_partition, r.src_offset, r.value) for r in got) == sorted((r.src_partition, r.src_offset, r.value) for r in whole)
    assert {r.phase for r in got} == {2000: {"live"}, 2025: {"history", "live"}, 2100: {"history"}}[at.year]


def test_live_quarantine_remembers_only_invalid_records(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "new_run_folder", lambda spark, purpose: f"{tmp_path}/{purpose}")
    handover.backfill_then_live_job(spark, small_tables, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), batches=1)
    with stateful_queries(spark):
        remembered = spark.read.format("statestore").load(f"{tmp_path}/live-join/checkpoint/quarantine").count()
    raw = tables.topic_messages(spark, small_tables).where("topic IN ('orders', 'products')")
    assert remembered == topics.quarantine(raw).count() > 0


def test_repeated_records_count_once(spark, tmp_path):
    """Three deliveries that overlap, out of order, with one gap in the positions."""
    deliveries = [range(0, 600), [*range(599, 300, -1), *range(700, 900), *range(700, 710)], range(550, 1000)]
    schema = "part int, at long, value string"

    def first():
        return once.first_deliveries(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), "at", "part", lanes=4)

    with stateful_queries(spark):
        for positions in deliveries:
            rows = [(p, at, f"{p} {at}") for at in positions for p in (0, 1) if p == 0 or at != 40]
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/in")
            query = (first().writeStream.format("parquet").option("path", f"{tmp_path}/out")
                     .option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start())
            query.awaitTermination()
        state = spark.read.format("statestore").option("path", f"{tmp_path}/ck").option("stateVarName", "seen").load()
        held = {(r.key.part, r.key.lane): len(r.value.starts) // 8 for r in state.collect()}
    got = [(r.part, r.at) for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert sorted(got) == [(p, at) for p in (0, 1) for at in range(1000) if (p, at) != (1, 40)]
    # One interval for each lane without a gap, two where a position is missing.
    assert held == {(p, lane): 2 if (p, lane) == (1, 0) else 1 for p in (0, 1) for lane in range(4)}
