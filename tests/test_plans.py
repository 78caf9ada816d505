"""Plan shape: no Python in table queries, no cartesian products, scans prune columns."""

import os
import re

import pytest

from orderlog.plans import log_queries, topic_jobs

PLANNED = [(n, log_queries) for n in log_queries.ORACLE_SQL] + [(n, topic_jobs) for n in topic_jobs.ORACLE_SQL]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,module", PLANNED, ids=[p[0] for p in PLANNED])
def test_no_python_or_cartesian(spark, small_tables, name, module):
    plan = plan_text(getattr(module, name)(spark, small_tables))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_topic_job_plans_stay_native(spark, small_tables):
    raw = topic_jobs.T.topic_messages(spark, small_tables)
    marked = topic_jobs.marked_enriched_records(raw)
    for df in (topic_jobs.enriched_records(raw), topic_jobs.aggregate_running_totals(marked)):
        plan = plan_text(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan, forbidden


def test_scan_reads_only_needed_columns(spark, small_tables):
    df = log_queries.late_rate_by_product(spark, small_tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "productName" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_facts_window_is_partitioned(spark, small_tables):
    """Only the small table of blocks is windowed without a partition key; the facts are windowed per bucket."""
    plan = plan_text(log_queries.late_orders(spark, small_tables))
    windows = [line for line in plan.splitlines() if line.strip(" :+-").startswith("Window ")]
    assert windows
    for line in windows:
        if "max(_scan_block_max#" not in line:
            assert re.search(r"windowspecdefinition\(_scan_(bucket|block)#\d+L, ", line), line
