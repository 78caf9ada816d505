"""Streaming and batch-by-batch queries end with exactly the rows DuckDB computes from the same tables.

Each of these replays the stored log as micro-batches with a stop and restart
between batches, so equality also shows that state, progress and sinks survive
restarts.
"""

import os

import pytest

from orderlog.plans import incremental, stream_jobs, stream_queries
from orderlog.plans.compare import diff

CASES = [(name, module, sql) for module in (stream_queries, stream_jobs, incremental)
         for name, sql in module.ORACLE_SQL.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_query_matches_reference_sql(spark, data_root, scale, name, module, sql):
    tables = os.path.join(data_root, scale)
    problem = diff(getattr(module, name)(spark, tables), tables, sql)
    assert problem is None, problem
