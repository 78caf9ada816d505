"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from orderlog.plans import (corrections, handover, hourly_sales, log_queries, monitoring, report_jobs, republish,
                            topic_jobs)
from orderlog.plans.compare import diff

CASES = [(name, module, sql) for module in (log_queries, topic_jobs, monitoring, report_jobs, corrections, handover,
                                           hourly_sales, republish)
         for name, sql in module.ORACLE_SQL.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, name, module, sql):
    tables = os.path.join(data_root, scale)
    problem = diff(getattr(module, name)(spark, tables), tables, sql)
    assert problem is None, problem
