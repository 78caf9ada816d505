"""Sketch-based estimates stay within their error bounds of the exact counts."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlog.operators import ranking as R
from orderlog.plans import log_queries


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_approx_top_products_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = defaultdict(dict)
    for r in log_queries.sliding_stats(spark, tables).collect():
        exact[r.windowEnd][r.productId] = r.orderCount
    est = defaultdict(list)
    for r in log_queries.approx_top_products(spark, tables).collect():
        est[r.windowEnd].append((r.rank, r.productId, r.estCount))
    assert set(est) == set(exact)
    for end, counts in exact.items():
        rows = sorted(est[end])
        n_rows = sum(counts.values())
        e = 0.001 * n_rows
        assert [r[0] for r in rows] == list(range(1, min(3, len(counts)) + 1))
        for _, product, estimate in rows:
            assert abs(estimate - counts[product]) <= e
        ordered = [r[2] for r in rows]
        assert ordered == sorted(ordered, reverse=True)
        if len(counts) >= 3:
            third = sorted(counts.values(), reverse=True)[2]
            must = {p for p, c in counts.items() if c > third + 2 * e}
            assert must <= {r[1] for r in rows}


def test_approx_top_products_with_many_products(spark):
    # Made-up window with thousands of equally rare products and two frequent ones.
    rows = [(i, str(i % 5000), 1000 + i % 50_000) for i in range(60_000)]
    rows += [(60_000 + i, "hot", 1000 + i) for i in range(900)]
    rows += [(70_000 + i, "warm", 1000 + i) for i in range(600)]
    marked = spark.createDataFrame(rows, "seq long, productId string, orderTs long").withColumn(
        "maxSeen", F.lit(None).cast("long"))
    got = R.approx_top_products(marked, 3, size=60_000, slide=60_000).where("windowEnd = 60000").collect()
    assert [(r.rank, r.productId, r.estCount) for r in got][:2] == [(1, "hot", 900), (2, "warm", 600)]
    assert (got[2].rank, got[2].productId) == (3, "0")


def test_approx_top_products_of_a_flat_window(spark):
    # Made-up window in which every product was ordered once.
    rows = [(i, str(i), 1000) for i in range(20_000)]
    marked = spark.createDataFrame(rows, "seq long, productId string, orderTs long").withColumn("maxSeen", F.lit(None).cast("long"))
    got = R.approx_top_products(marked, 3, size=60_000, slide=60_000).collect()
    assert [(r.rank, r.productId, r.estCount) for r in sorted(got)] == [(1, "0", 1), (2, "1", 1), (3, "10", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_approx_active_products_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {r.windowEnd: (r.windowStart, r.n) for r in log_queries.tumbling_stats(spark, tables)
             .groupBy("windowStart", "windowEnd").agg(F.count("*").alias("n")).collect()}
    got = {r.windowEnd: (r.windowStart, r.activeProducts)
           for r in log_queries.approx_active_products(spark, tables).collect()}
    assert set(got) == set(exact)
    for end, (start, n) in exact.items():
        assert got[end][0] == start
        if n < 100:
            assert got[end][1] == n
        else:
            assert abs(got[end][1] - n) <= 0.05 * n


def test_approx_active_products_beyond_exact_range(spark):
    # Made-up window with many distinct products, each ordered twice.
    rows = [(i, str(i // 2), 5_000) for i in range(40_000)]
    marked = spark.createDataFrame(rows, "seq long, productId string, orderTs long").withColumn(
        "maxSeen", F.lit(None).cast("long"))
    (row,) = R.approx_active_products(marked).collect()
    assert abs(row.activeProducts - 20_000) <= 0.05 * 20_000
