"""Small hand-built logs covering each branch and boundary of the order-stream rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.operators import lateness as L
from orderlog.operators import ranking as R
from orderlog.operators import windows as W

ORDER_DDL = "seq bigint, orderId string, productId string, orderValue decimal(18,2), orderTs bigint"
VERSION_DDL = "seq bigint, productId string, productName string, productTs bigint"
ENRICHED_DDL = ("seq bigint, orderId string, productId string, productName string, orderValue decimal(18,2), "
                "orderTs bigint, productTs bigint")


def D(text):
    return Decimal(text)


def enrichment_log(spark):
    orders = spark.createDataFrame([
        (1, "1001", "100", D("10.00"), 1000),   # waits for its product
        (2, "1001", "100", D("10.00"), 1000),   # exact duplicate, kept
        (3, "1002", "101", D("5.50"), 2000),    # product never arrives
        (7, "1003", "100", D("1.25"), 3000),    # joins at once
        (9, "1004", "100", D("2.00"), 4000),    # gets a version dated after it
        (11, None, "100", D("3.00"), 5000),     # null order id is copied through
        (12, "1005", None, D("3.00"), 5000),    # no product id: ignored
        (13, "1006", "100 ", D("3.00"), 5000),  # padded id matches nothing
    ], ORDER_DDL)
    versions = spark.createDataFrame([
        (4, "100", "apple", 500),       # flushes 1 and 2
        (5, "100", "stale", 400),       # ignored
        (6, "100", "same-ts", 500),     # ignored
        (8, "100", "apple-v2", 9000),   # replaces, emits nothing
        (10, "102", "unused", 100),     # no orders
        (14, "100", "late-null", None),  # no version time: ignored
    ], VERSION_DDL)
    return orders, versions


def test_enrichment_golden(spark):
    orders, versions = enrichment_log(spark)
    got = {r.seq: r for r in E.enrich_orders(orders, versions, width=4).collect()}
    assert sorted(got) == [1, 2, 7, 9, 11]
    assert (got[1].productName, got[1].productTs) == ("apple", 500)
    assert (got[2].productName, got[2].productTs) == ("apple", 500)
    assert (got[7].productName, got[7].productTs) == ("apple", 500)
    assert (got[9].productName, got[9].productTs) == ("apple-v2", 9000)
    assert got[11].orderId is None and got[11].productName == "apple-v2"


def test_enrichment_emit_order_and_pending(spark):
    orders, versions = enrichment_log(spark)
    emit = {r.seq: r.emitSeq for r in E.enrich_orders_ordered(orders, versions, width=3).collect()}
    assert emit == {1: 4, 2: 4, 7: 7, 9: 9, 11: 11}
    pending = sorted(r.seq for r in E.pending_orders(orders, versions).collect())
    assert pending == [3, 13]
    waited = {r.seq: (r.releaseSeq, r.productName) for r in E.waited_orders(orders, versions, width=2).collect()}
    assert waited == {1: (4, "apple"), 2: (4, "apple")}


def test_versions_golden(spark):
    _, versions = enrichment_log(spark)
    latest = {r.productId: (r.seq, r.productName) for r in E.latest_products(versions).collect()}
    assert latest == {"100": (8, "apple-v2"), "102": (10, "unused")}
    ignored = {r.seq: (r.reason, r.heldSeq, r.heldTs) for r in E.ignored_product_versions(versions, width=2).collect()}
    assert ignored == {5: ("stale", 4, 500), 6: ("tied", 4, 500)}
    ranges = sorted((r.productId, r.fromSeq, r.toSeq) for r in E.product_validity_ranges(versions, width=2).collect())
    assert ranges == [("100", 4, 8), ("100", 8, None), ("102", 10, None)]


def test_reconciliation_laws(spark):
    orders, versions = enrichment_log(spark)
    rows = {r.productId: r for r in E.enrichment_reconciliation(orders, versions, width=5).collect()}
    assert rows["100"].ordersIn == 5 and rows["100"].enrichedAfterWait == 2 and rows["100"].enrichedOnArrival == 3
    assert rows["100"].versions == 4 and rows["100"].versionsIgnored == 2
    assert rows["101"].pending == 1 and rows["100 "].pending == 1
    for r in rows.values():
        assert r.ordersIn == r.enrichedOnArrival + r.enrichedAfterWait + r.pending
        assert r.pending == 0 or r.versions == 0


def lateness_log(spark):
    return spark.createDataFrame([
        (1, "o1", "100", "apple", D("1.00"), 30000, 1),
        (2, "o2", "100", "apple", D("2.00"), 29999, 1),     # equals the watermark: on time
        (3, "o3", "100", "apple", D("4.00"), 29998, 1),     # late, still counted
        (4, "o4", "101", "pear", D("8.00"), 60000, 1),      # closes the first window
        (5, "o5", "100", "apple", D("16.00"), 59999, 1),    # dropped without being reported
        (6, "o6", "100", "apple", D("32.00"), 5000, 1),     # late and dropped
        (7, "o7", "100", "apple-v2", D("64.00"), 180000, 1),  # rename is ignored by totals
        (8, "o8", "100", "apple", None, 1, 1),              # no value: ignored everywhere
    ], ENRICHED_DDL)


def test_lateness_golden(spark):
    marked = L.with_watermark(L.valid_orders(lateness_log(spark)), width=2)
    late = sorted(r.seq for r in L.late_orders(marked).collect())
    assert late == [3, 6]
    drops = {r.seq: r.reportedLate for r in L.closed_window_drops(marked).collect()}
    assert drops == {5: False, 6: True}
    trace = {r.seq: (r.maxSeen, r.watermark) for r in marked.collect()}
    assert trace[1] == (None, None) and trace[2] == (30000, 29999) and trace[7] == (60000, 59999)


def test_running_totals_golden(spark):
    marked = L.with_watermark(L.valid_orders(lateness_log(spark)), width=3)
    totals = sorted((r.productId, r.windowEnd, r.productName, r.orderCount, r.orderValue)
                    for r in W.running_totals(W.window_stats(marked)).collect())
    assert totals == [("100", 60000, "apple", 3, D("7.00")),
                      ("100", 240000, "apple", 4, D("71.00")),
                      ("101", 120000, "pear", 1, D("8.00"))]
    last = {r.productId: (r.orderCount, r.lastWindowEnd) for r in
            W.latest_totals(W.running_totals(W.window_stats(marked))).collect()}
    assert last == {"100": (4, 240000), "101": (1, 120000)}


def sliding_log(spark):
    return spark.createDataFrame([
        (1, "a", "100", "n", D("1.00"), 1000, 1),     # first window starts before the epoch
        (2, "b", "101", "n", D("2.00"), 2000, 1),
        (3, "c", "101", "n", D("3.00"), 3000, 1),
        (4, "d", "102", "n", D("4.00"), 31000, 1),    # closes the window ending at 30000
        (5, "e", "103", "n", D("99.00"), 32000, 1),   # a high value does not affect rank
        (6, "f", "100", "n", D("5.00"), 29000, 1),    # misses window 30000, counts in 60000
    ], ENRICHED_DDL)


def test_sliding_top_golden(spark):
    marked = L.with_watermark(L.valid_orders(sliding_log(spark)), width=2)
    stats = W.window_stats(marked, 60000, 30000, with_name=False)
    top = R.top_products(stats, 3)
    got = {}
    for r in top.collect():
        got.setdefault(r.windowEnd, []).append((r.rank, r.productId, r.orderCount, r.orderValue))
    assert got == {
        30000: [(1, "101", 2, D("5.00")), (2, "100", 1, D("1.00"))],
        60000: [(1, "100", 2, D("6.00")), (2, "101", 2, D("5.00")), (3, "102", 1, D("4.00"))],
        90000: [(1, "102", 1, D("4.00")), (2, "103", 1, D("99.00"))],
    }
    reports = {r.windowEnd: r.report for r in R.top_report(top).collect()}
    assert reports[60000] == ("WindowEnd: 1970-01-01 00:01:00.0\n"
                              "productId: 100 orderCount: 2 orderValue: 6.00\n"
                              "productId: 101 orderCount: 2 orderValue: 5.00\n"
                              "productId: 102 orderCount: 1 orderValue: 4.00\n")
    drops = sorted((r.seq, r.windowEnd) for r in L.sliding_window_drops(marked).collect())
    assert drops == [(6, 30000)]


def test_timestamp_text_fraction(spark):
    from orderlog.functions.text import timestamp_text
    df = spark.createDataFrame([(60000,), (1748822430500,), (1748822430050,), (1748822430123,), (-1,)], "ms bigint")
    got = [r.t for r in df.select(timestamp_text(F.col("ms")).alias("t")).collect()]
    assert got == ["1970-01-01 00:01:00.0", "2025-06-02 00:00:30.5", "2025-06-02 00:00:30.05",
                   "2025-06-02 00:00:30.123", "1969-12-31 23:59:59.999"]


def test_merge_and_rollup(spark):
    partial = spark.createDataFrame([
        (1, "100", "apple", 0, 60000, 2, D("3.00")),
        (1, "100", "apple", 0, 60000, 2, D("3.00")),    # exact copy counts once
        (2, "100", None, 0, 60000, 1, D("1.50")),
        (2, "100", "Apple", 60000, 120000, 4, D("4.00")),
        (3, "101", None, 3600000, 3660000, 1, D("0.10")),
    ], "shard_id bigint, productId string, productName string, windowStart bigint, windowEnd bigint, "
       "orderCount bigint, orderValue decimal(38,2)")
    merged = {(r.productId, r.windowEnd): (r.shards, r.orderCount, r.orderValue, r.productName)
              for r in W.merge_stats(partial).collect()}
    assert merged == {("100", 60000): (2, 3, D("4.50"), "apple"), ("100", 120000): (1, 4, D("4.00"), "Apple"),
                      ("101", 3660000): (1, 1, D("0.10"), None)}
    hours = {(r.productId, r.hourStart): (r.windows, r.orderCount, r.hourEnd) for r in W.hourly_rollup(partial).collect()}
    assert hours == {("100", 0): (2, 7, 3600000), ("101", 3600000): (1, 1, 7200000)}
