"""The bucketed running-maximum scan against a record-at-a-time model."""

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlog.operators import enrich as E
from orderlog.operators.scan import ROWS_PER_BUCKET, bucket_of, max_before, width_for_rate


def model_max_before(rows):
    """rows: (pos, key, value or None); returns pos -> max of earlier values of the same key."""
    out, best = {}, {}
    for pos, key, value in sorted(rows):
        out[pos] = best.get(key)
        if value is not None and (best.get(key) is None or value > best[key]):
            best[key] = value
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=40),
       st.integers(1, 9), st.booleans())
def test_max_before_matches_model(spark, items, width, keyed):
    positions = random.Random(len(items)).sample(range(-100, 400), len(items))
    rows = [(p, k if keyed else "all", v) for p, (k, v) in zip(positions, items)]
    df = spark.createDataFrame(rows, "pos bigint, key string, value bigint")
    got = max_before(df, F.col("value"), ["pos"], ["key"] if keyed else [], width=width, out="m")
    assert {r.pos: r.m for r in got.collect()} == model_max_before(rows)


def test_distant_positions_are_scanned_across_blocks(spark):
    positions = [-(1 << 50), -5, 0, 1, 1 << 16, 1 << 31, (1 << 31) + 1, 1 << 45, 1 << 60]
    rows = [(p, "all", (7 * i) % 5) for i, p in enumerate(positions)]
    df = spark.createDataFrame(rows, "pos bigint, key string, value bigint")
    got = {r.pos: r.m for r in max_before(df, F.col("value"), ["pos"], out="m").collect()}
    assert got == model_max_before(rows)


def test_buckets_of_record_times_are_bounded_despite_a_stray_time(spark):
    times = spark.range(0, 20_000).select((F.lit(1_700_000_000_000_000) + F.col("id") * 10_000).alias("us"))
    stray = spark.createDataFrame([(0,)], "us bigint")
    width = width_for_rate(times.union(stray), F.col("us"), rows_per_bucket=1000)
    largest = times.union(stray).groupBy(bucket_of("us", width)).count().agg(F.max("count")).first()[0]
    assert 500 <= largest <= 1100
    assert width_for_rate(times.where("us < 0"), F.col("us")) > 0


def test_one_version_releasing_most_of_the_log(spark):
    """Order i of product "hot" waits for the version at position 3000; others leave on arrival."""
    orders = spark.range(0, 4000).select(
        F.col("id").alias("seq"), F.col("id").cast("string").alias("orderId"),
        F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("productId"),
        F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("orderValue"),
        ((F.col("id") * 7919) % 4001).alias("orderTs")).where("seq not in (3000, 5)")
    versions = spark.createDataFrame([(-1, "cold", "c", 1), (3000, "hot", "h", 1)],
                                     "seq bigint, productId string, productName string, productTs bigint")
    expected, best = {}, None
    rows = [(r.seq if r.productId == "cold" or r.seq > 3000 else 3000, r.seq, r.orderTs) for r in orders.collect()]
    for emit, seq, ts in sorted(rows):
        expected[seq] = (emit, best)
        best = ts if best is None else max(best, ts)
    got = {r.seq: (r.emitSeq, r.maxSeen) for r in E.released_orders(orders, versions).collect()}
    assert got == expected
    assert ROWS_PER_BUCKET <= 1 << 15


def test_emitted_orders_read_the_orders_once(spark, tmp_path, monkeypatch):
    """Stale, tied and late first versions, and a product whose versions exceed the limit of the join by range."""
    rng = random.Random(5)
    log = rng.sample(range(-500, 5000), 900)
    orders = [(s, f"o{s}", rng.choice(["a", "b", "busy", "none", None]), Decimal(s % 90), rng.choice([None, *range(50)])) for s in log[:700]]
    versions = [(s, rng.choice(["a", "b", "late", *["busy"] * 9, None]), rng.choice([None, f"n{s}"]), rng.choice([None, *range(30)])) for s in log[700:]]
    orders.append((-9999, "early", "late", Decimal(1), 7))
    spark.createDataFrame(orders, "seq long, orderId string, productId string, orderValue decimal(18,2), orderTs long").write.parquet(f"{tmp_path}/orders")
    orders = spark.read.parquet(f"{tmp_path}/orders")
    versions = spark.createDataFrame(versions, "seq long, productId string, productName string, productTs long")
    columns = ["seq", "emitSeq", "orderId", "productId", "productName", "orderValue", "orderTs", "productTs"]
    expected = sorted(E.enrich_orders_ordered(orders, versions, width=64).select(columns).collect())
    ranged = E.emitted_orders(orders, versions)
    assert ranged._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("orderId") == 1
    assert sorted(ranged.select(columns).collect()) == expected
    monkeypatch.setattr(E, "RANGED_VERSIONS", 50)
    assert sorted(E.emitted_orders(orders, versions, width=64).select(columns).collect()) == expected


def model_enrich(log):
    """log: (seq, kind, productId, payload) in any order; the held-version rule, one record at a time."""
    held, waiting, out = {}, {}, {}
    for seq, kind, pid, payload in sorted(log):
        if kind == "v":
            ts, name = payload
            if pid not in held:
                held[pid] = (ts, seq, name)
                for w in waiting.pop(pid, []):
                    out[w] = (name, ts, seq)
            elif ts > held[pid][0]:
                held[pid] = (ts, seq, name)
        else:
            if pid in held:
                out[seq] = (held[pid][2], held[pid][0], seq)
            else:
                waiting.setdefault(pid, []).append(seq)
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(["100", "101", "102"]), st.integers(0, 5)),
                min_size=1, max_size=40),
       st.integers(1, 7))
def test_enrichment_matches_model(spark, items, width):
    seqs = random.Random(7 * len(items)).sample(range(0, 500), len(items))
    log = [(s, "v" if is_v else "o", pid, (ts, f"n{s}") if is_v else None)
           for s, (is_v, pid, ts) in zip(seqs, items)]
    orders = spark.createDataFrame([(s, f"id{s}", p, Decimal(1), s) for s, k, p, _ in log if k == "o"] or [(None,) * 5],
                                   "seq bigint, orderId string, productId string, orderValue decimal(18,2), "
                                   "orderTs bigint").where("seq is not null")
    versions = spark.createDataFrame([(s, p, pl[1], pl[0]) for s, k, p, pl in log if k == "v"] or [(None,) * 4],
                                     "seq bigint, productId string, productName string, productTs bigint"
                                     ).where("seq is not null")
    got = {r.seq: (r.productName, r.productTs, r.emitSeq)
           for r in E.enrich_orders_ordered(orders, versions, width=width).collect()}
    assert got == model_enrich(log)
