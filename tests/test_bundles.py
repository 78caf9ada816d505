"""Rows reach stateful operators in bundles, and evenly spaced positions use all state keys."""

from orderlog.session import stateful_queries
from orderlog.streaming import once
from orderlog.streaming.bundles import bundled, unbundled


def test_bundles_hold_every_row_once(spark):
    rows = spark.range(0, 3000, 1, 2).selectExpr("id", "nullif(id % 3, 0) AS a", "IF(id % 2 = 0, 'x', NULL) AS b", "nullif(id, 7) AS n")
    bundles = bundled(rows, ["a", "b"]).toPandas()
    assert len(bundles) == 2 * 6
    tables = list(unbundled([bundles], 1))
    assert all(len({(r["a"], r["b"]) for r in t.to_pylist()}) == 1 for t in tables)
    got = sorted(tuple(r.values()) for t in tables for r in t.select(["id", "n"]).to_pylist() if r["id"] != 7)
    assert got == [(i, i) for i in range(3000) if i != 7]


def test_evenly_spaced_positions_use_all_state_keys(spark, tmp_path):
    rows = spark.range(0, 100_000, 100).selectExpr("id AS seq", "nullif(id, 300) AS n")
    for _ in range(2):
        rows.write.mode("append").parquet(f"{tmp_path}/in")
    with stateful_queries(spark):
        query = (once.first_deliveries(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")).writeStream.format("parquet")
                 .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start())
        query.awaitTermination()
        state = spark.read.format("statestore").option("path", f"{tmp_path}/ck").option("stateVarName", "seen").load()
        assert state.count() == once.LANES
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())) == [(i, None if i == 300 else i) for i in range(0, 100_000, 100)]
