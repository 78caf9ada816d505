"""Ranges of a stored log reach a stream in parts of similar size."""

from pyspark.sql import functions as F

from orderlog.plans.stream_jobs import ORDER_LANES
from orderlog.streaming.replay import MIN_SPLITS, Replay


def test_all_cores_share_a_range(spark, tmp_path):
    rows = spark.range(0, 400_000, 1, 1).select(F.col("id").alias("seq"), F.hash("id").alias("n"))
    rows.write.option("parquet.block.size", 20_000).parquet(f"{tmp_path}/log")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        replay = Replay(spark, spark.read.parquet(f"{tmp_path}/log"), "seq", [0, 100_000, 200_000, 300_000], folder=f"{tmp_path}/run")
        split = spark.conf.get(MIN_SPLITS, None)
        replay.feed(1)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    fed = spark.read.parquet(replay.landing).groupBy(F.input_file_name()).count()
    assert fed.agg(F.sum("count")).first()[0] == 100_000
    assert fed.count() >= spark.sparkContext.defaultParallelism
    assert spark.conf.get(MIN_SPLITS, None) == split


def test_no_task_gets_far_more_state_keys_than_the_mean(spark):
    keys = spark.range(ORDER_LANES).repartition(12, "id").groupBy(F.spark_partition_id()).count()
    assert keys.agg(F.max("count")).first()[0] < 1.3 * ORDER_LANES / 12
