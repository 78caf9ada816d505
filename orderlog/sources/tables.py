"""Readers for the stored order-log tables (Parquet, one folder per table).

Each reader selects the typed columns explicitly, so only they are read from
Parquet and filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.schemas import MONEY, MONEY_SUM

ORDER_STREAM_COLUMNS = ["seq", "orderId", "productId", "orderValue", "orderTs"]
PRODUCT_CHANGES_COLUMNS = ["seq", "productId", "productName", "productTs"]
ENRICHED_COLUMNS = ["seq", "orderId", "productId", "productName", "orderValue", "orderTs", "productTs"]
TOPIC_COLUMNS = ["topic", "src_partition", "src_offset", "record_ts", "msg_key", "value"]
PARTIAL_STATS_COLUMNS = ["shard_id", "productId", "productName", "windowStart", "windowEnd",
                         "orderCount", "orderValue"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders topic, decoded, with its arrival position ``seq``."""
    df = read_table(spark, tables_dir, "order_stream")
    return df.select("seq", "orderId", "productId", F.col("orderValue").cast(MONEY), "orderTs")


def product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products topic (the dimension changelog), with positions shared with the orders."""
    return read_table(spark, tables_dir, "product_changes").select(*PRODUCT_CHANGES_COLUMNS)


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders-with-products topic with its own arrival position ``seq``."""
    df = read_table(spark, tables_dir, "enriched_orders")
    return df.select("seq", "orderId", "productId", "productName", F.col("orderValue").cast(MONEY),
                     "orderTs", "productTs")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed records of all topics, copies after consumer restarts included."""
    return read_table(spark, tables_dir, "topic_messages").select(*TOPIC_COLUMNS)


def partial_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute statistics written by several aggregator shards."""
    df = read_table(spark, tables_dir, "partial_stats")
    return df.select("shard_id", "productId", "productName", "windowStart", "windowEnd", "orderCount",
                     F.col("orderValue").cast(MONEY_SUM))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored Parquet table, or None before it is first written; every other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
