"""Top-N products per window, the text report, and sketch-based estimates.

Ranking is by order count only, ties broken by product id as text (code-point
order), so results are repeatable; windows with fewer than N products list the
products they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.functions.text import timestamp_text, top_line
from orderlog.operators.lateness import MINUTE_MS, assign_windows, window_open


def top_products(stats: DataFrame, n: int = 3) -> DataFrame:
    """Rank 1..n per window end by count descending, then product id ascending.

    ``row_number`` with a ``rank <= n`` filter is planned as a window group
    limit, which keeps only n rows per window before and after the shuffle.
    """
    ranked = Window.partitionBy("windowEnd").orderBy(F.desc("orderCount"), F.asc("productId"))
    return (stats.withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= n)
            .select("windowEnd", "rank", "productId", "orderCount", "orderValue"))


def top_report(ranked: DataFrame) -> DataFrame:
    """One text report per window: a header line, then one line per ranked product."""
    lines = ranked.select("windowEnd", "rank",
                          top_line(F.col("productId"), F.col("orderCount"), F.col("orderValue")).alias("line"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))),
                                    lambda x: x.getField("line")), "")
    return (lines.groupBy("windowEnd").agg(body.alias("body"))
            .select("windowEnd", F.concat(F.lit("WindowEnd: "), timestamp_text(F.col("windowEnd")),
                                          F.lit("\n"), F.col("body")).alias("report")))


def approx_top_products(marked: DataFrame, n: int = 3, size: int = MINUTE_MS, slide: int = MINUTE_MS // 2) -> DataFrame:
    """Top-n products per sliding window by order count, whatever the number of products.

    Counts per (window, product) are kept in spillable aggregation buffers, so
    memory stays bounded and the estimate is exact; a sketch of fixed size would
    lose every product of a window in which all are equally rare.  Ties go by
    product id.
    """
    counted = (assign_windows(marked, "orderTs", size, slide).where(window_open())
               .groupBy("windowEnd", "productId").agg(F.count("*").alias("estCount")))
    ranked = Window.partitionBy("windowEnd").orderBy(F.desc("estCount"), F.asc("productId"))
    return (counted.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
            .select("windowEnd", "rank", "productId", "estCount"))


def approx_active_products(marked: DataFrame, size: int = MINUTE_MS, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per tumbling window with an HLL sketch.

    The sketch is exact while a window's products fit its list/set mode and has
    a relative standard error of about 1.04 / sqrt(2 ** lg_config_k) beyond it.
    """
    counted = assign_windows(marked, "orderTs", size).where(window_open())
    return (counted.groupBy("windowStart", "windowEnd")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("productId", lg_config_k)).alias("activeProducts"))
            .select("windowStart", "windowEnd", "activeProducts"))
