"""Exact search for the vectors with the highest inner products.

Vectors are grouped by length into blocks.  A first look at the longest vectors
gives every query a score that its results must reach.  That score, divided by
the lengths of the query and of a block's longest vector, is the cosine that a
result in this block needs.  Above 1 the block is skipped; a high cosine rules
out vectors by their value at the query's largest coordinate, a low one only
those that are too short.  The products of the rest are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage

BLOCK, QUERY_BLOCK = 4096, 512
_COORDINATE_COSINE = 0.6  # from here on one coordinate rules out more than the length does


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the integer components floor(scale * x); rows with null or non-finite ones are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def _matrix(rows: list) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones count as 0."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def search_block(q_ids, queries, needed, ids, vectors, k) -> list[tuple[int, int, int]]:
    """The ``k`` best (query, vector, score) of each query within one block that reach the ``needed`` scores."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    q_length, length = (np.sqrt((x.astype(float) ** 2).sum(axis=1)) for x in (queries, vectors))
    # Products below 2 ** 53 are exact in floating point, which is faster.
    exact = q_length.max() * length.max() < 2 ** 52
    values = vectors.astype(float) if exact else vectors
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    found = []
    for i, query in enumerate(queries):
        floor_score = needed[i] - 1e-6 * (1 + abs(needed[i]))  # room for rounding
        cosine = floor_score / max(q_length[i] * length.max(), 1e-300)
        if cosine > 1:
            continue
        if cosine >= _COORDINATE_COSINE:
            f = int(np.abs(query).argmax())
            x = query[f] / q_length[i]
            slack = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - x ** 2))) + 1e-9
            reach = np.flatnonzero(np.abs(unit[:, f] - x * cosine) <= slack + abs(x) * (1 - cosine))
        elif cosine > 0:
            reach = np.flatnonzero(length * q_length[i] >= floor_score)
        else:
            reach = np.arange(len(ids))
        reach = reach[ids[reach] != q_ids[i]]
        score = (values[reach] @ query.astype(values.dtype)).astype(np.int64)
        for j in np.lexsort((ids[reach], -score))[:k]:
            found.append((int(q_ids[i]), int(ids[reach[j]]), int(score[j])))
    return found


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = search_block(np.array([q["vec_id"] for q in row.queries]), _matrix([q["v"] for q in row.queries]),
                                     np.array([q["needed"] for q in row.queries], float), np.array([v["vec_id"] for v in row.block]),
                                     _matrix([v["v"] for v in row.block]), k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def _run(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.select("queries", "block").mapInPandas(_search(k), "query_id long, vec_id long, score long")


def plan_search(vectors: DataFrame, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Which blocks of vectors (class, part) meet which blocks of queries (q), then both kinds of blocks."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    # Lengths within five per cent of each other share a class; large classes are split.
    sized = cut_lineage(vectors.select("vec_id", "v", length.alias("length"), F.floor(F.log(length + 1) * 20).alias("class")))
    parts = sized.groupBy("class").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = sized.join(F.broadcast(parts), "class").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    blocks = cut_lineage(placed.groupBy("class", "part").agg(
        F.max("length").alias("longest"), F.collect_list(F.struct("vec_id", "v")).alias("block")))
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.select("vec_id", "v", length.alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("q"))

    def grouped(needed: DataFrame) -> DataFrame:
        ratio = F.when(F.col("length") > 0, F.col("needed") / F.col("length")).otherwise(float("-inf"))
        return needed.groupBy("q").agg(F.min(ratio).alias("reach"), F.collect_list(F.struct("vec_id", "v", "needed")).alias("queries"))

    # Every block meets every block of queries whose least demanding query it can serve.
    all_q = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("q")
    # The longest vectors give each query a first score to beat, whatever their classes.
    longest = (sized.orderBy(F.desc("length"), "vec_id").limit(max(BLOCK, k + 1))
               .agg(F.collect_list(F.struct("vec_id", "v")).alias("block")).where(F.size("block") > 0))
    first = grouped(asked.withColumn("needed", F.lit(float("-inf")))).join(longest.select("block", all_q), "q")
    seen = _run(first, k).groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n")).where(F.col("n") >= k)
    needed = asked.join(seen.select(F.col("query_id").alias("vec_id"), "low"), "vec_id", "left").withColumn(
        "needed", F.coalesce(F.col("low").cast("double"), F.lit(float("-inf"))))
    asked_blocks = cut_lineage(grouped(needed))
    meetings = (blocks.select("class", "part", "longest", all_q).join(asked_blocks.select("q", "reach"), "q")
                .where(F.col("longest") * (1 + 1e-9) >= F.col("reach")).select("class", "part", "q"))
    return meetings, blocks, asked_blocks


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own id left out.

    Both tables have vec_id and v (integer components).  Fewer vectors than
    ``k`` give fewer rows; smaller ids win ties.  Rows that share an id are one
    vector, the last of them in array order.  Returns query_id, rank, vec_id and score.
    """
    vectors, queries = (t.groupBy("vec_id").agg(F.max("v").alias("v")) for t in (vectors, queries))
    meetings, blocks, asked = plan_search(vectors, queries, k)
    found = _run(meetings.join(blocks, ["class", "part"]).join(asked, "q"), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
