"""Packing of tokenised documents into training sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, so it is planned
on those counts, at most one per token of capacity, however large the corpus.
At most two pieces above a third of the capacity fit in a sequence: each such
piece, longest first, is matched with the longest one that fits beside it.
Shorter pieces, longest first, then fill the tightest gaps that hold them.
Spark numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage

_GROUP_ROWS = 1000  # pieces of one length numbered together by one task


def cut_to_capacity(coded: DataFrame, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document (doc_id, ids), closed by ``end_id``.

    Only a document beyond the capacity is cut, into full pieces after a first
    one that may be shorter.  Returns doc_id, piece, start, length and ids.
    """
    closed = coded.select("doc_id", F.concat("ids", F.lit(end_id.to_bytes(4, "little"))).alias("ids"))
    total = (F.octet_length("ids") / 4).cast("long")
    first = (total - 1) % capacity + 1
    piece = closed.select("doc_id", "ids", first.alias("first"),
                          F.explode(F.sequence(F.lit(0), ((total - 1) / capacity).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long")
    return piece.select("doc_id", "piece", start.alias("start"), length.alias("length"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length.

    Returns rows (length, from_rank, to_rank, first_sequence, each, offset): the
    pieces of that length with ranks from_rank to to_rank - 1 go, ``each`` to a
    sequence, into the sequences from first_sequence on, at ``offset`` there.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    placed: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; sorted
    sequences = 0

    def put(length: int, n: int, first: int, each: int, offset: int) -> None:
        placed.append((length, used[length], used[length] + n, first, each, offset))
        used[length] += n
        left[length] -= n

    large = sorted(x for x in left if 3 * x > capacity)
    for a in reversed(large):
        while left[a]:
            fits = [b for b in large if b <= capacity - a and left[b] and (b != a or left[b] > 1)]
            b = fits[-1] if fits else 0
            n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, n, sequences, 1, 0)
            if b:
                put(b, n, sequences, 1, a)
            if capacity - a - b:
                insort(gaps, (capacity - a - b, sequences, n))
            sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, 0))
            if at == len(gaps):
                needed = -(-left[length] // (capacity // length))
                insort(gaps, (capacity, sequences, needed))
                sequences += needed
                continue
            gap, first, n = gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            put(length, filled * each, first, each, capacity - gap)
            if n > filled:
                insort(gaps, (gap, first + filled, n - filled))
            if gap > each * length:
                insort(gaps, (gap - each * length, first, filled))
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, ...).

    All rows and columns stay.  Sequences overlap nowhere and have no gaps
    before their end.  Lengths must lie between 1 and ``capacity``.
    """
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    spark = pieces.sparkSession
    places = spark.createDataFrame(plan(counts, capacity), "length long, low long, high long, first long, each long, base long")
    groups = spark.createDataFrame([(k, -(-n // _GROUP_ROWS)) for k, n in counts.items()], "length long, groups long")

    # Both tables follow the capacity, not the corpus: at most one row per length and gap.
    # The caller's columns travel in a struct, apart from the ones added here.
    whole = pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    split = whole.join(F.broadcast(groups), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("groups"))).drop("groups")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (split.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (split.withColumn("own", F.row_number().over(order)).join(ahead, ["length", "part"])
              .withColumn("rank", F.col("ahead") + F.col("own") - 1))
    found = ranked.join(F.broadcast(places.withColumnRenamed("length", "of")),
                        (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    nth = F.col("rank") - F.col("low")
    return found.select("row.*", (F.col("first") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                        (F.col("base") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))
