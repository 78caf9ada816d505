"""Shards of nearly equal bytes by a histogram sort.

Documents are ordered by a key of hexadecimal digits made from hashes of the
text, then of the id, so equal texts are neighbours.  The bytes below evenly
spaced probes are counted exactly; only the ranges that still hold a wanted
boundary are probed more finely, until every boundary is close enough.  Then the
rows move to their shards once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.columns import stored

_DIGITS = 2  # each pass splits an open range into 16 ** _DIGITS parts
_AFTER = "~"  # sorts behind every hexadecimal digit
_TEXT_DIGITS = 16  # leading digits that equal texts share
_GROUP_ROWS = 100_000  # rows numbered together by one task


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.005) -> list[str]:
    """Keys that cut ``sizes`` (key, size) into ``shards`` parts of nearly equal total size.

    A boundary is taken when it is within ``tolerance`` of a shard's size from
    its ideal place, else the nearest boundary between two rows is taken.  Rows whose
    keys begin with the same ``_TEXT_DIGITS`` digits stay together unless they alone
    exceed a shard.  The driver holds at most 16 ** 2 counts for each boundary still searched.
    """
    total, longest = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max(F.length("key")), F.lit(0))).first()
    targets = {j: total * j / shards for j in range(1, shards)}
    splitters: dict[int, str] = {}
    open_ranges = dict.fromkeys(targets, ("", 0))  # by boundary: key prefix of its range, bytes below the range
    depth = 0
    while open_ranges and total:
        inside = sizes.where(F.substring("key", 1, depth).isin({p for p, _ in open_ranges.values()})) if depth else sizes
        depth += _DIGITS
        counts = inside.groupBy(F.substring("key", 1, depth).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        cells: dict[str, list] = {}
        for cell, size, rows in sorted(counts):
            cells.setdefault(cell[:depth - _DIGITS], []).append((cell, size, rows))
        for j, (prefix, below) in list(open_ranges.items()):
            own = cells[prefix]
            starts = [below, *(below + s for s in accumulate(size for _, size, _ in own))]
            k = min(bisect_right(starts, targets[j]) - 1, len(own) - 1)
            cell, size, rows = own[k]
            whole = depth >= _TEXT_DIGITS and size * shards <= total
            nearest = k if targets[j] - starts[k] <= starts[k + 1] - targets[j] else k + 1
            done = abs(starts[nearest] - targets[j]) <= tolerance * total / shards or rows == 1 or whole or depth >= longest
            if done:
                splitters[j] = cell if nearest == k else cell + _AFTER
                del open_ranges[j]
            else:
                open_ranges[j] = (cell, starts[k])
    return [splitters[j] for j in sorted(splitters)]


def shard_documents(docs: DataFrame, shards: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to one of ``shards`` shards of nearly equal size.

    A row's size is its text's UTF-8 bytes plus 16; a null text has none.
    Returns doc_id, size, text_crc32, shard and slot (0, 1, ... within the
    shard), and the columns named in ``carry``, such as the text when shards are
    written to files.  Equal texts share a shard unless they alone exceed the
    size of one.  Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    digits = [F.lpad(F.hex(x), 16, "0") for x in (F.xxhash64(text), F.xxhash64("doc_id"), F.monotonically_increasing_id())]
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.concat(*digits).alias("key"),
                              *([F.struct(*carry).alias("carried")] if carry else [])), "shards")
    splitters = find_splitters(rows.select("key", "size"), shards)
    groups = max(8, rows.count() // (shards * _GROUP_ROWS) + 1)
    bounds = F.array(*map(F.lit, splitters)) if splitters else F.array().cast("array<string>")
    placed = (rows.withColumn("shard", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))
              .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("shard", "part").orderBy("key")
    return (placed.withColumn("place", F.row_number().over(order)).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"),
                    *(["carried.*"] if carry else [])))
