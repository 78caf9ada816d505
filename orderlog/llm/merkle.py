"""Merkle manifest of a dataset: one root digest, and a proof per row that it belongs to it.

Rows are the leaves of one tree per group (say, per source), and the roots of these
trees are the leaves of a last tree.  A node's siblings are found by joining each
level with itself on computed positions; the nodes in slot zero then become the
parents.  Positions come from a range-partitioned sort, so a group of any size is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage, sized, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BROADCAST = 100_000  # rows of a few hundred bytes that may be sent to every executor
PROOF = "array<struct<left:string,right:string>>"


def _no_steps() -> Column:
    return F.expr(f"cast(array() as {PROOF})")


def digest(value: Column) -> Column:
    """Lowercase hexadecimal SHA-256."""
    return F.sha2(value, 256)


def leaf(*columns: str) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, so no two rows read alike; null is a dash."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)))


def fold(start: Column, proof: Column) -> Column:
    """Root that a leaf leads to when its proof's siblings are put around it, level by level."""
    return F.aggregate(proof, start, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, hash, ...) with ``at``, the position in their tree by key, and ``size``, the leaves of the tree."""
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(leaves.repartitionByRange(parts, "tree", "key", "hash").withColumn("part", F.spark_partition_id()), "manifest-order")
    held = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = cut_lineage(held.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("size")))
    row = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "hash"))
    return ordered.join(sized(starts, limit=BROADCAST), ["tree", "part"]).withColumn("at", F.col("start") + row - 1).drop("part", "start")


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` of so many rows of a few hundred bytes, marked for broadcast if they fit there."""
    return F.broadcast(df) if rows <= BROADCAST else df


def _with_siblings(nodes: DataFrame, rows: int, fanout: int) -> DataFrame:
    """Nodes (tree, at, hash, ...) with the digests of their siblings to the left and to the right."""
    slot = F.col("at") % fanout
    left, right = [], []
    joined = nodes
    for shift in range(1, fanout):
        name = f"hash_{shift}"
        sibling = F.col("at").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("at") - slot + (slot + shift) % fanout
        other = nodes.select("tree", F.col("at").alias("sibling"), F.col("hash").alias(name))
        joined = joined.withColumn("sibling", sibling).join(_small(other, rows), ["tree", "sibling"], "left")
        known = F.coalesce(F.col(name), F.lit(""))
        # Shifts run round the slots, so those past the last slot are the ones to the left.
        right.append(F.when(slot + shift < fanout, known).otherwise(""))
        left.append(F.when(slot + shift >= fanout, known).otherwise(""))
    return joined.select(*nodes.columns, F.concat(*left).alias("left"), F.concat(*right).alias("right"))


class Trees(NamedTuple):
    """Merkle trees in three tables, so that the long upper part of a proof is kept once for each run of leaves.

    ``leaves``: tree, key, hash, parent, and ``own``, the proof's first level.
    ``paths``: tree, parent, and ``rest``, the levels above; none for trees of one run or less.
    ``tops``: tree and its root ``top``.
    """

    leaves: DataFrame
    paths: DataFrame
    tops: DataFrame


def _trees(leaves: DataFrame, fanout: int) -> Trees:
    """The tree over the leaves (tree, key, hash) of every tree."""
    up = F.expr(f"at div {fanout}")
    nodes = stored(_placed(leaves), "manifest-places")
    rows, most = nodes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    first = stored(_with_siblings(nodes, rows, fanout), "manifest-leaves")
    level, levels, tops = first, [], []
    while True:
        tops.append(level.where("size = 1").select("tree", F.col("hash").alias("top")))
        if most <= 1:
            break
        nodes = level.where((F.col("size") > 1) & (F.col("at") % fanout == 0)).select(
            "tree", up.alias("at"), F.ceil(F.col("size") / fanout).alias("size"), digest(F.concat("hash", "right")).alias("hash"))
        level = cut_lineage(_with_siblings(nodes, rows, fanout))
        rows, most = level.count(), -(-most // fanout)
        levels.append((level.where("size > 1"), rows))

    # A node's proof is its own siblings followed by its parent's proof.
    step = F.array(F.struct("left", "right"))
    paths = leaves.sparkSession.createDataFrame([], f"tree string, parent long, rest {PROOF}")
    for depth, (level, rows) in enumerate(reversed(levels)):
        above = _small(paths, rows * depth)
        paths = level.withColumn("parent", up).join(above, ["tree", "parent"], "left").select(
            "tree", F.col("at").alias("parent"), F.concat(step, F.coalesce("rest", _no_steps())).alias("rest"))
    own = F.when(F.col("size") > 1, step).otherwise(_no_steps())
    return Trees(first.select("tree", "key", "hash", up.alias("parent"), own.alias("own")), paths, cut_lineage(reduce(DataFrame.union, tops)))


class Manifest(NamedTuple):
    """Digests of a dataset: ``rows`` (key, tree, leaf, parent, own) and ``paths`` (tree, parent, rest), with ``tops`` (tree, subroot, root, above)."""

    rows: DataFrame
    paths: DataFrame
    tops: DataFrame


def build(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id", group: str = "source", fanout: int = 3) -> Manifest:
    """Digest every row of ``docs`` over ``columns`` and prove each against one root.

    Within a group, rows ascend by ``key``; groups ascend as text, null first.  While a
    tree has several nodes, each run of ``fanout`` consecutive ones (the last may be
    shorter) gets the digest of theirs as its parent.  Repeated rows are leaves of their
    own; a null key comes first.  An empty table has no rows and no root.
    """
    # A marker keeps a null group apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    below = _trees(docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), leaf(*columns).alias("hash")), fanout)
    last = _trees(below.tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("hash")), fanout)
    above = (last.leaves.join(last.paths, ["tree", "parent"], "left").join(last.tops, "tree")
             .select(F.col("key").alias("tree"), F.col("hash").alias("subroot"), F.col("top").alias("root"), F.concat("own", F.coalesce("rest", _no_steps())).alias("above")))
    return Manifest(below.leaves.withColumnRenamed("hash", "leaf"), below.paths, cut_lineage(above))


def _proved(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """``rows`` of a manifest with subroot, root and proof; the long paths are joined last and moved once."""
    full = rows.join(manifest.paths, ["tree", "parent"], "left").join(sized(manifest.tops, limit=BROADCAST), "tree")
    return full.withColumn("proof", F.concat("own", F.coalesce("rest", _no_steps()), "above")).drop("tree", "parent", "own", "rest", "above")


def proofs(manifest: Manifest) -> DataFrame:
    """key, leaf, subroot (of the group's tree), root and proof, one row per row of the dataset.

    The proof is an array of levels, each with the siblings to the left and to the right.
    """
    return _proved(manifest.rows, manifest)


def verify(docs: DataFrame, manifest: Manifest, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id") -> DataFrame:
    """Check the rows of ``docs`` against a manifest of how they should be.

    Adds to ``proofs`` the columns ``folded_root``, the root to which a row's present
    content leads with the manifest's siblings, and ``verified``, whether that is the
    manifest's root.  A row that is missing from ``docs`` has no folded root and is not
    verified; rows of ``docs`` that the manifest lacks do not appear.  Rows that share a
    key are matched in the order of their digests.
    """
    present = docs.select(F.col(f"`{key}`").alias("same_key"), leaf(*columns).alias("present"))
    present = present.withColumn("same_turn", F.row_number().over(Window.partitionBy("same_key").orderBy("present")))
    rows = manifest.rows.withColumn("turn", F.row_number().over(Window.partitionBy("key").orderBy("leaf")))
    match = F.col("key").eqNullSafe(F.col("same_key")) & (F.col("turn") == F.col("same_turn"))
    checked = _proved(rows.join(present, match, "left").drop("same_key", "same_turn", "turn"), manifest)
    checked = checked.withColumn("folded_root", fold(F.col("present"), F.col("proof"))).drop("present")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
