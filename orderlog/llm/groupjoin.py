"""Exact Jaccard join of documents over a token-group matrix.

Two documents are linked when the share of their three-word shingles that both
hold reaches a threshold.  Comparing every document with every other is out of
reach, so similar documents are first put into groups, and each group stores the
union of its members' telling shingles: one row (token, group) per shingle.  A
document that looks for partners multiplies its own shingles with that matrix.
The sum bounds its overlap with any member, and only groups whose bound leaves a
link possible are opened and compared on full sets.

Telling shingles are a document's rarest ones.  Any linked pair shares two of
them (see ``_telling``), while a passage that half the corpus quotes is not among
them.  Rarity comes from a table of counts of fixed size, which only orders the
shingles: a blurred count costs time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage, rows_with_ids, stored
from orderlog.llm.components import components
from orderlog.llm.wordhash import hashed_words, mix, run_hashes

CELLS = 1 << 20  # counters that tell rare shingles from common ones
SHARED = 2  # telling shingles that any linked pair has in common
KEYS = 3  # minimum hashes by which a document finds a group
BLOCK, BLOCK_SHINGLES, PROBES = 1024, 2_000_000, 4096  # members, their shingles, and probes that one task compares at a time


def shingle_sets(texts: pd.Series, length: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a text of fewer words is one shingle."""
    for words, bounds in hashed_words(texts, fold_case=True):
        runs = run_hashes(words, length)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= length:
                yield np.unique(runs[start:end - length + 1])
            else:
                yield run_hashes(words[start:end], end - start) if end > start else runs[:0]


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return (n * percent + 99) // 100


def _telling(n: int, percent: int) -> int:
    """Number of rarest shingles that stand for a set of ``n``.

    Of all shingles that a linked pair shares, take the ``SHARED`` rarest.  The others, of
    which there are at least ``_least_overlap - SHARED``, come later in both sets, so the
    ones taken lie within this many first shingles of each.
    """
    return min(n, n - _least_overlap(n, percent) + SHARED)


def _needed(n: Column, percent: int) -> Column:
    """Telling shingles that a set of ``n`` shares with any partner: ``SHARED``, or all that they have in common if fewer."""
    return F.least(F.floor((n * percent + 99) / 100), F.lit(SHARED))


def _early(percent: int) -> Column:
    """Whether the shingle at position ``i`` of a set's telling ones is needed to find partners of its own size or more.

    The overlap with a partner that is no smaller is higher, so fewer shingles do.
    """
    return F.expr(f"i < n_shingles - ({2 * percent} * n_shingles + {99 + percent}) div {100 + percent} + {SHARED}")


def _count_cells(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    count = np.zeros(CELLS, np.int64)
    for batch in batches:
        for words, _ in hashed_words(batch.text, fold_case=True):
            count += np.bincount((run_hashes(words, length) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    used = np.flatnonzero(count)
    yield pd.DataFrame({"cell": used.astype(np.int32), "n": count[used]})


def _levels(docs: DataFrame, length: int) -> np.ndarray:
    """How common the shingles of each cell are, on a logarithmic scale from 0 to 255."""
    counts = docs.select("text").mapInPandas(partial(_count_cells, length=length), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counts.select("cell", F.least(F.floor(6 * F.log2("n")), F.lit(255)).cast("int").alias("level")).toArrow()
    levels = np.zeros(CELLS, np.uint8)
    levels[found["cell"].to_numpy()] = found["level"].to_numpy()
    return levels


def _sketch(batches: Iterator[pd.DataFrame], length: int, percent: int, levels: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            rows = []
            for s in shingle_sets(part.text, length):
                level = levels[(s % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64)
                tokens = (level << np.uint64(56)) | (s >> np.uint64(8))  # sorts by rarity, then by hash
                mixed = mix(s)
                if len(s):
                    k = _telling(len(s), percent)
                    telling = np.sort(np.partition(tokens, k - 1)[:k])
                    keys = [x.min() for x in (s, mixed, mix(mixed + np.uint64(1)))[:KEYS]]
                else:
                    telling, keys = tokens, []
                rows.append((len(s), s.sum(dtype=np.uint64).view(np.int64), mixed.sum(dtype=np.uint64).view(np.int64), telling.view(np.int64),
                             np.array(keys, np.uint64).view(np.int64), int(level.mean() * 1000) if len(s) else 0))
            yield pd.DataFrame(rows, columns=["n_shingles", "set1", "set2", "telling", "keys", "common"]).assign(doc_id=part.doc_id.to_numpy())


def _sets(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            yield pd.DataFrame({"doc_id": part.doc_id.to_numpy(), "shingles": [np.sort(s.view(np.int64)) for s in shingle_sets(part.text, length)]})


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Values of ``a`` that the sorted array ``b`` holds."""
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def _compare(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """One link of each probe with a block, from rows sorted by block with its members first."""
    key, ids, sets, union = None, [], [], None
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if key != (row.group, row.block, row.slice):
                key, ids, sets, union = (row.group, row.block, row.slice), [], [], None
            if not row.probing:
                ids.append(row.doc_id)
                sets.append(row.shingles)
                continue
            if union is None:
                union = np.unique(np.concatenate(sets))
            probe = row.shingles
            if _overlap(probe, union) < _least_overlap(len(probe), percent):
                continue
            for other, members in zip(ids, sets):
                # The group is connected already, so one link joins the probe to all of it.
                if 100 * min(len(probe), len(members)) >= percent * max(len(probe), len(members)):
                    common = _overlap(probe, members)
                    if 100 * common >= percent * (len(probe) + len(members) - common):
                        found.append((row.doc_id, other))
                        break
        yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def _open(probes: DataFrame, members: DataFrame, docs: DataFrame, percent: int, length: int) -> DataFrame:
    """Links (a, b) between probing documents (doc_id, group) and members (doc_id, group, n_shingles) of those groups.

    A large group is cut into blocks, and many probes of one group into slices.
    """
    probes = cut_lineage(probes)
    slices = probes.groupBy("group").agg(F.ceil(F.count("*") / PROBES).cast("int").alias("slices"))
    opened = members.join(slices, "group")
    needed = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    cuts = cut_lineage(opened.groupBy("group", "slices").agg(F.ceil(needed).cast("int").alias("blocks")))

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    rows = cut_lineage(
        members.join(cuts, "group").select("group", "doc_id", F.lit(False).alias("probing"), part("blocks").alias("block"), each("slices").alias("slice"))
        .union(probes.join(cuts, "group").select("group", "doc_id", F.lit(True), each("blocks"), part("slices"))))
    sets = rows_with_ids(docs, rows.select("doc_id").distinct()).mapInPandas(partial(_sets, length=length), "doc_id long, shingles array<long>")
    block = ["group", "block", "slice"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.join(sets, "doc_id").repartition(parts, *block).sortWithinPartitions(*block, "probing")
    return cut_lineage(placed.mapInPandas(partial(_compare, percent=percent), "a long, b long"))


def _grouped(firsts: DataFrame, links: DataFrame) -> DataFrame:
    """``firsts`` with the group that links put each document in; an unlinked document is a group of its own."""
    found = components(links).toDF("doc_id", "group")
    return firsts.join(found, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))


def _near_leader(firsts: DataFrame, percent: int) -> DataFrame:
    """Documents (doc_id) that may link with the leader (group) of a bucket of equal minimum hashes.

    The leader is the document with the most common shingles: the text from which
    most others of its bucket differ least.
    """
    keyed = firsts.select("doc_id", "common", F.explode("keys").alias("key"))
    leaders = (keyed.groupBy("key").agg(F.max(F.struct("common", (-F.col("doc_id")).alias("id"))).alias("top"), F.count("*").alias("n"))
               .where("n > 1").select("key", (-F.col("top.id")).alias("group")))
    pairs = keyed.join(leaders, "key").select("doc_id", "group").where("doc_id <> group").distinct()
    sides = firsts.select("doc_id", "n_shingles", "telling")
    both = pairs.join(sides, "doc_id").join(sides.toDF("group", "n_leader", "telling_leader"), "group")
    smaller, larger = F.least("n_shingles", "n_leader"), F.greatest("n_shingles", "n_leader")
    common = F.size(F.array_intersect("telling", "telling_leader"))
    return both.where((100 * smaller >= percent * larger) & (common >= _needed(smaller, percent))).select("doc_id", "group")


def _qualifying(grouped: DataFrame, percent: int) -> DataFrame:
    """Documents (doc_id) and the other groups (group) in which they may find a partner, by the token-group matrix.

    Of two groups, the documents of the one with fewer members look into the other.
    """
    members = grouped.groupBy("group").agg(F.count("*").alias("members"))
    tokens = grouped.join(members, "group").select("doc_id", "n_shingles", "group", "members", F.posexplode("telling").alias("i", "token"))
    tokens = tokens.select("doc_id", "n_shingles", "group", "members", "token", _early(percent).alias("early"))
    met = tokens.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    tokens = cut_lineage(tokens.join(met, "token"))
    early_size = F.when(F.col("early"), F.col("n_shingles"))
    matrix = (tokens.groupBy("token", "group", "members").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.min(early_size).alias("least_early"), F.max(early_size).alias("most_early"))
              .select("token", F.col("group").alias("other"), F.col("members").alias("others"), "least", "most", "least_early", "most_early"))
    n = F.col("n_shingles")
    # A partner of at least n shingles needs the token early here, a smaller one early there.
    larger = F.col("early") & (F.col("most") >= n) & (100 * n >= percent * F.col("least"))
    smaller = (F.col("least_early") <= n) & (100 * F.col("most_early") >= percent * n)
    look = (F.struct("members", "group") < F.struct("others", "other")) & (larger | smaller)
    return (tokens.join(matrix, "token").where(look).groupBy("doc_id", "n_shingles", "other").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= _needed(n, percent)).select("doc_id", F.col("other").alias("group")))


def link_similar(docs: DataFrame, percent: int = 90, length: int = 3) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that links connect.

    Two documents are linked when ``100 * intersection >= percent * union`` holds for
    the sizes of their sets of ``length``-word shingles; A-Z count as a-z.  Returns
    doc_id, n_shingles and component_id (the smallest id in the group), one row per
    input row.  A text of fewer words is one shingle; a text without words has none
    and is linked with nothing.  Rows without an id stand alone, with a null
    component.  Rows that share an id share their group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where(F.col("doc_id").isNotNull())
    sketch = partial(_sketch, length=length, percent=percent, levels=_levels(known, length))
    schema = "n_shingles int, set1 long, set2 long, telling array<long>, keys array<long>, common int, doc_id long"
    sketches = stored(known.mapInPandas(sketch, schema), "shingle-sketches")

    # Documents with equal sets form one class, and only its first document looks for partners.
    key = ["n_shingles", "set1", "set2"]
    classes = sketches.where("n_shingles > 0").groupBy(*key).agg(F.min(F.struct("doc_id", "telling", "keys", "common")).alias("d"))
    firsts = stored(classes.select("n_shingles", "set1", "set2", "d.*"), "shingle-classes")

    sizes = firsts.select("doc_id", "n_shingles")
    leaders = _near_leader(firsts, percent)
    near = _open(leaders, sizes.withColumn("group", F.col("doc_id")), known, percent, length)
    grouped = cut_lineage(_grouped(firsts.select("doc_id", "n_shingles", "telling"), near))
    far = _open(_qualifying(grouped, percent), grouped.select("doc_id", "n_shingles", "group"), known, percent, length)

    same = (sketches.where("n_shingles > 0").select(F.col("doc_id").alias("a"), *key)
            .join(firsts.select(F.col("doc_id").alias("b"), *key), key).select("a", "b").where("a <> b"))
    found = components(near.union(far).union(same)).toDF("doc_id", "component")
    linked = sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    alone = docs.where(F.col("doc_id").isNull()).mapInPandas(partial(_sets, length=length), "doc_id long, shingles array<long>")
    return linked.union(alone.select("doc_id", F.size("shingles").cast("long"), F.lit(None).cast("long")))
