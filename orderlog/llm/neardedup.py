"""Near-duplicate documents: MinHash candidates checked by sequential Bayesian verification.

Two documents are linked when at least three quarters of the five-word shingles
that either holds are in both.  Documents with the same shingles form one class,
and only one document of a class is compared.  Documents that agree on a band of
their MinHash signature meet in a bucket.  A pair's signatures are compared a few
values at a time, and the pair is dropped as soon as the probability of a link
falls below ``MISS``; the links of the rest are confirmed on the full sets.

A bucket of many near copies has far more pairs than documents.  So each
document is first compared with the most central document of its buckets, which
joins most groups; then only pairs that are still in different groups are
compared, in blocks of bounded size, and only confirmed links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage, rows_with_ids, stored
from orderlog.llm.components import components
from orderlog.llm.wordhash import hashed_words, mix, run_hashes

SHINGLE, SIMILARITY = 5, 0.75
VALUES, BANDS, BAND_ROWS = 512, 24, 4  # a pair at the threshold shares no band once in 9,000 times
BATCH, MISS = 32, 2e-4
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000  # documents and shingles compared by one task at a time
_FACTORS = (np.random.default_rng(7).integers(0, 1 << 31, VALUES) * 2 + 1).astype(np.uint32)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, sorted."""
    for words, bounds in hashed_words(texts, fold_case=True):
        runs = run_hashes(words, SHINGLE)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= SHINGLE:
                yield np.unique(runs[start:end - SHINGLE + 1])
            else:
                # A shorter text is one shingle; its length keeps it apart from longer ones.
                yield run_hashes(words[start:end], end - start) if end > start else runs[:0]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets."""
    found = np.empty((len(sets), VALUES), np.uint32)
    at = 0
    while at < len(sets):
        end, size = at, 0
        while end < len(sets) and size < 200_000:  # small enough for the processor's cache
            size += len(sets[end])
            end += 1
        short = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[at:end - 1])])
        for k, factor in enumerate(_FACTORS):
            found[at:end, k] = np.minimum.reduceat(short * factor, starts)
        at = end
    return found


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            sets = list(shingle_sets(part.text))
            full = [s for s in sets if len(s)]
            signature = _signatures(full)
            cut = signature[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(len(full), BANDS, BAND_ROWS)
            key = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                key = mix(key * np.uint64(31) + cut[:, :, k])
            rows = iter(zip(key.view(np.int64), signature.astype(np.uint8)))
            told = [next(rows) if len(s) else (None, None) for s in sets]
            yield pd.DataFrame({
                "doc_id": part.doc_id.to_numpy(), "n_shingles": [len(s) for s in sets],
                "set1": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "set2": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "bands": [b for b, _ in told], "signature": [None if s is None else s.tobytes() for _, s in told]})


def _least_matches() -> np.ndarray:
    """For each number of compared batches, the fewest equal values that leave a link possible."""
    grid = np.linspace(0.0005, 0.9995, 1000)
    agree = grid + (1 - grid) / 256  # one byte of a value agrees by chance once in 256 times
    least = []
    for n in range(BATCH, VALUES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(agree) + (n - m) * np.log1p(-agree)
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        chance = posterior[:, grid >= SIMILARITY].sum(axis=1) / posterior.sum(axis=1)
        least.append(int(np.argmax(chance >= MISS)))
    return np.array(least)


_LEAST = _least_matches()


def possible_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of signature pairs (rows of ``a`` and ``b``) that may be links."""
    left = np.arange(len(a))
    matches = np.zeros(len(a), np.int32)
    for step, least in enumerate(_LEAST):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches += (a[left, part] == b[left, part]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        left, matches = left[stay], matches[stay]
    return left


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), VALUES)


def _keep_possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield batch.iloc[possible_links(_matrix(batch.signature_a), _matrix(batch.signature_b))][["a", "b"]]


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of distinct hashes are similar enough."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if len(small) < SIMILARITY * len(large):
        return False
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return common >= SIMILARITY * (len(a) + len(b) - common)


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join different groups, in rows sorted by block."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        signature, group, ids, side = _matrix(block.signature), block.group.to_numpy().copy(), block.doc_id.to_numpy(), block.side.to_numpy()
        sets = block.shingles.to_list()
        found = []
        for i in range(len(block) - 1):
            # Where two blocks meet, pairs inside one of them belong to that block's own task.
            other = np.flatnonzero((group[i + 1:] != group[i]) & ((side[i + 1:] != side[i]) | (side[i] == 0))) + i + 1
            if len(other):
                for j in other[possible_links(np.broadcast_to(signature[i], (len(other), VALUES)), signature[other])]:
                    if group[j] != group[i] and _linked(sets[i], sets[j]):
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    keys = ["bucket", "low", "high"]
    rest: pd.DataFrame | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield compare(rows.iloc[start:end])
        rest = rows.iloc[cuts[-1] if len(cuts) else 0:]
    if rest is not None:
        yield compare(rest)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            yield pd.DataFrame({"doc_id": part.doc_id.to_numpy(), "shingles": [np.sort(s.view(np.int64)) for s in shingle_sets(part.text)]})


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = rows_with_ids(docs, ids).mapInPandas(_sets, "doc_id long, shingles array<long>")
    sided = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    share = sided.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return cut_lineage(share.where(F.col("common") >= SIMILARITY * (F.col("sizes") - F.col("common"))).select("a", "b"))


def _buckets(sketches: DataFrame) -> DataFrame:
    """bucket, doc_id and number of documents, for buckets where classes meet."""
    first = (sketches.where("n_shingles > 0").groupBy("n_shingles", "set1", "set2")
             .agg(F.min(F.struct("doc_id", "bands")).alias("d")).select("d.doc_id", F.explode("d.bands").alias("bucket")))
    shared = first.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return cut_lineage(first.join(shared, "bucket"))


def _blocks(members: DataFrame, signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of every pair of blocks of a bucket that holds several groups, with signatures and full sets."""
    sized_members = members.join(signatures.select("doc_id", "n_shingles"), "doc_id")
    needed = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    open_buckets = (sized_members.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.ceil(needed).cast("int").alias("blocks"))
                    .where("g < h").select("bucket", "blocks"))
    placed = cut_lineage(members.join(open_buckets, "bucket"))
    sets = rows_with_ids(docs, placed.select("doc_id").distinct()).mapInPandas(_sets, "doc_id long, shingles array<long>")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Side 0 marks a block met by itself; else sides 1 and 2 tell the two blocks apart.
    side: Column = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return (paired.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "group", side.alias("side"))
            .join(signatures.select("doc_id", "signature"), "doc_id").join(sets, "doc_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that links connect.

    Returns doc_id, n_shingles, component_id (the smallest id in the group) and
    kept (whether that is the document itself), one row per input row.  A text
    without words is linked with nothing.  Rows without an id stand alone, with
    a null component, and are kept.  Rows that share an id share their group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>, signature binary"
    known = docs.where(F.col("doc_id").isNotNull())
    sketches = stored(known.mapInPandas(_sketch, schema), "sketches")
    members = _buckets(sketches.drop("signature"))
    met = members.select("doc_id").distinct()
    signatures = cut_lineage(rows_with_ids(sketches.select("doc_id", "n_shingles", "signature"), met))
    values = signatures.select("doc_id", "signature")

    # The most central document of a bucket has met the most documents in all its buckets.
    weight = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centre = members.join(weight, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("c"))
    spokes = (members.join(centre, "bucket").select(F.col("doc_id").alias("a"), F.col("c.doc_id").alias("b"))
              .where("a <> b").distinct()
              .join(values.toDF("a", "signature_a"), "a").join(values.toDF("b", "signature_b"), "b"))
    links = _confirmed(spokes.mapInPandas(_keep_possible, "a long, b long"), known)

    groups = components(links).toDF("doc_id", "group")
    grouped = members.select("bucket", "doc_id").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    blocks = _blocks(grouped, signatures, known)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_blocks = blocks.repartition(parts, "bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    more = sorted_blocks.mapInPandas(_compare_blocks, "a long, b long").distinct()

    # Documents of one class are linked through the smallest id among them.
    key = ["n_shingles", "set1", "set2"]
    classes = sketches.groupBy(*key).agg(F.min("doc_id").alias("first"))
    same = sketches.where("n_shingles > 0").select("doc_id", *key).join(classes, key).select("doc_id", "first").where("doc_id <> first")
    found = components(links.union(more).union(same)).toDF("doc_id", "component")
    linked = sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    result = linked.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    alone = (docs.where(F.col("doc_id").isNull()).mapInPandas(_sketch, schema)
             .select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id")))
    return result.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
