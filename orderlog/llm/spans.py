"""Removal of long passages that earlier documents hold, by a compacted De Bruijn graph.

Every 50 consecutive words are an edge of the graph, from their first 49 words to
their last 49.  A passage shared by documents is a path of shared edges.  Writing
one row for every edge would cost many times the corpus, so paths are compacted
where they are read: neighbouring edges whose smallest 20-word hash is the same
form one row, a path of about fifteen edges.  Equal edges always have the same
smallest hash, so joins on it find every repeat:

* a hash found in one document only belongs to unique edges;
* if all its paths are equal, the path does not branch, and every later document
  repeats it as a whole;
* where its paths differ, one of them branches or ends.  Of equal paths the first
  stands for all; its single edges are read again from their place in the
  document and compared one by one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage, fresh
from orderlog.llm.wordhash import hashed_words, run_hashes, span_hashes

WINDOW, SEED = 50, 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n, step = len(x) - width + 1, 1
    while step * 2 <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:n], x[width - step:width - step + n])


def _edges(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For consecutive texts: index of the first, word hashes, bounds, places of edges, and their smallest seed hash."""
    at = 0
    for words, bounds in hashed_words(texts):
        if len(words) >= WINDOW:
            whole = np.concatenate([np.arange(s, max(s, e - WINDOW + 1)) for s, e in zip(bounds[:-1], bounds[1:])])
            yield at, words, bounds, whole, _smallest(run_hashes(words, SEED), WINDOW - SEED + 1)[whole]
        at += len(bounds) - 1


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, version = batch.doc_id.to_numpy(), batch.version.to_numpy()
        for at, words, bounds, place, seed in _edges(batch.text):
            if not len(place):
                continue
            first = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (place[1:] != place[:-1] + 1)]))
            count = np.diff(np.append(first, len(place)))
            start = place[first]
            doc = np.searchsorted(bounds, start, "right") - 1
            yield pd.DataFrame({"seed": seed[first].view(np.int64), "path": span_hashes(words, start, start + count + WINDOW - 1).view(np.int64),
                                "doc_id": ids[at + doc], "version": version[at + doc], "start": start - bounds[doc], "n": count})


def _compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(text=[zlib.compress(t.encode(), 1) for t in batch.text])


def _read_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The single edges at the wanted places of each compressed text."""
    for batch in batches:
        batch = batch.assign(text=[zlib.decompress(t).decode() for t in batch.text])
        ids, version, wanted = batch.doc_id.to_numpy(), batch.version.to_numpy(), batch.ranges.to_list()
        for at, words, bounds, place, seed in _edges(batch.text):
            use = np.zeros(len(words) + 1, np.int32)
            for i, base in enumerate(bounds[:-1]):
                for r in wanted[at + i]:
                    use[base + r["start"]] += 1
                    use[base + r["start"] + r["n"]] -= 1
            chosen = np.cumsum(use)[place] > 0
            place, seed = place[chosen], seed[chosen]
            doc = np.searchsorted(bounds, place, "right") - 1
            yield pd.DataFrame({"seed": seed.view(np.int64), "edge": run_hashes(words, WINDOW)[place].view(np.int64),
                                "doc_id": ids[at + doc], "version": version[at + doc], "start": place - bounds[doc]})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Edges that documents with smaller ids hold too, of ``docs`` (doc_id, version, text).

    Returns doc_id, version and ranges, an array of (start, n): the edges that
    start at words start to start + n - 1.
    """
    # Reading the texts again is cheaper than storing the paths between their two uses.
    paths = docs.mapInPandas(_paths, "seed long, path long, doc_id long, version int, start int, n int")
    shared = (paths.groupBy("seed").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                                        (F.min("path") != F.max("path")).alias("branches"))
              .where("first_doc <> last_doc").drop("last_doc"))
    met = cut_lineage(paths.join(shared, "seed"))
    branching = met.where("branches").drop("first_doc", "branches")
    # A path that an earlier document holds as a whole repeats it as a whole.
    owners = branching.groupBy("seed", "path").agg(F.min("doc_id").alias("first_doc"))
    owned = cut_lineage(branching.join(owners, ["seed", "path"]).select("doc_id", "version", "first_doc", "start", "n"))

    place = F.struct("start", "n")
    open_places = owned.where("doc_id = first_doc").groupBy("doc_id", "version").agg(F.collect_list(place).alias("ranges"))
    # Texts compressed one by one take a third less of the shuffle than Spark's own compression leaves.
    edges = docs.mapInPandas(_compress, "doc_id long, version int, text binary").join(open_places, ["doc_id", "version"]).mapInPandas(
        _read_edges, "seed long, edge long, doc_id long, version int, start int")
    first = (edges.groupBy("seed", "edge").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
             .where("first_doc <> last_doc").drop("last_doc"))
    single = edges.join(first, ["seed", "edge"]).select("doc_id", "version", "first_doc", "start", F.lit(1).alias("n"))
    whole = met.where("not branches").select("doc_id", "version", "first_doc", "start", "n")
    return (whole.union(owned).union(single).where("doc_id > first_doc")
            .groupBy("doc_id", "version").agg(F.collect_list(place).alias("ranges")))


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Texts without the words that the ranges cover, white space after each removed word included."""
    rows = []
    for text, found in zip(texts, ranges):
        data = (text or "").encode()
        if found is None or not len(found):
            rows.append((text, len(data.split()), 0))
            continue
        starts = [m.start() for m in _WORD.finditer(data)]
        gone = np.zeros(len(starts) + 1, np.int32)
        for r in found:
            gone[r["start"]] += 1
            gone[r["start"] + r["n"] + WINDOW - 1] -= 1
        edge = np.diff((np.cumsum(gone[:-1]) > 0).astype(np.int8), prepend=0, append=0)
        at, kept = 0, []
        for s, e in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
            kept.append(data[at:starts[s]])
            at = starts[e] if e < len(starts) else len(data)
        kept.append(data[at:])
        rows.append((b"".join(kept).decode(), len(starts), int((np.cumsum(gone[:-1]) > 0).sum())))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def remove_repeated_spans(docs: DataFrame, n_words: str | None = None, n_removed: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages of 50 or more words that a document with a smaller id holds.

    A word goes if any 50 consecutive words that cover it also stand in such a
    document as it was given, whatever is removed there.  All rows and other
    columns stay; null texts and rows without an id stay as they are.  Rows that
    share an id do not count as earlier for each other.  ``n_words`` and
    ``n_removed`` name columns to add with the numbers of words before and removed.
    """
    key, version, ranges, cut = (fresh(x) for x in ("doc_id", "version", "ranges", "cut"))
    known = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
    found = cut_lineage(repeated_ranges(known)).toDF(key, version, ranges)
    joined = docs.join(found, (F.col("doc_id") == F.col(key)) & (F.hash("text") == F.col(version)), "left")
    remove = F.pandas_udf(_cut, "text string, n_words long, n_removed long")
    result = joined.withColumn(cut, remove("text", ranges))
    columns = [F.col(f"{cut}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    columns += [F.col(f"{cut}.{c}").alias(name) for c, name in (("n_words", n_words), ("n_removed", n_removed)) if name]
    return result.select(*columns)
