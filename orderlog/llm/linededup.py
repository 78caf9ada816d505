"""Removal of repeated passages of lines.

Every three consecutive lines that hold a word form a window; blank lines
between them belong to it.  A window found more than once in the corpus stays
where it occurs first, in order of document id and position, and is removed
elsewhere.  Windows overlap, so a longer repeated passage goes as a whole.  Each
distinct line stays at least once, because its earliest copy is never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.llm.columns import WORD_SPACE, fresh, let

WINDOW_LINES = 3


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Covered line ranges (array of first, last) per document (doc_id, text_hash) with later copies."""
    def windows(lines):
        held = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
                        lambda x: F.translate(x.line, WORD_SPACE, "") != "")

        def at(c, i):
            three = [F.get(c, i + k) for k in range(WINDOW_LINES)]
            lines_of = [x.line for x in three]
            # Two independent hashes: 64 bits are too few for the lines of a large corpus.
            return F.struct(F.xxhash64(*lines_of).alias("h1"), F.xxhash64(F.lit("2"), *lines_of).alias("h2"),
                            three[0]["at"].alias("first"), three[-1]["at"].alias("last"))

        return let(held, lambda c: F.when(F.size(c) >= WINDOW_LINES, F.transform(
            F.sequence(F.lit(0), F.size(c) - WINDOW_LINES), lambda i: at(c, i))))

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(let(F.split("text", "\n", -1), windows)).alias("w")).select("doc_id", "text_hash", "w.*")
    place = F.struct("doc_id", "text_hash", "first")
    copies = (found.groupBy("h1", "h2").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
              .where(~F.col("origin").eqNullSafe(F.col("latest"))).drop("latest"))
    return (found.join(copies, ["h1", "h2"]).where(~place.eqNullSafe(F.col("origin")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("ranges")))


def remove_repeated_lines(docs: DataFrame, n_lines: str | None = None, n_removed: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with later copies of three-line passages removed from ``text``.

    All other columns and all rows stay; a document that loses every line has
    an empty text, and a null text stays null.  Documents of fewer than three
    lines with words are never changed.  Rows with the same id and text count
    as one document.  ``n_lines`` and ``n_removed`` name columns to add with the
    numbers of lines before and removed.
    """
    doc_id, text_hash, ranges, kept = (fresh(x) for x in ("doc_id", "text_hash", "ranges", "kept"))
    covered = repeated_windows(docs.select("doc_id", "text")).toDF(doc_id, text_hash, ranges)
    joined = docs.join(covered, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)), "left")

    def keep(lines):
        gone = F.flatten(F.transform(ranges, lambda r: F.sequence(r["first"], r["last"])))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(F.size(lines).cast("long").alias("lines"), (F.size(lines) - F.size(left)).cast("long").alias("removed"),
                        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"))

    lines = F.split("text", "\n", -1)
    result = joined.withColumn(kept, F.when(F.col(ranges).isNotNull(), let(lines, keep)))
    own = {"text": F.when(F.col(ranges).isNull(), F.col("text")).otherwise(F.col(f"{kept}.text"))}
    columns = [own.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns]
    if n_lines:
        columns.append(F.coalesce(F.col(f"{kept}.lines"), F.size(lines).cast("long"), F.lit(0).cast("long")).alias(n_lines))
    if n_removed:
        columns.append(F.coalesce(F.col(f"{kept}.removed"), F.lit(0).cast("long")).alias(n_removed))
    return result.select(*columns)
