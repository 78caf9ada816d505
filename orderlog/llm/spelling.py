"""Spelling variants: words one letter apart, found exactly through two tries.

All words are entered into a trie, and all reversed words into a second one, and the
nodes of both are numbered.  A pair of numbers (prefix node, suffix node) then stands
for a word with a gap.  Two words differ by one replaced letter when they give the same
pair after each skips a letter at the same place, and by one inserted letter when the
longer one skips a letter where the shorter one is split.  Both are equijoins on
integers, and no more words meet in a pair than there are letters.

The tries are never held in one place.  Words are sorted into ranges, in which a node is
new exactly where a word departs from the one before it; the first and last word of
each range tell which nodes reach over from an earlier one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.columns import cut_lineage, stored

LETTERS = "a-zÀ-ÿ"
_HELD = 500_000  # distinct words counted by a task before it passes them on
_RANGE, _OPEN = 1 << 40, 1 << 39  # node numbers of a range, and among them those on the path of its last word


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "replace").lower().decode()


def _count(batches: Iterator[pd.DataFrame], shortest: int) -> Iterator[pd.DataFrame]:
    word = re.compile(f"[{LETTERS}]{{{shortest},}}")
    held: Counter = Counter()
    for batch in batches:
        for text in batch.text:
            held.update(word.findall(lower_ascii(text or "")))
            if len(held) > _HELD:
                yield pd.DataFrame(held.items(), columns=["word", "n"])
                held.clear()
    yield pd.DataFrame(held.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})


def word_counts(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """Words of at least ``shortest`` letters in all texts of ``docs`` and how often each occurs; A-Z count as a-z."""
    return docs.select("text").mapInPandas(partial(_count, shortest=shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _common(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def _reaching_over(ranges: list[tuple[int, str, str]]) -> dict[int, list[int]]:
    """For each range (number, first word, last word), the nodes that its first word shares with earlier ranges."""
    found: dict[int, list[int]] = {}
    before: list[int] = []  # nodes on the path of the last word so far
    last_word = ""
    for number, first, last in ranges:
        found[number] = before[:_common(last_word, first)]
        old = found[number][:_common(first, last)]
        before = old + [number * _RANGE + _OPEN + depth for depth in range(len(old), len(last))]
        last_word = last
    return found


def _number(batches: Iterator[pd.DataFrame], last: dict[int, str], over: dict[int, list[int]]) -> Iterator[pd.DataFrame]:
    """Nodes on the path of each word, for rows sorted by range and word."""
    part, path, new, row, previous = None, [], 0, 0, ""
    for batch in batches:
        ranks, paths = [], []
        for number, word in zip(batch.part, batch.word):
            if number != part:
                part, new, row, previous = number, number * _RANGE, 0, ""
                path = over[number]
                shared = len(path)
                along = last[number]
            else:
                shared = _common(previous, word)
            path = path[:shared]
            on_last = _common(along, word)
            for depth in range(shared, len(word)):
                if depth < on_last:
                    path.append(part * _RANGE + _OPEN + depth)
                else:
                    new += 1
                    path.append(new)
            ranks.append(part * _RANGE + row)
            paths.append([-1, *path])
            row, previous = row + 1, word
        yield pd.DataFrame({"word": batch.word, "rank": ranks, "path": paths})


def trie_paths(words: DataFrame) -> DataFrame:
    """Each distinct ``word`` with its ``rank`` in code-point order and its ``path``: the numbers of its trie nodes, root first.

    Two words have the same number at a depth exactly if they have the same prefix of that length.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(words.select("word").repartitionByRange(parts, "word").withColumn("part", F.spark_partition_id().cast("long")), "trie-ranges")
    ranges = [tuple(r) for r in placed.groupBy("part").agg(F.min("word"), F.max("word")).orderBy("part").collect()]
    number = partial(_number, last={part: last for part, _, last in ranges}, over=_reaching_over(ranges))
    return placed.repartition(parts, "part").sortWithinPartitions("part", "word").mapInPandas(number, "word string, rank long, path array<long>")


def _neighbours(words: DataFrame) -> DataFrame:
    """Pairs (rank, other) of words (rank, n, letters, prefix, suffix) that are one letter apart, with the other's count, in both directions."""
    size = F.size("prefix") - 1
    at = words.select("rank", "n", "prefix", "suffix", size.alias("size"), F.posexplode("prefix").alias("i", "p"))
    gap = at.select("rank", "n", "p", F.explode(F.when(F.col("i") < F.col("size"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("skips"),
                    "i", "size", "suffix")
    # The suffix node of the letters from i on has depth size - i; a skip leaves one letter less.
    gap = cut_lineage(gap.select("rank", "n", "p", F.get("suffix", F.col("size") - F.col("i") - F.col("skips").cast("int")).alias("s"), "skips"))
    longer = gap.where("skips").select("p", "s", F.col("rank").alias("a"), F.col("n").alias("n_a"))
    other = gap.select("p", "s", F.col("rank").alias("b"), F.col("n").alias("n_b"), "skips")
    met = longer.join(other, ["p", "s"]).where("a <> b")

    def seen_from(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("rank"), F.col(b).alias("other"), F.col(f"n_{b}").alias("n"))

    there, back = seen_from("a", "b"), seen_from("b", "a")
    pairs = met.select(F.explode(F.when(F.col("skips"), F.array(there)).otherwise(F.array(there, back))).alias("pair")).select("pair.*")
    # Dropping either of two equal neighbouring letters gives the same word, so such pairs meet more than once.
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """rank and root for every word (rank, form): where following forms ends.  Each pass doubles the steps taken."""
    up = cut_lineage(forms.select("rank", F.col("form").alias("root")))
    while True:
        step = cut_lineage(up.join(up.select(F.col("rank").alias("root"), F.col("root").alias("next")), "root", "left"))
        if step.where("next is not null").isEmpty():
            return up
        up = step.select("rank", F.coalesce("next", "root").alias("root"))


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Usual spelling of each word of ``counts`` (word, n; words are distinct).

    Two words are near when they differ by exactly one inserted, deleted or replaced
    letter.  A word's form is its near word of the largest n (ties: the first in
    code-point order), if that n is at least ``ratio`` times the word's own; its root
    is where following forms ends, the word itself if it has none.  Returns word, form,
    root, n, n_near (near words) and form_n (the form's n), one row per word.  Null
    words are left out; an empty table gives an empty result.
    """
    counts = stored(counts.where("word is not null").select("word", "n"), "word-counts")
    backward = trie_paths(counts.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("path").alias("suffix"))
    words = stored(counts.join(trie_paths(counts).withColumnRenamed("path", "prefix"), "word").join(backward, "word"), "word-tries")

    near = _neighbours(words).groupBy("rank").agg(F.count("*").alias("n_near"), F.max(F.struct("n", (-F.col("other")).alias("other"))).alias("best"))
    plain = words.select("word", "n", "rank")
    judged = cut_lineage(plain.join(near, "rank", "left").withColumn("form", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.other"))))
    roots = _roots(judged.where("form is not null"))
    named = plain.select(F.col("rank").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    origin = plain.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    return (judged.join(roots, "rank", "left").join(named, "form", "left").join(origin, "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``group_variants`` of all words of ``docs`` (text) with at least ``shortest`` letters and ``least`` occurrences."""
    return group_variants(word_counts(docs, shortest).where(F.col("n") >= least), ratio)
