"""Quality rules learned from labelled documents.

A decision list of readable threshold rules, such as "symbol_share > 0.08",
rejects junk.  Rules are learned one at a time by sequential covering: a rule
grows condition by condition while that makes it purer on two thirds of the
labelled documents, loses conditions again that do not help on the other third,
and is accepted only if it is precise there.  The documents it covers are then
set aside and the next rule is learned from the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.columns import WORD_SPACE, computed_once, cut_lineage, let, words

SYMBOLS = "#*$%&|<>"
METRICS = ("symbol_share", "mark_share", "repeat_share", "duplicate_lines", "word_length", "n_words")


def _repeated_words(word_list: Column) -> Column:
    """Number of words in three-word windows that occur twice or more in the same text."""
    def hashes(w):
        return F.when(F.size(w) >= 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                                                  lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))

    def count(h):
        # Hash and position in one number: sorting it puts equal windows side by side.
        bits = F.ceil(F.log2(F.size(h) + F.lit(1))).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return let(F.struct(bits.alias("bits"), mask.alias("mask")), lambda b: let(
            F.sort_array(F.transform(h, lambda x, i: F.call_function("shiftleft", x, b.bits).bitwiseOR(i.cast("long")))),
            lambda s: covered(h, s, b.mask)))

    def covered(h, s, mask):
        def of(e):
            return F.get(h, e.bitwiseAND(mask).cast("int"))

        twice = F.filter(s, lambda e, k: F.coalesce(of(e) == of(F.get(s, k + 1)), F.lit(False))
                         | F.coalesce(of(e) == of(F.get(s, k - 1)), F.lit(False)))
        starts = F.sort_array(F.transform(twice, lambda e: e.bitwiseAND(mask)))
        none = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, none, lambda a, p: F.struct(p.alias("last"), (a.n + F.least(F.lit(3), p - a.last)).alias("n"))).n

    return F.coalesce(let(hashes(word_list), lambda h: F.when(h.isNotNull(), count(h))), F.lit(0).cast("long"))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(text: Column) -> Column:
    """Counts of a whole text as a struct; null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.translate(x, WORD_SPACE, "") != "")
    counted = {
        "n_words": lambda w, x: F.size(w), "n_repeat_words": lambda w, x: _repeated_words(w),
        "word_chars": lambda w, x: F.length(F.translate(text, WORD_SPACE, "")),
        "n_symbols": lambda w, x: _count_of(text, SYMBOLS), "n_marks": lambda w, x: _count_of(text, "!?"),
        "n_dup_lines": lambda w, x: F.size(x) - F.size(F.array_distinct(x)), "n_lines": lambda w, x: F.size(x)}
    return let(words(text), lambda w: let(lines, lambda x: F.struct(
        *(count(w, x).cast("long").alias(name) for name, count in counted.items()))))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each document's text."""
    return docs.select("doc_id", computed_once(statistics(F.col("text"))))


def metrics() -> dict[str, Column]:
    """What rules compare with thresholds, over the columns of ``with_statistics``."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"), "mark_share": share("n_marks", "word_chars"),
            "repeat_share": share("n_repeat_words", "n_words"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "word_length": share("word_chars", "n_words"), "n_words": F.col("n_words").cast("double")}


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    metric: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.metric} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self, of: dict[str, Column]) -> Column:
        return of[self.metric] > self.threshold if self.above else of[self.metric] <= self.threshold


Rule = tuple[Condition, ...]


def _gain(junk: int, clean: int, junk_before: int, clean_before: int) -> float:
    """Information gained about junk rows by narrowing a rule."""
    if not junk:
        return 0.0
    return junk * (math.log2(junk / (junk + clean)) - math.log2(junk_before / (junk_before + clean_before)))


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.95,
                min_covered: int = 5) -> list[Rule]:
    """Ordered rules that recognise rows with ``junk`` true in ``labelled`` (doc_id, junk and the metrics).

    Each step asks Spark for one histogram per metric; the driver sees only
    those counts.  No labelled junk or no labelled clean row gives no rules.
    """
    own = {m: F.col(m) for m in METRICS}
    steps = [k / 32 for k in range(1, 32)]
    cuts: dict[str, list[float]] = {m: [] for m in METRICS}
    for row in labelled.groupBy("junk").agg(*(F.percentile_approx(m, steps, 10_000).alias(m) for m in METRICS)).collect():
        for m in METRICS:
            cuts[m] += row[m] or []
    # A threshold halfway between two observed values leaves room on both sides.
    cuts = {m: [(a + b) / 2 for a, b in pairwise(sorted(set(c)))] for m, c in cuts.items()}
    bins = F.array(*(F.size(F.filter(F.array(*map(F.lit, cuts[m] or [0.0])), lambda c: c < F.col(m))) for m in METRICS))
    table = cut_lineage(labelled.select("junk", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0).alias("test"),
                                        bins.alias("bins"), *METRICS))

    def covers(rule: Rule) -> Column:
        found = F.lit(True)
        for c in rule:
            found = found & c.column(own)
        return found

    def counts(rows: DataFrame) -> tuple[int, int]:
        return tuple(rows.agg(F.count_if("junk"), F.count_if(~F.col("junk"))).first())

    def best_condition(rows: DataFrame, junk: int, clean: int) -> Condition | None:
        spread: dict[int, dict[int, tuple[int, int]]] = {}
        binned = rows.select("junk", F.posexplode("bins").alias("metric", "bin"))
        for metric, at, j, c in binned.groupBy("metric", "bin").agg(F.count_if("junk"), F.count_if(~F.col("junk"))).collect():
            spread.setdefault(metric, {})[at] = (j, c)
        found = []
        for metric, by_bin in sorted(spread.items()):
            low = [0, 0]
            for at, threshold in enumerate(cuts[METRICS[metric]]):
                j, c = by_bin.get(at, (0, 0))
                low = [low[0] + j, low[1] + c]
                for above, (p, n) in ((False, low), (True, (junk - low[0], clean - low[1]))):
                    if p >= min_covered:
                        found.append((_gain(p, n, junk, clean), Condition(METRICS[metric], above, threshold)))
        best = max(found, key=lambda x: x[0], default=(0.0, None))
        return best[1] if best[0] > 1e-9 else None

    rules: list[Rule] = []
    rest = table
    while len(rules) < max_rules:
        rule: Rule = ()
        grown = rest.where(~F.col("test"))
        junk, clean = counts(grown)
        while junk and clean and len(rule) < max_conditions and (step := best_condition(grown, junk, clean)):
            rule += (step,)
            grown = grown.where(step.column(own))
            junk, clean = counts(grown)
        if not rule:
            break
        held = rest.where("test")
        worth = []
        for length in range(1, len(rule) + 1):
            p, n = counts(held.where(covers(rule[:length])))
            worth.append(((p - n) / max(1, p + n), -length, p, n))
        _, length, p, n = max(worth)
        if p < 1 or p < min_precision * (p + n):
            break
        rules.append(rule[:-length])
        rest = rest.where(~covers(rules[-1]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Text of the first rule that covers a row, else null, over the columns of ``with_statistics``."""
    of, chosen = metrics(), None
    for rule in rules:
        covered = rule[0].column(of)
        for c in rule[1:]:
            covered = covered & c.column(of)
        told = F.lit(" and ".join(map(str, rule)))
        chosen = F.when(covered, told) if chosen is None else chosen.when(covered, told)
    return F.lit(None).cast("string") if chosen is None else chosen


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality: 0 is junk) of documents.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id.  Documents labelled both ways count as clean.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max("quality") == 0).alias("junk"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # The labels hold at most max_labelled short rows, so their broadcast is bounded.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    table = with_statistics(chosen.select("doc_id", "text")).join(F.broadcast(known), "doc_id")
    return learn_rules(table.where(~base_failed()).select("doc_id", "junk", *(c.alias(m) for m, c in metrics().items())))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts, ``base_failed``, the ``rule`` that rejects a document (null: none) and ``kept``, one row per document."""
    found = with_statistics(docs).withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return found.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` (text, ...) whose text passes the base checks and every rule."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    judged = docs.select(row, computed_once(statistics(F.col("text"))))
    return judged.where(~base_failed() & verdict(rules).isNull()).select("row.*")
