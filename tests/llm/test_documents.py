"""Document operators against brute force, on small texts made up for these tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlog.llm import linededup, neardedup, quality, sharding, spans

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, ranges string, source string"


def made_up(seed=5, n=60):
    """Texts that share lines, long passages and most words, with nulls, blanks and repeated rows."""
    rng = random.Random(seed)
    sentence = lambda k: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(k))
    passages = ["\n".join(sentence(25) for _ in range(4)) for _ in range(4)]
    texts = []
    for i in range(n):
        text = "\n".join(rng.choice([sentence(rng.randrange(1, 40)), rng.choice(passages), "", "same line"]) for _ in range(rng.randrange(1, 7)))
        if texts and rng.random() < 0.3:
            copy = (rng.choice(texts) or "x").split(" ")
            copy[rng.randrange(len(copy))] = "Changed"
            text = " ".join(copy)
        texts.append(text)
    texts += [None, "", " \n\t", texts[0], "ab " * 200, "ÉÉ one two \x0b three", "Two words", "two WORDS"]
    return [(i, t, "kept", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines(docs, rows, empty):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        held = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for a, b, c in zip(held, held[1:], held[2:]):
            window = lines[a], lines[b], lines[c]
            if window in seen:
                gone |= set(range(a, c + 1))
            seen.add(window)
        expected[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = linededup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert linededup.remove_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    first, expected = {}, {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = [w for k, w in enumerate(words) if k not in gone]
    got = spans.remove_repeated_spans(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: WORD.findall(r.text or "") for r in got.collect()} == expected
    assert any(len(expected[i]) < len(WORD.findall(t or "")) for i, t, *_ in rows)
    assert spans.remove_repeated_spans(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = neardedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert any(i != g for i, g in group.items())
    assert neardedup.near_duplicates(empty).count() == 0


def test_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "one two three four five six"), (3, "one two three four five six")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.kept) for r in neardedup.near_duplicates(docs).collect()) == [(-1, True), (3, True)]
    assert spans.remove_repeated_spans(docs).count() == linededup.remove_repeated_lines(docs).count() == 2


def test_shards_hold_nearly_equal_bytes(spark, docs, empty):
    # All texts differ; copies, which stay together, have a test of their own.
    text = F.concat(F.col("id").cast("string"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("é "), F.col("id") % 50)).otherwise("short"))
    got = sharding.shard_documents(spark.range(2000).select(F.col("id").alias("doc_id"), text.alias("text")), 7).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 2000 and max(sizes.values()) - min(sizes.values()) <= 2 * (50 * 3 + 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    clashing = docs.withColumns({"part": F.lit("p"), "place": F.lit("q"), "key": F.lit("k")})
    carried = sharding.shard_documents(clashing, 3, ("part", "place", "key"))
    assert carried.count() == carried.where("part = 'p' and place = 'q' and key = 'k'").count() == docs.count()
    assert sharding.shard_documents(empty, 3).count() == 0


def test_equal_texts_share_a_shard(spark):
    # Every text occurs five times, so most boundaries would fall inside a group; one text alone is larger than a shard.
    texts = [f"text {k}" for k in range(60) for _ in range(5)] + ["x" * 40] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, sizes = {}, Counter()
    for r in sharding.shard_documents(docs, 12).collect():
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
    large = shards.pop("x" * 40)
    assert all(len(s) == 1 for s in shards.values()) and len(large) > 1
    mean = sum(sizes.values()) / 12
    assert len(sizes) == 12 and max(abs(s - mean) for s in sizes.values()) <= 5 * 24


def test_text_statistics(docs, rows):
    got = {r.doc_id: r for r in quality.with_statistics(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_rules_find_labelled_junk(spark):
    rng = random.Random(1)
    text = lambda junk: " ".join(f"w{rng.randrange(10**6)}" + ("##" if junk and rng.random() < 0.8 else "") for _ in range(60))
    labelled = [(i, text(i % 5 == 0), int(i % 5 != 0)) for i in range(400)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    rules = quality.fit(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert rules
    assert {r.doc_id: r.kept for r in quality.judge(table, rules).collect()} == {i: bool(q) for i, _, q in labelled}
    assert quality.keep_good(table, rules).count() == 320
    assert quality.fit(table.select("doc_id", "text"), table.select("doc_id", "quality").limit(0)) == []
