"""Jaccard join, Merkle manifest and spelling variants against plain Python, on rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlog.llm import groupjoin, merkle, spelling

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def components(nodes, linked):
    group = {i: i for i in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def close_copies(seed=3):
    """Chains of texts that differ by a few words each, with common passages, short texts, nulls and equal rows."""
    rng = random.Random(seed)
    sentence = lambda k: [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(k)]
    passage, texts = sentence(80), [None, "", " \t\n", "One two", "one TWO", "one two three", "É one\x0btwo three four", "a " * 50]
    for _ in range(12):
        words = sentence(rng.randrange(5, 120)) + rng.choice([[], passage])
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = "new"
    return list(enumerate(texts))


@pytest.mark.parametrize("percent,length", [(90, 3), (75, 2)])
def test_links_equal_all_pairs(spark, percent, length):
    rows, sets = close_copies(), {}
    for i, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    group = components(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, `group` long, shingles string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in groupjoin.link_similar(docs, percent, length).collect()}
    assert got == {i: (len(sets[i]), g) for i, g in group.items()}
    assert sum(i != g for i, g in group.items()) > 10


def test_links_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "a B c")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in groupjoin.link_similar(docs).collect())
    assert got == [(-1, 1, -1), (2, 1, 2), (4, 1, 2), (4, 1, 2)]
    assert groupjoin.link_similar(docs.limit(0)).count() == 0


def test_many_probes_of_one_group(spark, monkeypatch):
    # Blocks and slices of a few rows give the same links as large ones.
    monkeypatch.setattr(groupjoin, "BLOCK", 2)
    monkeypatch.setattr(groupjoin, "PROBES", 3)
    words = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join(words[:i * 7] + ["x"] + words[i * 7 + 1:])) for i in range(40)]
    got = groupjoin.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes, fanout):
    while len(hashes) > 1:
        hashes = [sha(*hashes[k:k + fanout]) for k in range(0, len(hashes), fanout)]
    return hashes[0]


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_manifest_root_and_proofs(spark, fanout):
    rng = random.Random(fanout)
    rows = [(i, rng.choice(["a", "b", None, "", "é"]), None, len(str(i)), rng.choice(["x\ny", "", None, "long " * 99])) for i in rng.sample(range(1000), 90)]
    rows += [rows[0], (5000, "alone", "de", None, "only row of its source")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("hash", F.lit(1))
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r: sha(*map(told, r)) for r in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree([leaves[r] for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])], fanout) for s in sources}
    root = tree(list(subroots.values()), fanout)

    manifest = merkle.build(docs, fanout=fanout)
    got = merkle.proofs(manifest).collect()
    assert Counter((r.key, r.leaf, r.subroot, r.root) for r in got) == Counter((r[0], leaves[r], subroots[r[1]], root) for r in rows)

    # One changed text and one missing row are found; nothing else is suspected.
    changed = docs.where("doc_id <> 5000").withColumn("text", F.when(F.col("doc_id") == rows[1][0], "changed").otherwise(F.col("text")))
    checked = merkle.verify(changed, manifest).collect()
    assert len(checked) == len(rows) and {r.key for r in checked if not r.verified} == {5000, rows[1][0]}
    assert all((r.folded_root is None) == (r.key == 5000) for r in checked)


def test_manifest_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.verify(docs, merkle.build(docs)).count() == 0


def test_spelling_variants(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(500)} | {"z" * 3000, "z" * 2999, "aaaaaaaa", "aaaaaaa"}
    count = {w: rng.choice([1, 2, 30, 400, 5000]) for w in words}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]

    form, expected = {}, {}
    around = {w: [v for v in words if near(w, v)] for w in words}
    for w in words:
        best = min(around[w], key=lambda v: (-count[v], v), default=None)
        if best and count[best] >= 10 * count[w]:
            form[w] = best
    for w in words:
        root = w
        while root in form:
            root = form[root]
        expected[w] = form.get(w), root, count[w], len(around[w]), count.get(form.get(w))
    table = spark.createDataFrame([*count.items(), (None, 7)], "word string, n long").withColumn("rank", F.lit("a"))
    assert {r.word: tuple(r)[1:] for r in spelling.group_variants(table).collect()} == expected
    assert len(form) > 50 and any(root != form.get(w) for w, (_, root, *_) in expected.items() if w in form)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_counted_words(spark):
    docs = spark.createDataFrame([("Überall ÜBERALL straßen1straßen", ), (None, ), ("", ), ("straßen-x " * 50_000, )], "text string")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {"Überall": 2, "straßen": 50_002}
