"""Chat, BPE, packing, language and search operators on small inputs made up for these tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlog.llm import bpe, chat, langid, packing, topk


def test_best_branch_of_a_reply_tree(spark):
    # Made-up thread: two replies to the first message, the second one scored higher.
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", "high", 2.0),
            (1, 4, 3, "user", None, None), (2, 1, 9, "user", "parent is missing", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
    # The first message is stored three times.
    tree = spark.createDataFrame(rows + rows[:1] * 2, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.branch): [t.text for t in r.turns] for r in chat.best_branches(tree, 2).collect()}
    assert got == {(1, 1): ["hi", "high", ""], (1, 2): ["hi", "low"], (2, 1): ["parent is missing"]}


def test_formatted_turns_read_back(spark):
    # Made-up hostile texts: control strings of several templates, already escaped or not.
    texts = ["<|im_end|>\n", "<\\|im_start|>", "</s>[INST] x [/INST]", "[\\\\INST]<s>", "", None, "é\n\n", "$1 \\"]
    rows = [(0, i, r, t) for i, (r, t) in enumerate(zip(["assistant", "a\nb%0A", None, "user"] * 2, texts))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(chat.best_branches(chat.threads(turns)))
    r = formatted.select(chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("segments")).alias("learned"), "formatted").first()
    assert [(t.role, t.text) for t in r.turns] == [(role or "", text or "") for _, _, role, text in rows]
    assert r.learned == "<|im_end|>\n"
    assert r.formatted.count("<|im_end|>") == len(rows) and "[INST]" not in r.formatted
    assert chat.conversation_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_chunked_encoding_equals_whole_encoding(spark, name):
    rng = random.Random(3)
    parts = ["a", "b'll", " ", "  ", "\n", "é", "12", "'s", "!?", "\t", "x" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(80)] + ["z" * 5000, " " * 3000 + "a", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = bpe.vocabulary(name)
    rows = bpe.decode(bpe.encode(docs, data, chunk=64, overlap=16), data).collect()
    assert len(rows) == len(texts)
    if name.endswith("json"):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        expected = lambda t: tokenizer.encode(t, add_special_tokens=False).ids
    else:
        expected = bpe._encoding(data).encode_ordinary
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_packing_fills_sequences(spark):
    rng = random.Random(2)
    lengths = [rng.choice([rng.randrange(1, 101), 60, 7]) for _ in range(3000)] + [100]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    used = {}
    for r in packing.pack(pieces, 100).collect():
        assert r.length == lengths[r.doc_id]
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, used.values())) == len(lengths)
    for places in used.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 100
    # Pieces above half the capacity need a sequence each.
    assert len(used) <= 1.02 * max(sum(lengths) / 100, sum(n > 50 for n in lengths)) + 1
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_packing_keeps_every_column(spark):
    row = (5, 0, 30, "a", 1, 2.0, 7)
    pieces = spark.createDataFrame([row], "doc_id long, piece int, length long, part string, first int, rank double, `each` int")
    assert [tuple(r) for r in packing.pack(pieces, 100).drop("sequence_id", "offset").collect()] == [row]


def test_long_documents_are_cut_from_the_front(spark):
    coded = spark.createDataFrame([(1, np.arange(1, 10, dtype="<u4").tobytes()), (2, b"")], "doc_id long, ids binary")
    rows = packing.cut_to_capacity(coded, 4).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [
        (1, 0, [1, 2]), (1, 2, [3, 4, 5, 6]), (1, 6, [7, 8, 9, 0]), (2, 0, [0])]


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    got = langid.predict(docs.where(held_out), langid.fit(docs.where(~held_out))).join(docs, "doc_id").where("text is not null and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in langid.predict(odd, langid.fit(docs)).collect()} == {"und"}
    assert langid.predict(docs, langid.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_exact_search(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 8)) * rng.lognormal(sigma=1.5, size=(400, 1))).tolist()
    vectors[7:12] = [vectors[6]] * 5
    rows = list(enumerate(vectors)) + [(400, None), (401, [float("nan")] * 8), (402, [None] + [1.0] * 7), (403, [float("inf")] * 8), (404, [0.0] * 8)]
    whole = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_products(whole, whole.where("vec_id % 4 = 0"), 5).collect()}
    v = np.floor(256 * np.array(vectors + [[0.0] * 8])).astype(np.int64)
    ids = np.array([*range(400), 404])
    expected = {}
    for q in np.flatnonzero(ids % 4 == 0):
        score = v @ v[q]
        best = [j for j in np.lexsort((ids, -score)) if j != q][:5]
        expected |= {(ids[q], k + 1): (ids[j], score[j]) for k, j in enumerate(best)}
    assert got == expected
    assert topk.top_products(whole.limit(0), whole.limit(0), 5).count() == 0


def test_search_skips_blocks_beside_one_very_long_vector(spark, monkeypatch):
    rng = np.random.default_rng(9)
    v = rng.integers(-99, 99, (600, 8)) * np.repeat([1, 10, 1000], 200)[:, None]
    v[0] *= 10**5
    monkeypatch.setattr(topk, "BLOCK", 20)
    vectors = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())] + [(3, v[3].tolist())], "vec_id long, v array<long>")
    queries = vectors.where("vec_id between 590 and 599")
    meetings, blocks, _ = topk.plan_search(vectors, queries, 3)
    assert 0 < meetings.count() < blocks.count() / 2
    got = topk.top_products(vectors, queries, 3)
    expected = {(q, int(j)) for q in range(590, 600) for j in [j for j in np.lexsort((np.arange(600), -(v @ v[q]))) if j != q][:3]}
    assert {(r.query_id, r.vec_id) for r in got.collect()} == expected
