"""The whole corpus pipeline on documents made up for this test, each planted for one stage."""

import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from orderlog.llm import bpe


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    rng = random.Random(3)
    line = lambda junk=False: " ".join(f"w{rng.randrange(10**6)}" + ("##" if junk else "") for _ in range(10))
    lines = {i: [line(i % 5 == 4) for _ in range(6)] for i in range(400)}
    own = {i: "\n".join(x) for i, x in lines.items()}
    junk = {i for i in own if i % 5 == 4}
    # A near copy on one line, so that no lines are shared.
    texts = own | {1000: own[0].replace("\n", " ").rsplit(" ", 1)[0] + " changed"}
    own |= {1001: "\n".join(line() for _ in range(8)), 1002: "\n".join(line() for _ in range(8))}
    texts[1001] = own[1001] + "\n" + "\n".join(lines[1][:3])  # three lines of an earlier document
    texts[1002] = own[1002] + "\n" + own[2].replace("\n", " ")  # an earlier document as one long line
    texts |= {1003: None, 1004: "", 1005: "too short to keep"}

    folder = tempfile.mkdtemp(prefix="orderlog-corpus-")
    (spark.createDataFrame(list(texts.items()), "doc_id long, text string")
     .select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.length("text").alias("n_chars"), F.lit("piece").alias("ranges"))
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(i, int(i not in junk), 0) for i in lines], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    got = corpus_pipeline.run(spark, folder).collect()
    kept = (set(lines) - junk) | {1001, 1002}
    assert {r.doc_id for r in got} == kept

    expected = spark.createDataFrame([(i, own[i]) for i in kept], "doc_id long, text string")
    # Ids are four bytes each, and an end token follows every document.
    n_tokens = {r.doc_id: r.n + 1 for r in bpe.encode(expected, bpe.vocabulary("byte_bpe_50k.json")).select("doc_id", (F.length("ids") / 4).cast("int").alias("n")).collect()}
    lengths, sequences = dict.fromkeys(kept, 0), {}
    for r in got:
        lengths[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    # A removed passage may leave the white space before it.
    assert all(0 <= lengths[i] - n_tokens[i] <= (1 if i > 1000 else 0) for i in kept)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= corpus_pipeline.CAPACITY
