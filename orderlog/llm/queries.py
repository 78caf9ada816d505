"""Corpus operators over the stored tables, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.llm import bpe, groupjoin, langid, linededup, neardedup, packing, quality, sharding, spans, topk
from orderlog.llm.columns import words


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def dedup_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without later copies of three-line passages, with the number of lines removed."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    return linededup.remove_repeated_lines(docs, "n_lines", "n_removed")


def shard_by_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(_read(spark, sf_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by base checks and by rules learned from the labelled ones."""
    docs = _read(spark, sf_dir, "documents")
    return quality.judge(docs, quality.fit(docs, _read(spark, sf_dir, "labels")))


def dedup_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents; the smallest id of each group is kept."""
    return neardedup.near_duplicates(_read(spark, sf_dir, "documents"))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from learning."""
    docs = _read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = langid.fit(docs.where(~held_out))
    return langid.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    coded = bpe.encode(_read(spark, sf_dir, "documents"), bpe.vocabulary("byte_bpe_50k.json"))
    pieces = packing.cut_to_capacity(coded, 2048)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)


def encode_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    data = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_read(spark, sf_dir, "documents"), data), data)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = topk.whole_vectors(_read(spark, sf_dir, "embeddings"))
    return topk.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def dedup_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that earlier documents hold; give a digest of the words kept."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    cut = spans.remove_repeated_spans(docs, "n_words", "n_removed")
    kept = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return cut.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def link_close_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles, exactly."""
    return groupjoin.link_similar(_read(spark, sf_dir, "documents"), 90, 3)
