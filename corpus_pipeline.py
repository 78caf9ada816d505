"""From raw documents to packed training sequences.

Five stages, each working on all that the one before it kept: junk is rejected by
learned rules, repeated passages of lines are removed, one document of each group
of near copies is kept, long passages that earlier documents hold are removed,
and the rest is tokenised and packed.

    python -c "import corpus_pipeline as c; from orderlog.session import build_session; \
               c.run(build_session(), '/data').write.parquet('/data/sequences')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.llm import bpe, linededup, neardedup, packing, quality, spans
from orderlog.llm.columns import sized, stored

CAPACITY = 2048


def _counted(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` brought up to date after their text changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base checks and the rules learned from the ``labels`` table."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of three-line passages."""
    return _counted(linededup.remove_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    copies = neardedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(sized(copies), "doc_id", "left_anti").select(*docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 or more words that earlier ones hold."""
    return _counted(spans.remove_repeated_spans(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of ``CAPACITY`` tokens."""
    pieces = packing.cut_to_capacity(bpe.encode(docs, bpe.vocabulary("byte_bpe_50k.json")), CAPACITY)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), CAPACITY)


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", remove_lines),
    ("near-duplicate removal", drop_near_copies),
    ("passage dedup", remove_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
