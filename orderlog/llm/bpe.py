"""Byte-level BPE encoding and decoding of whole texts.

Token ids are held as binary columns of little-endian unsigned 32-bit integers.
Short texts are encoded where they are.  A long text is cut into overlapping
chunks that are split into pre-tokens in parallel.  A chunk that starts inside a
pre-token soon falls back into step with the text: from the first boundary that
both chunks find in their overlap, they agree.  The text is cut at those
boundaries and the pieces are encoded in parallel.  Chunks whose overlap has no
common boundary, such as the middle of an endless word, stay together.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.columns import stored

#: How texts are split before merging, the same for both kinds of vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10  # characters


def _json_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a byte-level vocabulary that spells bytes as printable characters."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(data)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=4)
def _encoding(data: bytes) -> tiktoken.Encoding:
    if data.lstrip().startswith(b"{"):
        ranks = _json_ranks(data)
    else:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def _token_bytes(data: bytes) -> list[bytes]:
    encoding = _encoding(data)
    table = [b""] * (encoding.max_token_value + 1)
    for token in encoding.token_byte_values():
        table[encoding.encode_single_token(token)] = token
    return table


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file (.tiktoken ranks or .json); the folder defaults to TOKENIZER_DIR.

    The driver reads the file, of about a megabyte, and sends it along, so
    executors need no copy of their own.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _ids(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.asarray(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def boundaries(text: str) -> list[int]:
    """Starts of the pre-tokens of a text."""
    return [m.start() for m in regex.finditer(PATTERN, text)]


def _chunks(batches: Iterator[pd.DataFrame], chunk: int, overlap: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, doc_id, text in batch.itertuples(index=False):
            for n, at in enumerate(range(0, len(text), chunk)):
                piece = text[at:at + chunk + overlap]
                last = at + chunk >= len(text)
                starts = boundaries(piece)
                # What follows the chunk could still change its last two pre-tokens.
                safe = starts if last else starts[:-2]
                yield pd.DataFrame({"row": [row], "doc_id": [doc_id], "n": [n], "text": [piece],
                                    "head": [[s for s in starts[:-2] if s < overlap] if n else [0]],
                                    "tail": [[] if last else [s - chunk for s in safe if s >= chunk]]})


def _long_pieces(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Texts cut at boundaries that neighbouring chunks share: row, doc_id, piece, text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        lambda b: _chunks(b, chunk, overlap), f"row long, doc_id {id_type}, n int, text string, head array<int>, tail array<int>"), "chunks")
    order = Window.partitionBy("row").orderBy("n")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    cuts = (chunks.select("row", "n", F.when(F.col("n") == 0, 0).otherwise(common).alias("cut"))
            .withColumn("next", F.lead("cut").over(order)).withColumn("last", F.lead("n").over(order).isNull())
            .withColumn("piece", F.count("cut").over(order)))
    start = F.coalesce("cut", F.lit(0))
    end = F.when(F.col("last"), F.length("text")).otherwise(F.coalesce("next", F.lit(0)) + chunk)
    parts = chunks.drop("head", "tail").join(cuts, ["row", "n"]).withColumn("text", F.substr("text", start + 1, end - start))
    return (parts.groupBy("row", "piece").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("n", "text"))).alias("t"))
            .select("row", "doc_id", "piece", F.array_join("t.text", "").alias("text")))


def _mapper(data: bytes, work: Callable[[bytes, pd.DataFrame], pd.DataFrame]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                yield work(data, batch.iloc[at:at + 500])
    return run


def _encode_rows(data: bytes, rows: pd.DataFrame) -> pd.DataFrame:
    encoding = _encoding(data)
    return rows.drop(columns="text").assign(ids=[_ids(encoding, t) for t in rows.text])


def _join_rows(_: bytes, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": rows.doc_id, "ids": [b"".join(x["ids"] for x in p) for p in rows.pieces]})


def _decode_rows(data: bytes, rows: pd.DataFrame) -> pd.DataFrame:
    table = _token_bytes(data)
    return rows.assign(decoded=[b"".join([table[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in rows.ids])


def encode(docs: DataFrame, data: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id and token ``ids`` of every row of ``docs`` (doc_id, text), without special tokens.

    The ids are those of encoding the whole text at once.  A null text counts as
    empty and has no ids.  Repeated rows stay repeated.  ``data`` comes from
    ``vocabulary``.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~is_long).mapInPandas(_mapper(data, _encode_rows), f"doc_id {id_type}, ids binary")
    pieces = _long_pieces(docs.where(is_long), chunk, overlap)
    coded = pieces.mapInPandas(_mapper(data, _encode_rows), f"row long, doc_id {id_type}, piece long, ids binary")
    whole = (coded.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
             .mapInPandas(_mapper(data, _join_rows), f"doc_id {id_type}, ids binary"))
    return short.union(whole)


def decode(coded: DataFrame, data: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens of ``ids`` stand for, to doc_id and ids."""
    id_type = coded.schema["doc_id"].dataType.simpleString()
    return coded.select("doc_id", "ids").mapInPandas(_mapper(data, _decode_rows), f"doc_id {id_type}, ids binary, decoded binary")
