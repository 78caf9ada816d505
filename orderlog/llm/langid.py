"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SIZES = (2, 3)  # characters in an n-gram
UNKNOWN = "und"
_BLOCK = 1 << 20  # characters hashed at a time
_LETTER = regex.compile(r"\p{L}")


def _blocks(texts: list[str]) -> Iterator[tuple[int, str]]:
    """Position and part of each text; parts of a long text overlap so that no n-gram is lost."""
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - max(SIZES) + 1), _BLOCK):
            yield i, text[at:at + _BLOCK + max(SIZES) - 1]


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the n-grams of lower-cased texts, and the text that each belongs to."""
    group: list[tuple[int, str]] = []
    size = 0

    def hashed():
        codes = np.frombuffer("".join(t for _, t in group).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = [len(t) for _, t in group]
        owner = np.repeat([i for i, _ in group], lengths)
        ends = np.repeat(np.cumsum(lengths), lengths)
        found, owners = [], []
        for n in SIZES:
            whole = np.arange(len(codes)) + n <= ends
            key = np.full(len(codes), n, np.uint32)
            for k in range(n):
                key[:len(codes) - k] = (key[:len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
            found.append((key >> np.uint32(17))[whole])
            owners.append(owner[whole])
        return np.concatenate(found), np.concatenate(owners)

    for i, text in _blocks([t.lower() for t in texts]):
        group.append((i, text))
        size += len(text)
        if size >= _BLOCK:
            yield hashed()
            group, size = [], 0
    if size:
        yield hashed()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language of one partition, as one array per language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang").text:
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for bucket, _ in ngrams(texts.tolist()):
                own += np.bincount(bucket, minlength=BUCKETS)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": own[at]})


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_probability: np.ndarray  # bucket x language


def fit(labelled: DataFrame, smoothing: float = 0.5) -> Model:
    """Count the n-grams of every row of ``labelled`` (text, lang); null or empty ones are skipped.

    Languages count as equally likely beforehand.  The driver receives one
    number per language and bucket.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text <> '' and lang is not null")
    counts = rows.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts.lang.unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[counts.bucket, [languages.index(x) for x in counts.lang]] += counts.n
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32) if languages else table)


def score(texts: list[str], model: Model) -> tuple[list[str], list[float]]:
    """Most likely language of each text and its probability."""
    total = np.zeros((len(texts), len(model.languages)))
    for bucket, owner in ngrams(texts):
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(owner, weights=model.log_probability[bucket, k], minlength=len(texts))
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] for b in best], share.tolist()


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when nothing was learned.  Equally likely languages go by name.
    """
    # One number per language and bucket: about 130 kB a language.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                known = [i for i, t in enumerate(rows.text) if t and _LETTER.search(t)] if shared.value.languages else []
                lang, share = [UNKNOWN] * len(rows), [0.0] * len(rows)
                if known:
                    for i, name, p in zip(known, *score([rows.text.iloc[i] for i in known], shared.value)):
                        lang[i], share[i] = name, p
                yield pd.DataFrame({"doc_id": rows.doc_id, "lang_pred": lang, "score": share})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, lang_pred string, score double")
