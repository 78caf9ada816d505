"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.session import checkpoint_root, new_run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it.

    A plain reference inside a higher-order function may be inlined and so be
    evaluated again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def computed_once(fields: Column) -> Column:
    """The fields of a struct as columns, for use in ``select``.

    Generated rows are not merged with later projections, so costly fields that
    several later expressions use are computed once.
    """
    return F.inline(F.array(fields))


def words(text: Column) -> Column:
    """Words of a text in order; null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WORD_SPACE[1:], " " * (len(WORD_SPACE) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def fresh(name: str) -> str:
    """A column name that no input column has, for helper columns beside a caller's own."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large intermediate table as Parquet in the shared folder and continue from there."""
    spark: SparkSession = df.sparkSession
    path = f"{new_run_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, size: Column | None = None, limit: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcast if it is small enough, else for a shuffled join.

    The limit, some tens of megabytes, holds for the number of rows, or for the
    sum of ``size`` over them.
    """
    total = df.count() if size is None else df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df.hint("merge")


def rows_with_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose doc_id is among the distinct ``ids``; few ids leave the texts where they are."""
    return df.join(sized(ids), "doc_id", "left_semi")
