"""Rows handed to a stateful operator in bundles.

Spark hands a Python operator with state one row at a time, which costs far more
than the operator's own work on columns.  ``bundled`` therefore puts many rows of one
state key into a single row before the shuffle, and ``unbundled`` gives them back
as Arrow tables.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Size of the rows that a task gathers before it bundles them.
GATHERED_BYTES = 32 << 20


def bundled(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns ``keys`` and ``rows``, which holds many whole rows with equal keys."""
    keys = list(keys)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            gathered.append(batch)
            size += batch.nbytes
            if size >= GATHERED_BYTES:
                yield _by_key(gathered, keys)
                gathered, size = [], 0
        if sum(batch.num_rows for batch in gathered):
            yield _by_key(gathered, keys)

    return rows.mapInArrow(bundle, StructType([*(rows.schema[k] for k in keys), StructField("rows", BinaryType())]))


def _by_key(batches: list[pa.RecordBatch], keys: list[str]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    code = np.zeros(len(table), "int64")
    for key in keys:
        values = pa.concat_arrays(table[key].chunks).dictionary_encode("encode")
        code = code * len(values.dictionary) + values.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(code[order]) != 0))
    rows = table.take(order).combine_chunks()
    bundles = []
    for start, end in zip(starts, np.append(starts[1:], len(table))):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows.slice(start, end - start))
        bundles.append(sink.getvalue().to_pybytes())
    firsts = table.select(keys).take(order[starts]).combine_chunks()
    return pa.RecordBatch.from_arrays([*(pa.concat_arrays(c.chunks) for c in firsts.columns), pa.array(bundles, pa.binary())],
                                      names=[*keys, "rows"])


def unbundled(frames: Iterable[pd.DataFrame], most: int) -> Iterator[pa.Table]:
    """The rows of bundles, in tables that end with the bundle that brings them to ``most`` rows."""
    held, size = [], 0
    for frame in frames:
        for value in frame["rows"]:
            held.append(pa.ipc.open_stream(value).read_all())
            size += len(held[-1])
            if size >= most:
                yield pa.concat_tables(held)
                held, size = [], 0
    if held:
        yield pa.concat_tables(held)
