"""Running maximum over the rows that arrived earlier, without a global sort.

Arrival-order semantics (the event-time watermark, the product version an order
sees) need, for every row, the maximum of some value over all earlier rows,
either across the whole log or within one key.  A window function ordered over
the whole log would move every row into one task, and a window partitioned by
a hot product key would move a third of the log into one task.

Instead the arrival position is cut into buckets of ``width`` positions, and
the buckets into blocks of ``BUCKETS_PER_BLOCK``:

1. per (key, bucket) the maximum is aggregated, with map-side partial
   aggregation, into a bucket table that is far smaller than the log;
2. the maximum of all earlier buckets is the larger of a running maximum over
   the buckets of the same block and one over whole earlier blocks;
3. inside each (key, bucket) a window gives the running maximum of earlier rows
   in the same bucket;
4. the two are joined on (key, bucket), by which the rows are already
   partitioned, and combined with ``greatest``.

Where positions are unique, as ``seq`` is, a group never holds more than
``width`` rows, whatever the key skew, the gaps between positions or the length
of the log.  Positions that repeat, such as record times, take their width from
``width_for_rate``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 15
BUCKETS_PER_BLOCK = 1 << 15
# About one second of a microsecond position.
RATE_SLOT = 1 << 20

_BUCKET = "_scan_bucket"
_BLOCK = "_scan_block"
_VALUE = "_scan_value"
_BUCKET_MAX = "_scan_bucket_max"
_BLOCK_MAX = "_scan_block_max"
_PREFIX = "_scan_prefix"
_INNER = "_scan_inner"


def width_for_rate(positions: DataFrame, position: Column, rows_per_bucket: int = ROWS_PER_BUCKET,
                   slot: int = RATE_SLOT) -> int:
    """Bucket width for positions that repeat, from the busiest ``slot`` of the log.

    A bucket of several slots holds at most about ``rows_per_bucket`` rows, and one
    narrower than a slot at most that slot's rows.  Stray positions far from the
    others change nothing.  One number reaches the driver.
    """
    busiest = (positions.select(_floor_div(position, slot).alias(_BUCKET)).groupBy(_BUCKET).count()
               .agg(F.max("count")).first()[0])
    return max(1, slot * rows_per_bucket // (busiest or 1))


def _floor_div(position: Column, width: int) -> Column:
    """Exact floor division of a BIGINT column."""
    size = F.lit(int(width)).cast("bigint")
    return F.call_function("div", position - F.pmod(position, size), size)


def bucket_of(position: str, width: int) -> Column:
    """The bucket of ``width`` positions that holds a BIGINT position."""
    return _floor_div(F.col(position), width)


def _earlier_buckets(per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Per (key, bucket), the maximum over all earlier buckets of the key."""
    def before(partition: list[str], order: str):
        return Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    blocked = per_bucket.withColumn(_BLOCK, bucket_of(_BUCKET, BUCKETS_PER_BLOCK))
    blocks = blocked.groupBy(*keys, _BLOCK).agg(F.max(_BUCKET_MAX).alias(_BLOCK_MAX))
    blocks = blocks.select(*keys, _BLOCK, F.max(_BLOCK_MAX).over(before(keys, _BLOCK)).alias(_BLOCK_MAX))
    inside = blocked.withColumn(_PREFIX, F.max(_BUCKET_MAX).over(before([*keys, _BLOCK], _BUCKET)))
    return inside.join(blocks, [*keys, _BLOCK]).select(
        *keys, _BUCKET, F.greatest(_PREFIX, _BLOCK_MAX).alias(_PREFIX))


def max_before(df: DataFrame, value: Column, order: Sequence[str], keys: Sequence[str] = (),
               width: int | None = None, out: str = "maxBefore",
               attach: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows with the same ``keys`` that come
    earlier in ``order``.

    ``order`` lists BIGINT-compatible columns forming a total order within each key;
    the first one is bucketed, ``width`` positions at a time.  Rows whose ``value`` is
    null contribute nothing, so a caller can mark which rows feed the maximum and
    which only read it.  ``out`` is null when no earlier row contributes.  Keys are
    not null.  ``attach`` may add columns to the per-(key, bucket) table before it is
    joined back (for example a per-key attribute, which then reaches the rows
    without a join on the bare key).
    """
    order = list(order)
    keys = list(keys)
    rows = df.withColumn(_VALUE, value).withColumn(_BUCKET, bucket_of(order[0], width or ROWS_PER_BUCKET))

    prefix = _earlier_buckets(rows.groupBy(*keys, _BUCKET).agg(F.max(_VALUE).alias(_BUCKET_MAX)), keys)
    if attach is not None:
        prefix = attach(prefix)

    earlier_rows = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn(_INNER, F.max(_VALUE).over(earlier_rows))
    joined = rows.join(prefix, [*keys, _BUCKET], "left")
    return (joined.withColumn(out, F.greatest(F.col(_PREFIX), F.col(_INNER)))
            .drop(_VALUE, _BUCKET, _PREFIX, _INNER))
