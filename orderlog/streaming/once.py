"""Reading a topic that was written at least once so that each record counts once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.streaming.bundles import bundled
from orderlog.streaming.stateful import FirstDeliveries

#: State keys over which the positions of one source partition are dealt.  A prime number, so
#: positions with even gaps (every second or every hundredth one) still reach all of them.
LANES = 61


def first_deliveries(records: DataFrame, position: str = "seq", partition: str | Sequence[str] = (),
                     lanes: int = LANES) -> DataFrame:
    """The first delivery of every record of a stream, by the record's position in its source.

    Positions are whole numbers, unique within ``partition`` (one or more columns, if any).  They are
    remembered as intervals, so memory grows with gaps between them, not with records.
    Neighbouring positions go to different state keys, each of which sees every
    ``lanes``-th one, so no partition is held up by one task.
    """
    at = F.col(position)
    lane = F.pmod(at, F.lit(lanes))
    placed = records.withColumn("lane", lane).withColumn("place", F.expr(f"(`{position}` - pmod(`{position}`, {lanes})) div {lanes}"))
    keys = [*([partition] if isinstance(partition, str) else partition), "lane"]
    return bundled(placed.where(F.col("place").isNotNull()), keys).groupBy(*keys).transformWithStateInPandas(
        FirstDeliveries(records.columns), outputStructType=records.schema, outputMode="Append", timeMode="None")
