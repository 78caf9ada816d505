"""Replay of a stored log as a live stream, one micro-batch per range of positions.

Backfills, audits and restart drills need a stream whose micro-batches are known
in advance.  ``Replay`` writes each range of the log into a landing folder and
runs the streaming query over it until the range is processed; the query is
stopped while a range is being written, so a batch never sees half a range,
and every range after the first resumes the query from its checkpoint.

At the end of the input a single end-of-input marker can be fed: a row whose
event time lies beyond every window, so that the event-time watermark passes
every real window and append-mode operators emit their last windows.  Its own
window never closes, and callers drop it from outputs that list rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlog.session import new_run_folder, stateful_queries

# Earliest event time of the end-of-input marker: 2100-01-01T00:00:00Z in epoch milliseconds.
END_OF_INPUT_MS = 4_102_444_800_000
DAY_MS = 86_400_000

MIN_SPLITS = "spark.sql.files.minPartitionNum"

# Micro-batches of a replay: how many of equal width, or the first position of each.
Batches = int | Sequence[int]


def end_of_input(latest: int | None) -> int:
    """Event time of a marker that closes every window of an input whose highest event time is ``latest``."""
    return max(END_OF_INPUT_MS, (latest or 0) + DAY_MS)


def batch_of(position: Column, low: int, high: int, batches: int) -> Column:
    """Index of the equal-width position range holding ``position`` (0 .. batches - 1)."""
    span = high - low + 1
    return F.floor((position - F.lit(low)).cast("decimal(38,0)") * F.lit(batches) / F.lit(span)).cast("int")


def position_range(df: DataFrame, position: str) -> tuple[int, int]:
    """Lowest and highest position of a table (two numbers reach the driver)."""
    low, high = df.agg(F.min(position), F.max(position)).first()
    return int(low), int(high)


def equal_boundaries(low: int, high: int, batches: int) -> list[int]:
    """Start positions of ``batches`` equal-width ranges over [low, high], matching ``batch_of``."""
    span = high - low + 1
    return [low + -(-i * span // batches) for i in range(batches)]


def range_starts(df: DataFrame, position: str, batches: Batches) -> list[int]:
    """First positions of the micro-batches: ``batches`` equal-width ranges, or the positions given."""
    if isinstance(batches, int):
        return equal_boundaries(*position_range(df, position), batches)
    return sorted(set(batches))


@dataclass
class Replay:
    """Feeds ranges ``[boundaries[i], boundaries[i + 1])`` of ``source`` to a streaming query."""

    spark: SparkSession
    source: DataFrame
    position: str
    boundaries: Sequence[int]
    purpose: str = "replay"
    folder: str = field(default="")
    state_partitions: int | None = None

    def __post_init__(self):
        if not self.folder:
            self.folder = new_run_folder(self.spark, self.purpose)
        self.landing = f"{self.folder}/landing"
        self.checkpoint = f"{self.folder}/checkpoint"
        # An empty range makes the landing folder exist before the stream starts.
        self.source.limit(0).write.mode("append").parquet(self.landing)

    def stream(self) -> DataFrame:
        """The landing folder as a streaming DataFrame with the source's schema."""
        return self.spark.readStream.schema(self.source.schema).parquet(self.landing)

    def ranges(self) -> list[tuple[int, int | None]]:
        starts = list(self.boundaries)
        return [(lo, starts[i + 1] if i + 1 < len(starts) else None) for i, lo in enumerate(starts)]

    def feed(self, index: int) -> None:
        lo, hi = self.ranges()[index]
        cond = F.col(self.position) >= lo
        if index == 0:
            cond = F.lit(True)
        if hi is not None:
            cond = cond & (F.col(self.position) < hi)
        # A range lies close together in the source's files; small splits let all cores share it.
        splits = 2 * len(self.boundaries) * self.spark.sparkContext.defaultParallelism
        before = self.spark.conf.get(MIN_SPLITS, None)
        self.spark.conf.set(MIN_SPLITS, str(splits))
        try:
            self.source.where(cond).write.mode("append").parquet(self.landing)
        finally:
            if before is None:
                self.spark.conf.unset(MIN_SPLITS)
            else:
                self.spark.conf.set(MIN_SPLITS, before)

    def feed_rows(self, rows: DataFrame) -> None:
        rows.select(*self.source.columns).write.mode("append").parquet(self.landing)

    def run(self, start: Callable[[DataFrame, str], StreamingQuery | list[StreamingQuery]],
            end_marker: DataFrame | None = None) -> None:
        """Feed every range, processing each completely, then the optional end marker.

        ``start(stream, checkpoint)`` starts the query, or several queries fed by
        the same stream (each under its own folder below ``checkpoint``).  Queries
        are stopped and restarted from their checkpoints around every range.
        """
        for index in range(len(self.boundaries)):
            self.feed(index)
            self._process(start)
        if end_marker is not None:
            self.feed_rows(end_marker)
            self._process(start)
            # A batch without data lets the watermark raised by the marker evict the last windows.
            self._process(start)

    def _process(self, start: Callable[[DataFrame, str], StreamingQuery]) -> None:
        # A stateful query fixes its number of state partitions at its first start;
        # size it to the cluster's parallelism rather than the session's shuffle setting.
        partitions = self.state_partitions or self.spark.sparkContext.defaultParallelism
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            with stateful_queries(self.spark):
                started = start(self.stream(), self.checkpoint)
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)
        queries = started if isinstance(started, list) else [started]
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            if query.exception() is not None:
                raise query.exception()
