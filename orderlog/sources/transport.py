"""Topic records over Kafka or a landing folder, as tables or live streams.

Every reader returns the raw record layout of ``schemas.RAW_RECORD`` (topic,
partition, offset, record time, key and value as text), so decoding,
quarantine and the jobs run unchanged whichever transport carries the records.

Kafka needs Spark's Kafka connector on the classpath.  Streams resume from
their own checkpoint, not from consumer-group offsets; a fresh checkpoint
starts from the earliest retained record, which is also how the product
changelog is replayed in full on every fresh start.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlog.schemas import RAW_RECORD

KAFKA, FILES = "kafka", "files"

# Records (Kafka) or files (folder) of one micro-batch, unless a job names its own bound.
MAX_PER_TRIGGER = {KAFKA: 1_000_000, FILES: 100}


def kafka_records(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the raw record layout."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("bigint").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def published_columns(records: DataFrame, position: str, partition: str | None = None) -> DataFrame:
    """The Kafka sink's columns: ``value``, the ``key`` if there is one, and the record's source in the headers.

    A record written twice carries the same ``position`` (and ``partition``) header
    both times, by which consumers drop the repeat.
    """
    source = {"position": position} | ({"partition": partition} if partition else {})
    headers = F.array(*[F.struct(F.lit(name).alias("key"), F.col(column).cast("string").cast("binary").alias("value"))
                        for name, column in source.items()])
    key = [F.col("key").cast("string").alias("key")] if "key" in records.columns else []
    return records.select(*key, F.col("value").cast("string").alias("value"), headers.alias("headers"))


def _kafka_reader(reader, topics: Sequence[str], bootstrap_servers: str, options: Mapping[str, str] | None):
    reader = (reader.format(KAFKA).option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_topics(spark: SparkSession, topics: Sequence[str], transport: str = KAFKA, *,
                bootstrap_servers: str | None = None, folder: str | None = None,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Everything the topics hold now, as a table (earliest to latest offsets)."""
    if transport == KAFKA:
        reader = _kafka_reader(spark.read, topics, _required(bootstrap_servers, "bootstrap_servers"), options)
        return kafka_records(reader.option("endingOffsets", "latest").load())
    if transport == FILES:
        return _landed(spark.read.schema(RAW_RECORD), _required(folder, "folder"), options).where(
            F.col("topic").isin(*topics))
    raise ValueError(f"unknown transport {transport!r}; use {KAFKA!r} or {FILES!r}")


def read_topic_stream(spark: SparkSession, topics: Sequence[str], transport: str = KAFKA, *,
                      bootstrap_servers: str | None = None, folder: str | None = None,
                      max_per_trigger: int | None = None,
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """The topics as a live stream, resuming from the query's checkpoint or else the earliest record.

    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for a folder;
    ``MAX_PER_TRIGGER`` unless given), so a backlog is worked off in batches of a
    size the executors hold.
    """
    max_per_trigger = max_per_trigger or MAX_PER_TRIGGER.get(transport)
    if transport == KAFKA:
        reader = _kafka_reader(spark.readStream, topics, _required(bootstrap_servers, "bootstrap_servers"), options)
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return kafka_records(reader.load())
    if transport == FILES:
        reader = spark.readStream.schema(RAW_RECORD).option("maxFilesPerTrigger", str(max_per_trigger))
        return _landed(reader, _required(folder, "folder"), options).where(F.col("topic").isin(*topics))
    raise ValueError(f"unknown transport {transport!r}; use {KAFKA!r} or {FILES!r}")


def _landed(reader, folder: str, options: Mapping[str, str] | None) -> DataFrame:
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.parquet(folder)


def topic_writer(records: DataFrame, topic: str, transport: str = KAFKA, *, checkpoint: str,
                 bootstrap_servers: str | None = None, folder: str | None = None, position: str = "seq",
                 partition: str | None = None, exactly_once: bool = False,
                 options: Mapping[str, str] | None = None) -> DataStreamWriter:
    """A stream writer publishing ``records`` (a ``value`` column, optionally ``key``) to a topic.

    Kafka delivery is at least once: a batch replayed after a failure may be
    written again, and Kafka assigns partitions and offsets (see
    ``published_columns`` for dropping repeats).  A folder is
    written exactly once: the file sink lists each committed batch in its own
    log, so a replayed batch replaces rather than repeats, and readers of the
    folder see only committed batches.  Landed records take their offset from
    the ``position`` column (and their partition from ``partition``, else 0),
    so the same input always lands under the same identity.
    """
    if transport == KAFKA:
        if exactly_once:
            raise ValueError("Spark's Kafka sink delivers at least once; publish exactly once to a folder")
        writer = (published_columns(records, position, partition).writeStream.format(KAFKA)
                  .option("kafka.bootstrap.servers", _required(bootstrap_servers, "bootstrap_servers"))
                  .option("topic", topic))
    elif transport == FILES:
        key = F.col("key").cast("string") if "key" in records.columns else F.lit(None).cast("string")
        landed = records.select(
            F.lit(topic).alias("topic"),
            (F.col(partition).cast("int") if partition else F.lit(0)).alias("src_partition"),
            F.col(position).cast("bigint").alias("src_offset"),
            F.current_timestamp().alias("record_ts"),
            key.alias("msg_key"),
            F.col("value").cast("string").alias("value"))
        writer = (landed.writeStream.format("parquet").option("path", _required(folder, "folder"))
                  .outputMode("append"))
    else:
        raise ValueError(f"unknown transport {transport!r}; use {KAFKA!r} or {FILES!r}")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.option("checkpointLocation", checkpoint)


def console_batches(lines: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that prints the first column of ``lines(batch)`` whole, row by row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        texts = lines(batch)
        print_lines(texts, texts.columns[0])
    return write


def print_lines(texts: DataFrame, column: str) -> None:
    """Print a text column whole, row by row.

    Tasks join and compress many lines at a time, so the driver only unpacks and
    prints them; it holds one compressed partition at a time.
    """
    def joined(batches):
        for batch in batches:
            if batch.num_rows:
                lines = b"\n".join(b"None" if line is None else line for line in batch.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(lines, 1)], pa.binary())], ["lines"])

    chunks = texts.select(F.col(column).cast("binary")).mapInArrow(joined, "lines binary").persist(StorageLevel.DISK_ONLY)
    try:
        # All tasks prepare their lines at once; the iterator then fetches one partition after the other.
        chunks.count()
        for row in chunks.toLocalIterator():
            print(zlib.decompress(row[0]).decode("utf-8", "replace"))
    finally:
        chunks.unpersist()


def _required(value: str | None, name: str) -> str:
    if not value:
        raise ValueError(f"{name} is required for this transport")
    return value
