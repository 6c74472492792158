"""The sales topic as a batch or streaming DataFrame, and publishing to it.

A Kafka topic and a folder of Parquet files with the Kafka source's columns
yield the same envelope (key, value, topic, partition, offset, timestamp,
timestampType), so nothing downstream knows which transport fed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from saleslane.schema import ENVELOPE_SCHEMA


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The whole topic stand-in (a Parquet file or folder) as a batch DataFrame."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file, or a folder of them, as a stream, read from its earliest file.

    Spark streams a single file only if the path is a pattern.  What is called
    ``*.parquet`` may be a file or a folder, so it is read by a pattern that
    matches this name alone.
    """
    if path.endswith(".parquet"):
        path = path.removesuffix(".parquet") + "{.parquet}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic stand-in (a Parquet file or folder) as a stream, read from its earliest file."""
    return read_parquet_stream(spark, path, ENVELOPE_SCHEMA, max_files_per_trigger)


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to one topic."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka package on the classpath)."""
    extra = {}
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = max_offsets_per_trigger
    if min_partitions:
        extra["minPartitions"] = min_partitions
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets, **extra)).load()


def publish(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write key/value messages (plus topic and timestamp when present) to a folder stand-in.

    A failed write fails the Spark job, so a send is never silently lost.
    """
    cols = [c for c in ("key", "value", "topic", "partition", "offset", "timestamp") if c in messages.columns]
    messages.select(*cols).write.mode(mode).parquet(path)


def kafka_writer(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Writer that sends a stream's ``key`` and ``value`` to a Kafka topic; a failed send fails the stream."""
    writer = messages.select("key", "value").writeStream.format("kafka").option("checkpointLocation", checkpoint)
    return writer.option("kafka.bootstrap.servers", servers).option("topic", topic)


def offset_range(messages: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """Messages whose offset lies in ``[start, end)`` of their partition's range.

    The predicate is a disjunction of simple comparisons on ``partition`` and
    ``offset``, so Parquet scans push it down and skip row groups outside it.
    """
    cond = None
    for part, (start, end) in sorted(ranges.items()):
        c = (F.col("partition") == F.lit(part)) & (F.col("offset") >= F.lit(start)) & (F.col("offset") < F.lit(end))
        cond = c if cond is None else cond | c
    if cond is None:
        return messages.limit(0)
    return messages.where(cond)
