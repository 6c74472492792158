"""The streaming job: topic -> parse -> revenue -> collection, resumable from a checkpoint.

One append-mode query with no shuffle: scan, project, write.  The first run
reads the topic from its earliest offset; a restart on the same checkpoint
continues after the last committed batch.  The file sink records every
committed batch in its own log, so a batch replayed after a lost commit does
not land twice.  Keep the checkpoint and the output folder together: a fresh
checkpoint on an old output folder is skipped by the sink's batch log.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saleslane.functions.codec import parse_messages
from saleslane.functions.timecols import utc_day
from saleslane.schema import TRANSACTION_COLUMNS


def transactions_stream(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed sales from a (streaming or batch) message DataFrame: one row per message."""
    return parse_messages(messages, keep=keep)


def _trigger(writer, trigger: str | None):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def run_pipeline(
    source: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the job: parse ``source`` messages and append the twelve columns to ``sink_path``.

    ``trigger`` is None for Spark's default (as fast as data arrives),
    ``"availableNow"`` for a bounded run over what is there, or a processing
    interval such as ``"10 seconds"``.
    """
    rows = transactions_stream(source).select(*TRANSACTION_COLUMNS)
    writer = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start(sink_path)


def run_pipeline_to_mongodb(source: DataFrame, uri: str, database: str, collection: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """The same job landing in MongoDB (needs the MongoDB Spark connector)."""
    from saleslane.sources.store import mongodb_options

    rows = transactions_stream(source).select(*TRANSACTION_COLUMNS)
    writer = (
        rows.writeStream.format("mongodb").outputMode("append").option("checkpointLocation", checkpoint)
        .options(**mongodb_options(uri, database, collection))
    )
    return _trigger(writer, trigger).start()


def land_partitioned_by_day(source: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Append parsed sales to files partitioned by UTC sale day and currency.

    Rows with a null day or currency go to Spark's default (null) partition.
    The folders are named by ``currency_key``, a copy: a folder name cannot
    tell an empty currency from a null one, so ``currency`` stays in the files.
    """
    rows = transactions_stream(source).select(*TRANSACTION_COLUMNS, F.col("currency").alias("currency_key"))
    rows = rows.withColumn("day", utc_day("transactionDate"))
    writer = (
        rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .partitionBy("day", "currency_key")
    )
    return _trigger(writer, trigger).start(sink_path)


def await_done(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query
