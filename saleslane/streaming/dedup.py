"""Streaming deduplication of transactionIds within a time horizon.

A message is dropped when an earlier-read message with the same
transactionId has a message timestamp at most ``horizon`` before its own;
otherwise it lands, even if a copy landed longer ago.  Each micro-batch
compares its messages with the previous copy in the batch and with a table of
the last time each id was seen.  Ids leave that table once message time has
passed them by the horizon plus a delay, so it stays bounded by recent ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslane.operators.scans import keyed_scan, materialize, time_bucket
from saleslane.streaming.upserts import VERSION, read_store, write_version

OUTPUT_SCHEMA = (
    "transactionId string, partition int, offset bigint, customerId string, currency string, "
    "revenue double, transactionDate timestamp"
)
OUTPUT_COLUMNS = ["transactionId", "partition", "offset", "customerId", "currency", "revenue", "transactionDate"]
HORIZON_MICROS = 86_400_000_000


def _with_previous_copy(rows: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``_m``, the message time in microseconds, and ``_prev``, that of the id's previous copy.

    The previous copy comes from ``keyed_scan``, so an id with a huge number
    of copies is still scanned in time ranges across many tasks.
    """
    return keyed_scan(
        rows.where(F.col("transactionId").isNotNull()).withColumn("_m", F.unix_micros("timestamp")),
        keys=["transactionId"],
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket("timestamp", bucket_seconds),
        previous={"_prev": F.col("_m")},
    )


def dedup_batches(path: str, horizon_micros: int = HORIZON_MICROS, delay_micros: int = HORIZON_MICROS):
    """``foreachBatch`` function landing kept messages in ``path``/kept and last-seen times in ``path``/seen.

    Both are written per batch id, and a batch reads only what earlier batches
    left, so a batch re-run after a lost commit replaces its own output.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.where(F.col("transactionId").isNotNull()).select(*OUTPUT_COLUMNS, "timestamp"))
        seen = read_store(batch.sparkSession, f"{path}/seen", "transactionId string, last long", before=batch_id)
        compared = _with_previous_copy(rows).join(seen, "transactionId", "left")
        earlier = F.greatest("_prev", "last")
        kept = compared.where(earlier.isNull() | (F.col("_m") - earlier > horizon_micros))
        write_version(kept.select(*OUTPUT_COLUMNS), f"{path}/kept", batch_id)

        new = rows.select("transactionId", F.unix_micros("timestamp").alias("last"))
        merged = seen.select("transactionId", "last").union(new).groupBy("transactionId").agg(F.max("last").alias("last"))
        latest = merged.agg(F.max("last")).first()[0]
        if latest is not None:
            recent = merged.where(F.col("last") >= latest - horizon_micros - delay_micros)
            write_version(recent, f"{path}/seen", batch_id)

    return apply


def start_dedup_stream(parsed: DataFrame, path: str, checkpoint: str, horizon_micros: int = HORIZON_MICROS,
                       trigger: str | None = "availableNow") -> StreamingQuery:
    """Deduplicate a parsed stream (with timestamp, partition, offset) into ``path``."""
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(dedup_batches(path, horizon_micros))
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_kept(spark, path: str) -> DataFrame:
    """Every message that the stream kept in ``path``."""
    return spark.read.schema(f"{OUTPUT_SCHEMA}, {VERSION} long").parquet(f"{path}/kept").select(*OUTPUT_COLUMNS)


def dedup_within_horizon_batch(parsed: DataFrame, horizon_micros: int = HORIZON_MICROS) -> DataFrame:
    """Batch form of the same rule, for backfills and checks: compare with the previous copy of each id."""
    scanned = _with_previous_copy(parsed)
    kept = scanned.where(F.col("_prev").isNull() | (F.col("_m") - F.col("_prev") > horizon_micros))
    return kept.select(*OUTPUT_COLUMNS)
