"""Streaming alerts for customers who buy unusually often within an hour.

Messages are read in the order of (timestamp, partition, offset).  A customer's
recent sales are the distinct transactionIds among their messages of the last
hour, so retries and replays never count twice.  The message that brings them
to five raises an alert; the next one needs the number to fall below five first.

A message is compared with earlier ones at most an hour old, and the question
whether an alert is already on needs those messages' own last hour.  So each
batch starts from the messages of the two hours before it, kept in a table, and
a busy customer's messages are scanned in time ranges that overlap by two hours,
in many tasks.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslane.functions.timecols import MICROS_PER_HOUR, floor_div
from saleslane.operators.scans import materialize
from saleslane.streaming.upserts import VERSION, read_store, write_version

ALERT_SCHEMA = (
    "partition int, offset bigint, customerId string, transactionId string, burst_start timestamp, alerted_at timestamp"
)
SALE_SCHEMA = "customerId string, transactionId string, partition int, offset bigint, at bigint"
RANGE_HOURS = 8


def purchase_alerts(sales: DataFrame, least_sales: int = 5) -> DataFrame:
    """Alerts raised by the rows of ``sales`` (SALE_SCHEMA and a boolean ``seen``) that were not seen before.

    ``at`` is the message time in microseconds.  Rows are sorted by customer and
    time and read once; memory holds one customer's last hour.
    """
    width = RANGE_HOURS * MICROS_PER_HOUR
    slot = floor_div(F.col("at"), width)
    next_slot = F.when(F.col("at") >= (slot + 1) * width - 2 * MICROS_PER_HOUR, F.struct((slot + 1).alias("slot"), F.lit(True).alias("before")))
    slots = F.explode(F.array_compact(F.array(F.struct(slot.alias("slot"), F.col("seen").alias("before")), next_slot)))
    placed = sales.select("customerId", slots.alias("in"), "at", "partition", "offset", "transactionId")
    placed = placed.select("customerId", "in.slot", "in.before", "at", "partition", "offset", "transactionId")
    in_order = placed.repartition("customerId", "slot").sortWithinPartitions("customerId", "slot", "at", "partition", "offset")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanned, recent, ids, reached = None, deque(), Counter(), False
        for batch in batches:
            alerts = []
            for customer, slot, before, at, partition, offset, sale in batch.itertuples(index=False, name=None):
                if scanned != (customer, slot):
                    scanned, recent, ids, reached = (customer, slot), deque(), Counter(), False
                while recent and recent[0][0] < at - MICROS_PER_HOUR:
                    _, old = recent.popleft()
                    ids[old] -= 1
                    if not ids[old]:
                        del ids[old]
                recent.append((at, sale))
                ids[sale] += 1
                if not before and len(ids) >= least_sales and not reached:
                    alerts.append((partition, offset, customer, sale, recent[0][0], at))
                reached = len(ids) >= least_sales
            yield pd.DataFrame(alerts, columns=["partition", "offset", "customerId", "transactionId", "burst_start", "alerted_at"])

    found = in_order.mapInPandas(scan, "partition int, offset bigint, customerId string, transactionId string, burst_start bigint, alerted_at bigint")
    times = {c: F.timestamp_micros(c) for c in ("burst_start", "alerted_at")}
    return found.withColumns(times)


def alert_batches(path: str, least_sales: int = 5):
    """``foreachBatch`` function landing alerts in ``path``/alerts and the last two hours' sales in ``path``/recent.

    Both are written per batch id, and a batch reads only what earlier batches
    left, so a batch re-run after a lost commit replaces its own output.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(F.col("transactionId").isNotNull() & F.col("customerId").isNotNull())
        new = named.select("customerId", "transactionId", "partition", "offset", F.unix_micros("timestamp").alias("at"))
        recent = read_store(batch.sparkSession, f"{path}/recent", SALE_SCHEMA, before=batch_id)
        sales = materialize(new.withColumn("seen", F.lit(False)).unionByName(recent.withColumn("seen", F.lit(True))))
        write_version(purchase_alerts(sales, least_sales), f"{path}/alerts", batch_id)
        latest = sales.agg(F.max("at")).first()[0]
        if latest is not None:
            write_version(sales.where(F.col("at") >= latest - 2 * MICROS_PER_HOUR).drop("seen"), f"{path}/recent", batch_id)

    return apply


def start_alert_stream(parsed: DataFrame, path: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Watch a parsed stream (with timestamp, partition, offset) and append alerts under ``path``."""
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert_batches(path))
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every alert raised so far."""
    stored = spark.read.schema(f"{ALERT_SCHEMA}, {VERSION} bigint").parquet(f"{path}/alerts")
    return stored.drop(VERSION)
