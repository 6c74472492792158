"""Synthetic sales for producer runs, as a batch of messages or a paced stream.

A producer run (a ``producer_runs`` row) sends ``rows_per_second`` messages per
second for ``run_seconds``; each sale's time lies in the run's look-back
window.  Row ``i`` of run ``r`` is drawn from one digest of (seed, r:i).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from saleslane.functions import draws as D
from saleslane.functions.codec import encode_messages
from saleslane.schema import (
    CURRENCIES, PAYMENT_METHODS, PRICE_MAX, PRICE_MIN, PRODUCT_BRANDS, PRODUCT_CATEGORIES, PRODUCT_IDS,
    PRODUCT_NAMES, QUANTITY_MAX, QUANTITY_MIN, SALE_COLUMNS,
)

# Rows generated from one record, and by one task.
CHUNK_ROWS = 10_000
TASK_ROWS = 1_000_000


def sale_columns(digest: Column, end: Column, lookback_seconds: Column) -> list[Column]:
    """The eleven sale fields drawn from a row's digest (slots 12..15 hold the UUID)."""
    return [
        D.random_uuid(digest).alias("transactionId"),
        D.random_choice(digest, 0, PRODUCT_IDS).alias("productId"),
        D.random_choice(digest, 1, PRODUCT_NAMES).alias("productName"),
        D.random_choice(digest, 2, PRODUCT_CATEGORIES).alias("productCategory"),
        D.random_price(digest, 3, PRICE_MIN, PRICE_MAX).alias("productPrice"),
        D.random_int(digest, 4, QUANTITY_MIN, QUANTITY_MAX).alias("productQuantity"),
        D.random_choice(digest, 5, PRODUCT_BRANDS).alias("productBrand"),
        D.random_choice(digest, 6, CURRENCIES).alias("currency"),
        D.random_username(digest, 7, 8, 9).alias("customerId"),
        D.random_time(digest, 10, end, lookback_seconds).alias("transactionDate"),
        D.random_choice(digest, 11, PAYMENT_METHODS).alias("paymentMethod"),
    ]


def generate_transactions(spark: SparkSession, n: int, end, lookback_seconds: int, seed: int,
                          num_partitions: int | None = None) -> DataFrame:
    """``n`` synthetic sales with times in [end - lookback_seconds, end], whole seconds back from ``end``."""
    ids = spark.range(0, int(n), numPartitions=num_partitions)
    hashed = ids.select(D.row_digest(F.lit(seed), F.col("id")).alias("_h"))
    return hashed.select(*sale_columns(F.col("_h"), F.lit(end), F.lit(int(lookback_seconds))))


def generate_run_sales(spark: SparkSession, runs: DataFrame, seed: int, num_partitions: int | None = None) -> DataFrame:
    """All sales of all runs: the eleven fields plus run_id, topic and send timestamp.

    Each run is cut into chunks of row numbers, which are dealt over the tasks
    before they are expanded, so generation is even however large a run is.
    """
    sized = runs.select(
        "run_id", "topic", "started_at", "window_end", "lookback_seconds", "rows_per_second", "run_seconds",
        (F.col("rows_per_second").cast("long") * F.col("run_seconds").cast("long")).alias("_n"),
    ).where("_n > 0")
    if num_partitions is None:
        total = sized.agg(F.sum("_n")).first()[0] or 0
        num_partitions = max(spark.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
    chunks = sized.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(CHUNK_ROWS).cast("long"))))
    last = F.least(F.col("_first") + CHUNK_ROWS, F.col("_n")) - 1
    rows = chunks.repartition(num_partitions).withColumn("_i", F.explode(F.sequence("_first", last)))
    i = F.col("_i")
    row_id = F.concat_ws(":", F.col("run_id").cast("string"), i.cast("string"))
    sent = F.timestamp_micros(F.unix_micros("started_at") + F.floor(i * F.lit(1_000_000) / F.col("rows_per_second")).cast("long"))
    # The digest is computed once per row; the projection below reads its slots.
    hashed = rows.select("run_id", "topic", "window_end", "lookback_seconds", sent.alias("timestamp"),
                         D.row_digest(F.lit(seed), row_id).alias("_h"))
    return hashed.select(
        *sale_columns(F.col("_h"), F.col("window_end"), F.col("lookback_seconds")),
        "run_id", "topic", "timestamp",
    )


def produce_transactions(spark: SparkSession, runs: DataFrame, seed: int) -> DataFrame:
    """Keyed JSON messages for every producer run: key, value, topic, timestamp."""
    sales = generate_run_sales(spark, runs, seed)
    return encode_messages(sales.select(*SALE_COLUMNS, "topic", "timestamp")).select("key", "value", "topic", "timestamp")


def stream_transactions(spark: SparkSession, run: dict, seed: int, seconds_per_batch: int = 1,
                        num_partitions: int | None = None) -> DataFrame:
    """A stream emitting the run's sales at ``rows_per_second`` per (simulated) second.

    Uses the ``rate-micro-batch`` source: each micro-batch carries
    ``rows_per_second * seconds_per_batch`` consecutive row numbers, so the
    output is the same however batches are timed.  Rows past the run's
    duration are not emitted; stop the query after ``run_seconds /
    seconds_per_batch`` batches (see ``run_generated_stream``).
    """
    per_batch = int(run["rows_per_second"]) * int(seconds_per_batch)
    total = int(run["rows_per_second"]) * int(run["run_seconds"])
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", per_batch).option(
        "advanceMillisPerBatch", 1000 * int(seconds_per_batch)
    )
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    src = reader.load().where(F.col("value") < F.lit(total))
    row_id = F.concat_ws(":", F.lit(str(run["run_id"])), F.col("value").cast("string"))
    hashed = src.select(D.row_digest(F.lit(seed), row_id).alias("_h"))
    return hashed.select(*sale_columns(F.col("_h"), F.lit(run["window_end"]), F.lit(int(run["lookback_seconds"]))))


def run_paced(writer: DataStreamWriter, run: dict, speed: float = 1.0) -> StreamingQuery:
    """Run a generated stream's writer at the run's pace for its duration, then stop.

    Every second of processing time one micro-batch emits the rows of the
    ``speed`` seconds that have gone by on the run's clock.  A batch that takes
    longer than its second delays the next ones; no rows are skipped.
    """
    seconds_per_batch = max(1, round(speed))
    batches = -(-int(run["run_seconds"]) // seconds_per_batch)
    interval = round(1000 * seconds_per_batch / speed)
    # Triggers fall on whole intervals of the clock: started between two, the second batch would come early.
    time.sleep((-time.time() * 1000 % interval) / 1000)
    query = writer.trigger(processingTime=f"{interval} milliseconds").start()
    try:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < batches):
            time.sleep(0.1)
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"generated stream failed: {exc}")
    return query


def run_generated_stream(spark: SparkSession, run: dict, seed: int, sink_path: str, checkpoint: str, speed: float = 1.0) -> StreamingQuery:
    """Land one run's generated sales as files, at the run's pace times ``speed``."""
    stream = stream_transactions(spark, run, seed, seconds_per_batch=max(1, round(speed)))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink_path)
    return run_paced(writer, run, speed)
