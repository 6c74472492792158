"""Streaming aggregates kept up to date in a keyed store table.

The aggregation runs in update mode: each micro-batch emits the new totals of
the groups it touched, and ``foreachBatch`` replaces those groups' rows in the
store.  Totals survive restarts in the query's state store; the store table
is written as numbered versions (one per batch id), so a batch re-run after a
lost commit rewrites the same version and the merge stays idempotent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslane.functions.measures import finite_or_null
from saleslane.functions.timecols import MICROS_PER_DAY, utc_hour

VERSION = "store_version"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None before any row was written there."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_store(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Latest complete version of a keyed store table (empty if none yet), or the latest ``before`` a batch id."""
    all_versions = _read_or_none(spark, path)
    if all_versions is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        all_versions = all_versions.where(F.col(VERSION) < before)
    latest = all_versions.agg(F.max(VERSION)).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    return all_versions.where(F.col(VERSION) == F.lit(latest)).drop(VERSION)


def write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as the version of one batch, replacing what an earlier run of that batch wrote."""
    versioned = rows.withColumn(VERSION, F.lit(int(batch_id)))
    versioned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_batches(path: str, keys: list[str], after=None):
    """``foreachBatch`` function replacing the rows of touched keys in the store at ``path``.

    ``after(spark, path, schema, batch_id)`` runs once the new version is written.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_store(spark, path, batch.schema)
        touched = batch.select(*keys).distinct()
        kept = current.join(touched, _null_safe_keys(current, touched, keys), "left_anti")
        write_version(kept.unionByName(batch), path, batch_id)
        if after is not None:
            after(spark, path, batch.schema, batch_id)

    return apply


def emit_closed_windows(closed_path: str, horizon_days: int = 8, partitions: int | None = None):
    """``after`` hook emitting each hourly window when it closes, and again whenever a later row changes it.

    A window closes once messages of every topic partition have passed its end
    by ``horizon_days``, so a partition that lags behind keeps windows open.
    ``partitions`` is the topic's number of partitions; without it, those seen so
    far count.  Times can run backwards, so a row may still count after that: the
    window's new totals are emitted in that batch.  ``read_closed`` returns the last
    emitted row of each window.  A batch compares with what earlier batches
    emitted, so one that runs again emits the same rows in the same place.
    """
    keys, totals = ["window_start", "currency"], ["sales", "revenue"]

    def after(spark: SparkSession, path: str, schema, batch_id: int) -> None:
        store = read_store(spark, path, schema)
        clocks = store.where(F.col("partition").isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.min("last_message").alias("slowest")).first()
        if clocks["slowest"] is None or (partitions and clocks["n"] < partitions):
            return
        past = F.unix_micros("window_end") + horizon_days * MICROS_PER_DAY < F.unix_micros(F.lit(clocks["slowest"]))
        final = store.where(F.col("partition").isNull() & past).select(*keys, "window_end", *totals)
        emitted = read_closed(spark, closed_path, before=batch_id)
        if emitted is not None:
            same = _null_safe_keys(final, emitted, [*keys, *totals])
            final = final.join(emitted, same, "left_anti")
        write_version(final, closed_path, batch_id)

    return after


def read_closed(spark: SparkSession, closed_path: str, before: int | None = None) -> DataFrame | None:
    """The last emitted row of every closed window (of batches ``before`` an id), or None if none was emitted."""
    emitted = _read_or_none(spark, closed_path)
    if emitted is None:
        return None
    if before is not None:
        emitted = emitted.where(F.col(VERSION) < before)
    last = emitted.groupBy("window_start", "currency").agg(F.max_by(F.struct("window_end", "sales", "revenue"), VERSION).alias("last"))
    return last.select("window_start", "last.window_end", "currency", "last.sales", "last.revenue")


def running_totals(parsed: DataFrame) -> DataFrame:
    """Sales and revenue per (category, currency), every message counted."""
    return parsed.groupBy("productCategory", "currency").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum(finite_or_null("revenue")), F.lit(0.0)).alias("revenue")
    )


def _counts(horizon_days: int) -> Column:
    """Whether a parsed message's sale is dated and no more than ``horizon_days`` older than the message."""
    return F.col("transactionDate").isNotNull() & (
        F.unix_micros("transactionDate") >= F.unix_micros("timestamp") - F.lit(horizon_days * MICROS_PER_DAY)
    )


def _window_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count("window_start").alias("sales"),
        F.coalesce(F.sum(finite_or_null("revenue")), F.lit(0.0)).alias("revenue"),
        F.max("timestamp").alias("last_message"),
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


def hourly_revenue(parsed: DataFrame, horizon_days: int = 8) -> DataFrame:
    """Sales and revenue per (1-hour window of sale time, currency).

    A sale counts when it is no more than ``horizon_days`` older than its
    message (the producer looks back a week and runs for up to an hour);
    future-dated sales count.  The test is per row, not against a watermark
    driven by other rows, so the totals do not depend on how a stream is cut
    into batches.
    """
    fresh = parsed.where(_counts(horizon_days)).withColumn("window_start", utc_hour("transactionDate"))
    return _window_totals(fresh.groupBy("window_start", "currency")).select("window_start", "window_end", "currency", "sales", "revenue")


def hourly_revenue_and_clocks(parsed: DataFrame, horizon_days: int = 8) -> DataFrame:
    """``hourly_revenue`` with one more row per topic partition: ``last_message``, how far its messages have come.

    Both come from one aggregation, so a stream keeps them in one state: a row
    per hour and currency, and one per partition.  ``partition`` is null for windows.
    """
    window = F.struct(utc_hour("transactionDate").alias("window_start"), "currency", F.lit(None).cast("int").alias("partition"))
    clock = F.struct(F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("string").alias("currency"), "partition")
    keys = F.explode(F.array_compact(F.array(F.when(_counts(horizon_days), window), clock)))
    rows = parsed.select(keys.alias("key"), "revenue", "timestamp").select("key.*", "revenue", "timestamp")
    return _window_totals(rows.groupBy("window_start", "currency", "partition"))


def start_upsert_stream(aggregated: DataFrame, keys: list[str], store_path: str, checkpoint: str,
                        trigger: str | None = "availableNow", after=None) -> StreamingQuery:
    """Run an update-mode aggregate, upserting changed groups into ``store_path`` each batch."""
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        upsert_batches(store_path, keys, after)
    )
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# Reference SQL (DuckDB) for the hourly totals, over ``parsed_messages``.
HOURLY_REVENUE_SQL = """
select date_trunc('hour', transactionDate) as window_start,
       date_trunc('hour', transactionDate) + interval 1 hour as window_end, currency, count(*) as sales,
       coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as revenue
from parsed_messages
where transactionDate is not null and epoch_us(transactionDate) >= epoch_us(timestamp) - 8 * 86400000000
group by 1, 2, 3
"""
