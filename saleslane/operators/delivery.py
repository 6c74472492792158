"""Topic health: where messages landed, acknowledgements, offsets and producer runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.functions.timecols import MICROS_PER_HOUR, floor_div, seconds_between, utc_hour
from saleslane.operators.scans import exact_percentiles, keyed_scan

# Offsets are scanned in ranges of this many offsets per (topic, partition).
OFFSET_BUCKET = 1_000_000


def delivery_summary(messages: DataFrame) -> DataFrame:
    """Messages and offset range per (topic, partition) present in the topic."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def delivery_latency_percentiles(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Exact p50/p99 and max acknowledgement latency per (partition, UTC hour of the message)."""
    ok = reports.where(F.col("error").isNull()).select("topic", "partition", "offset", "reported_at")
    msgs = messages.select("topic", "partition", "offset", "timestamp").dropDuplicates(["topic", "partition", "offset"])
    joined = ok.join(msgs, ["topic", "partition", "offset"])
    lat = joined.select(
        "partition", utc_hour("timestamp").alias("hour"), (seconds_between("reported_at", "timestamp") * 1000.0).alias("latency_ms")
    )
    # The largest latency is the 1 percentile of the same ranked pass.
    pct = exact_percentiles(lat, ["partition", "hour"], "latency_ms", {"p50": 0.5, "p99": 0.99, "max_ms": 1.0})
    return pct.select("partition", "hour", F.col("rows").alias("reports"), "p50", "p99", "max_ms")


def reconcile_delivery_reports(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Unacknowledged messages, acknowledgements without a message, and failed sends."""
    ok = reports.where(F.col("error").isNull())
    keys = ["topic", "partition", "offset"]
    no_report = messages.join(ok.select(*keys).distinct(), keys, "left_anti").select(
        F.lit("no_report").alias("status"), "topic", "partition", "offset", F.col("key").cast("string").alias("key")
    )
    missing = ok.join(messages.select(*keys).distinct(), keys, "left_anti").select(
        F.lit("missing_message").alias("status"), "topic", "partition", "offset", "key"
    )
    failed = reports.where(F.col("error").isNotNull()).select(
        F.lit("failed").alias("status"), "topic", "partition", "offset", "key"
    )
    return no_report.unionByName(missing).unionByName(failed)


def failed_sends_by_error(reports: DataFrame) -> DataFrame:
    """Failed sends and distinct keys per (error text, UTC hour)."""
    failed = reports.where(F.col("error").isNotNull())
    return failed.groupBy("error", utc_hour("reported_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("key").alias("distinct_keys")
    )


def partition_offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Holes in each partition's offset sequence.

    Offsets are scanned in ranges of ``bucket`` offsets per partition, so a
    topic with few partitions still spreads the scan over many tasks.
    """
    offsets = messages.select("topic", "partition", "offset").distinct()
    scanned = keyed_scan(
        offsets,
        keys=["topic", "partition"],
        order=["offset"],
        bucket=(F.col("offset") / F.lit(bucket)).cast("long"),
        previous={"_prev": F.col("offset")},
    )
    gaps = scanned.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def producer_run_throughput(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Messages, active minutes and peak minute per producer run, against the configured rate.

    Each run is listed once per clock hour it touches, so messages join on their hour.
    """
    end = F.coalesce(F.col("stopped_at"), F.timestamp_micros(F.unix_micros("started_at") + F.col("run_seconds").cast("long") * 1_000_000))
    r = runs.select("run_id", "started_at", end.alias("_end"), "rows_per_second")
    hour = lambda c: floor_div(F.unix_micros(c), MICROS_PER_HOUR)
    by_hour = r.where("started_at < _end").withColumn("hour", F.explode(F.sequence(hour("started_at"), hour("_end"))))
    m = messages.select("timestamp", hour("timestamp").alias("hour"))
    inside = m.join(by_hour, "hour").where("timestamp >= started_at and timestamp < _end")
    minute = F.floor(seconds_between(F.col("timestamp"), F.col("started_at")) / 60).cast("long")
    per_minute = inside.groupBy("run_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    per_run = per_minute.groupBy("run_id").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("active_minutes"), F.max("n").alias("peak_per_minute")
    )
    out = r.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("active_minutes", F.lit(0)).cast("long").alias("active_minutes"),
        F.coalesce("peak_per_minute", F.lit(0)).cast("long").alias("peak_per_minute"),
        (F.col("rows_per_second").cast("long") * 60).alias("configured_per_minute"),
    )


def store_landing_lag(current: DataFrame, documents: DataFrame) -> DataFrame:
    """Seconds from message to document insert, per UTC hour of the message."""
    inserted = F.conv(F.substring("_id", 1, 8), 16, 10).cast("long")
    docs = documents.where(F.col("transactionId").isNotNull()).select("transactionId", inserted.alias("_ins"))
    msgs = current.select("transactionId", "timestamp")
    joined = docs.join(msgs, "transactionId")
    lag = F.col("_ins").cast("double") - F.unix_micros("timestamp") / 1e6
    return joined.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"), F.avg(lag).alias("avg_lag"), F.max(lag).alias("max_lag")
    )


# Reference SQL (DuckDB) over the raw tables ``tx_messages``, ``delivery_reports``, ``producer_runs``
# and the view ``current_transactions``.
DELIVERY_SUMMARY_SQL = """
select topic, partition, count(*) as messages, min("offset") as min_offset, max("offset") as max_offset
from tx_messages group by topic, partition
"""

FAILED_SENDS_BY_ERROR_SQL = """
select error, date_trunc('hour', reported_at) as hour, count(*) as failures, count(distinct key) as distinct_keys
from delivery_reports where error is not null group by 1, 2
"""

PARTITION_OFFSET_GAPS_SQL = """
with o as (select distinct topic, partition, "offset" from tx_messages),
l as (select *, lag("offset") over (partition by topic, partition order by "offset") as prev from o)
select topic, partition, prev + 1 as gap_start, "offset" - 1 as gap_end, "offset" - prev - 1 as missing
from l where "offset" - prev > 1
"""

RECONCILE_DELIVERY_REPORTS_SQL = """
with ok as (select * from delivery_reports where error is null)
select 'no_report' as status, m.topic, m.partition, m."offset", decode(m.key) as key from tx_messages m
where not exists (select 1 from ok where ok.topic = m.topic and ok.partition = m.partition and ok."offset" = m."offset")
union all
select 'missing_message', ok.topic, ok.partition, ok."offset", ok.key from ok
where not exists (select 1 from tx_messages m where ok.topic = m.topic and ok.partition = m.partition and ok."offset" = m."offset")
union all
select 'failed', topic, partition, "offset", key from delivery_reports where error is not null
"""

DELIVERY_LATENCY_PERCENTILES_SQL = """
with m as (select distinct topic, partition, "offset", timestamp from tx_messages),
j as (select m.partition, date_trunc('hour', m.timestamp) as hour,
             (epoch_us(r.reported_at) - epoch_us(m.timestamp)) / 1000.0 as latency_ms
      from delivery_reports r join m using (topic, partition, "offset") where r.error is null)
select partition, hour, count(*) as reports, quantile_cont(latency_ms, 0.5) as p50,
       quantile_cont(latency_ms, 0.99) as p99, max(latency_ms) as max_ms
from j group by 1, 2
"""

PRODUCER_RUN_THROUGHPUT_SQL = """
with r as (select run_id, started_at, coalesce(stopped_at, started_at + to_seconds(run_seconds)) as e, rows_per_second
           from producer_runs),
m as (select r.run_id, floor((epoch_us(t.timestamp) - epoch_us(r.started_at)) / 60e6) as minute
      from r join tx_messages t on t.timestamp >= r.started_at and t.timestamp < r.e),
pm as (select run_id, minute, count(*) as n from m group by 1, 2),
pr as (select run_id, sum(n) as messages, count(*) as active_minutes, max(n) as peak from pm group by 1)
select r.run_id, coalesce(pr.messages, 0) as messages, coalesce(pr.active_minutes, 0) as active_minutes,
       coalesce(pr.peak, 0) as peak_per_minute, r.rows_per_second * 60 as configured_per_minute
from r left join pr using (run_id)
"""

STORE_LANDING_LAG_SQL = """
with d as (select transactionId, cast(('0x' || substr(_id, 1, 8)) as bigint) as ins from tx_documents
           where transactionId is not null),
j as (select date_trunc('hour', c.timestamp) as hour, d.ins - epoch_us(c.timestamp) / 1e6 as lag
      from d join current_transactions c using (transactionId))
select hour, count(*) as documents, avg(lag) as avg_lag, max(lag) as max_lag from j group by 1
"""
