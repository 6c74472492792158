"""Jobs that land data: batch and streaming loads, merges, backfills, models, compaction.

Each job writes under a fresh run folder inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) unless given explicit paths, and
returns what it wrote, read back.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslane.functions.codec import parse_messages
from saleslane.operators import forecast as FC
from saleslane.operators import quality as Q
from saleslane.operators import sharing as SH
from saleslane.operators.profiles import latest_customer_profile
from saleslane.operators.repair import repaired_sales
from saleslane.operators.scans import materialize
from saleslane.operators.store import encode_store_as_messages as encode_docs
from saleslane.operators.store import merge_into_collection
from saleslane.operators.versions import current_transactions, latest_transaction_version, parsed_with_envelope
from saleslane.plans.tables import documents, messages, table, table_path
from saleslane.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from saleslane.session import work_folder
from saleslane.sources import generator as G
from saleslane.sources.topic import offset_range, publish, read_parquet_stream, read_topic_stream
from saleslane.streaming import alerts as A
from saleslane.streaming import dedup as DD
from saleslane.streaming import joins as J
from saleslane.streaming import pipeline as PL
from saleslane.streaming import upserts as U


def _out(spark: SparkSession, job: str, path: str | None) -> str:
    return path or work_folder(spark, job)


def batch_transactions_from_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Backfill: parse the whole topic once and write the job's rows to ``out``."""
    out = _out(spark, "batch_transactions", out)
    parse_messages(messages(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(out)


def stream_transactions_to_store(spark: SparkSession, folder: str, out: str | None = None,
                                 trigger: str = "availableNow") -> DataFrame:
    """The streaming job over the topic stand-in, run until the backlog is landed."""
    base = _out(spark, "stream_transactions", out)
    source = read_topic_stream(spark, table_path(folder, "tx_messages"))
    PL.await_done(PL.run_pipeline(source, f"{base}/collection", f"{base}/checkpoint", trigger=trigger))
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{base}/collection")


def write_collection(merged: DataFrame, out: str) -> DataFrame:
    """Write a merged collection and read it back in the twelve-column schema."""
    merged.write.mode("overwrite").parquet(out)
    return merged.sparkSession.read.schema(TRANSACTION_SCHEMA).parquet(out)


def upsert_transactions_into_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the topic's current transactions into the collection, keyed by transactionId."""
    out = _out(spark, "upsert", out)
    source = latest_transaction_version(messages(spark, folder))
    merged = merge_into_collection(documents(spark, folder).select(*TRANSACTION_COLUMNS), source)
    return write_collection(merged, out)


def whole_offset_ranges(msgs: DataFrame) -> dict[int, tuple[int, int]]:
    """Per-partition [first, last + 1) offsets; one row per topic partition reaches the Spark driver."""
    rows = msgs.groupBy("partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b")).collect()
    return {int(r["partition"]): (int(r["a"]), int(r["b"]) + 1) for r in rows if r["partition"] is not None}


def backfill_offset_range(spark: SparkSession, folder: str, ranges: dict[int, tuple[int, int]] | None = None,
                          out: str | None = None) -> DataFrame:
    """Reprocess the given per-partition offset ranges into the collection.

    Only messages in range are read (the range predicate is pushed to the
    scan); their latest version per transactionId replaces the stored
    documents of that id.  Without ``ranges`` the whole topic is reprocessed.
    """
    out = _out(spark, "backfill", out)
    msgs = messages(spark, folder)
    ranges = ranges if ranges is not None else whole_offset_ranges(msgs)
    source = latest_transaction_version(offset_range(msgs, ranges))
    merged = merge_into_collection(documents(spark, folder).select(*TRANSACTION_COLUMNS), source)
    return write_collection(merged, out).select(*BACKFILL_COLUMNS)


def encode_store_as_messages(spark: SparkSession, folder: str, topic: str = "shop.sales.v1", out: str | None = None) -> DataFrame:
    """Landed documents re-encoded as keyed JSON messages and written to a topic folder."""
    out = _out(spark, "encoded_store", out)
    publish(encode_docs(documents(spark, folder), topic), out, mode="overwrite")
    return spark.read.parquet(out).select("key", "value", "topic")


def produce_transactions(spark: SparkSession, folder: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Generate every producer run's sales and publish them to a topic folder."""
    out = _out(spark, "produced", out)
    publish(G.produce_transactions(spark, table(spark, folder, "producer_runs"), seed), out, mode="overwrite")
    return spark.read.parquet(out).select("key", "value", "topic", "timestamp")


def stream_generated_transactions(spark: SparkSession, folder: str, run_id: int | None = None, seed: int = 42,
                                  speed: float = 240.0, out: str | None = None) -> DataFrame:
    """Emit one producer run's sales as a paced stream until the run's duration is over, and land them.

    ``speed`` is how much faster than the run the clock goes: at 1 the stream
    emits ``rows_per_second`` rows in every second and takes as long as the run;
    by default an hour's run is replayed in a quarter of a minute.
    """
    runs = table(spark, folder, "producer_runs")
    chosen = runs.where(F.col("run_id") == run_id) if run_id is not None else runs.orderBy("run_id").limit(1)
    row = chosen.first()
    if row is None:
        raise ValueError(f"no producer run {run_id}")
    base = _out(spark, "generated_stream", out)
    G.run_generated_stream(spark, row.asDict(), seed, f"{base}/rows", f"{base}/checkpoint", speed=speed)
    return spark.read.parquet(f"{base}/rows")


def quarantine_bad_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the topic: valid rows to the collection, failing messages (raw value, reason) to quarantine.

    The messages are parsed and validated once; both outputs are written from
    that persisted result (recomputed from its lineage if an executor is lost).
    """
    from pyspark import StorageLevel

    base = _out(spark, "quarantine", out)
    msgs = messages(spark, folder)
    rows = Q.with_reason(parse_messages(msgs, keep=["partition", "offset", "key", "value"])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS).write.mode("overwrite").parquet(f"{base}/collection")
        bad = rows.where(F.col("reason").isNotNull()).select("partition", "offset", "transactionId", "reason", "key", "value")
        bad.write.mode("overwrite").parquet(f"{base}/quarantine")
        bad.limit(0).select("partition", "offset").write.mode("overwrite").parquet(f"{base}/recovered")
    finally:
        rows.unpersist()
    return read_quarantine(spark, base).select("partition", "offset", "transactionId", "reason")


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The messages that are still in quarantine, with key, value and reason: all rejected ones but those recovered since."""
    rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{base}/quarantine")
    recovered = spark.read.schema("partition int, offset long").parquet(f"{base}/recovered")
    return rejected.join(recovered, ["partition", "offset"], "left_anti")


def repair_quarantined_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the topic, then recover what can be repaired: recovered sales join the collection and leave the quarantine.

    The sales are added first.  A run that stops before they are listed as
    recovered has lost nothing; its repeat adds them again.
    """
    base = _out(spark, "repaired", out)
    quarantine_bad_messages(spark, folder, out=base)
    recovered = materialize(repaired_sales(read_quarantine(spark, base)))
    recovered.select(*TRANSACTION_COLUMNS).write.mode("append").parquet(f"{base}/collection")
    recovered.select("partition", "offset").write.mode("append").parquet(f"{base}/recovered")
    return recovered


def land_partitioned_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream parsed sales into files partitioned by sale day and currency; read them back."""
    base = _out(spark, "by_day", out)
    source = read_topic_stream(spark, table_path(folder, "tx_messages"))
    PL.await_done(PL.land_partitioned_by_day(source, f"{base}/sales", f"{base}/checkpoint"))
    from pyspark.sql import types as T

    schema = T.StructType(list(TRANSACTION_SCHEMA.fields) + [T.StructField("day", T.DateType())])
    back = spark.read.schema(schema).option("basePath", f"{base}/sales").parquet(f"{base}/sales")
    return back.select(*LANDED_BY_DAY_COLUMNS)


QUARANTINE_SCHEMA = "partition int, offset long, transactionId string, reason string, key binary, value binary"

# Columns reported back from the day-partitioned folder (the folder itself keeps all twelve plus day).
LANDED_BY_DAY_COLUMNS = [
    "transactionId", "productCategory", "productPrice", "productQuantity", "currency", "customerId",
    "transactionDate", "revenue", "day",
]

# Columns reported back from a backfilled collection (the collection itself keeps all twelve).
BACKFILL_COLUMNS = ["transactionId", "productPrice", "productQuantity", "currency", "customerId", "transactionDate", "revenue"]


def _parsed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return parse_messages(read_topic_stream(spark, table_path(folder, "tx_messages")), keep=["timestamp", "partition", "offset"])


def running_totals_upsert_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streaming totals per (category, currency), upserted into a store table each batch."""
    base = _out(spark, "running_totals", out)
    agg = U.running_totals(_parsed_stream(spark, folder))
    PL.await_done(U.start_upsert_stream(agg, ["productCategory", "currency"], f"{base}/store", f"{base}/checkpoint"))
    return U.read_store(spark, f"{base}/store", agg.schema)


def hourly_revenue_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streaming revenue per hour of sale time and currency, kept in a store table.

    The store holds the current totals of every window.  A window is also
    emitted to ``closed`` when every topic partition has passed it, and again if
    a later row corrects it.
    """
    base = _out(spark, "hourly_revenue", out)
    agg = U.hourly_revenue_and_clocks(_parsed_stream(spark, folder))
    after = U.emit_closed_windows(f"{base}/closed")
    keys = ["window_start", "currency", "partition"]
    PL.await_done(U.start_upsert_stream(agg, keys, f"{base}/store", f"{base}/checkpoint", after=after))
    windows = U.read_store(spark, f"{base}/store", agg.schema).where(F.col("partition").isNull())
    return windows.select("window_start", "window_end", "currency", "sales", "revenue")


def rapid_purchase_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Alerts for customers who reach five purchases within an hour, from the stream."""
    base = _out(spark, "purchase_alerts", out)
    PL.await_done(A.start_alert_stream(_parsed_stream(spark, folder), base, f"{base}/checkpoint"))
    return A.read_alerts(spark, base)


def stream_dedup_within_watermark(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land each transactionId once per 24 hours of message time, from the stream."""
    base = _out(spark, "dedup", out)
    PL.await_done(DD.start_dedup_stream(_parsed_stream(spark, folder), base, f"{base}/checkpoint"))
    return DD.read_kept(spark, base)


def dispute_transaction_join_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Join the disputes stream to the sales stream within 90 days; land the pairs."""
    base = _out(spark, "dispute_join", out)
    sales = _parsed_stream(spark, folder)
    disputes = read_parquet_stream(spark, table_path(folder, "disputes"), table(spark, folder, "disputes").schema)
    joined = J.disputes_with_sales(sales, disputes)
    q = joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{base}/checkpoint")
    PL.await_done(q.trigger(availableNow=True).start(f"{base}/pairs"))
    return spark.read.parquet(f"{base}/pairs")


def fraud_model_training(spark: SparkSession, folder: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Train the fraud classifier, save model and held-out split, return its held-out quality."""
    from saleslane.operators import fraud as FR

    base = _out(spark, "fraud_model", out)
    model, examples = FR.train_fraud_model(current_transactions(messages(spark, folder)), table(spark, folder, "disputes"), seed)
    model.write().overwrite().save(f"{base}/model")
    examples.select("transactionId", "is_test", "label").write.mode("overwrite").parquet(f"{base}/split")
    return FR.evaluate(model, examples)


def fraud_scoring_stream(spark: SparkSession, folder: str, model_path: str | None = None, seed: int = 42,
                         out: str | None = None) -> DataFrame:
    """Score every incoming sale with the saved fraud model and append the scores to a table."""
    from pyspark.ml import PipelineModel

    from saleslane.operators import fraud as FR

    base = _out(spark, "fraud_scores", out)
    if model_path is None:
        fraud_model_training(spark, folder, seed=seed, out=f"{base}/training")
        model_path = f"{base}/training/model"
    model = PipelineModel.load(model_path)
    rows = _parsed_stream(spark, folder).where(F.col("transactionId").isNotNull())
    scored = FR.score(model, rows).select("partition", "offset", "transactionId", "paymentMethod", "fraud_score")
    q = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{base}/checkpoint")
    PL.await_done(q.trigger(availableNow=True).start(f"{base}/scores"))
    return spark.read.parquet(f"{base}/scores").select("partition", "offset", "transactionId", "fraud_score")


def fraud_scores_by_payment_method(spark: SparkSession, folder: str, scores_path: str | None = None,
                                   out: str | None = None) -> DataFrame:
    """Mean score and share of high scores per payment method, over the scoring stream's table.

    Without ``scores_path`` the topic is scored first.
    """
    from saleslane.operators import fraud as FR

    if scores_path is None:
        base = _out(spark, "fraud_scores", out)
        fraud_scoring_stream(spark, folder, out=base)
        scores_path = f"{base}/scores"
    return FR.scores_by_payment_method(spark.read.parquet(scores_path))


def customer_purchase_forecast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Forecast every customer's purchases of the next seven days into a table; return the test on the latest seven."""
    base = _out(spark, "purchase_forecast", out)
    msgs = messages(spark, folder)
    bought = materialize(FC.purchases(parsed_with_envelope(msgs)))
    latest = msgs.agg(F.max("timestamp")).first()[0] or datetime(1970, 1, 2)  # an empty topic has no customers to forecast
    FC.expected_purchases(bought, latest).write.mode("overwrite").parquet(f"{base}/next_days")
    return FC.tested_forecast(bought, latest)


def shareable_sales_export(spark: SparkSession, folder: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write current sales with buyer traits and keyed tokens as a table of its own.

    The same ``secret`` gives the same tokens in every export.  Without one, a
    secret is drawn that is kept nowhere, so exports cannot be linked.
    """
    out = _out(spark, "shareable_sales", out)
    profiles = latest_customer_profile(table(spark, folder, "customer_profiles"))
    rows = SH.shareable_sales(current_transactions(messages(spark, folder)), profiles, secret or secrets.token_hex(32))
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def current_with_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions with message timestamp, partition and offset."""
    return current_transactions(messages(spark, folder))


def parsed_with_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The job's rows with message timestamp, partition and offset."""
    return parsed_with_envelope(messages(spark, folder))


def publish_and_read_topic(spark: SparkSession, folder: str, topic: str = "shop.sales.v1", out: str | None = None) -> DataFrame:
    """Round trip through the transport: landed documents are encoded, published to a
    topic folder, read back as a stream by the job and landed again.

    The result must equal the collection's eleven sale fields with revenue
    recomputed, which checks encoder, topic stand-in and parser together.
    """
    base = _out(spark, "round_trip", out)
    publish(encode_docs(documents(spark, folder), topic), f"{base}/topic", mode="overwrite")
    source = read_topic_stream(spark, f"{base}/topic")
    PL.await_done(PL.run_pipeline(source, f"{base}/collection", f"{base}/checkpoint", trigger="availableNow"))
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{base}/collection")
