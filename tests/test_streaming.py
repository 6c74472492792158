"""Streaming jobs: same rows as batch, restart safety, and stateful operators."""

import glob
import os

import pytest

from pyspark.sql import functions as F

from saleslane.functions.codec import parse_messages
from saleslane.operators.versions import parsed_with_envelope
from saleslane.plans import jobs
from saleslane.plans.tables import messages
from saleslane.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from saleslane.sources.topic import read_topic_stream
from saleslane.streaming import pipeline as PL
from saleslane.streaming.dedup import dedup_within_horizon_batch
from saleslane.streaming.upserts import hourly_revenue, running_totals


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_stream_equals_batch(spark, sf01):
    streamed = jobs.stream_transactions_to_store(spark, sf01)
    batch = parse_messages(messages(spark, sf01))
    _same_multiset(streamed, batch)


def test_resume_and_lost_commit_land_each_message_once(spark, sf001, tmp_path):
    feed, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    msgs = messages(spark, sf001)
    slices = [msgs.where(F.col("partition") == p) for p in sorted(r[0] for r in msgs.select("partition").distinct().collect())]
    counts = []
    for i, part in enumerate(slices[:3] + [msgs.where(F.col("partition") >= 3)]):
        part.write.mode("append").parquet(feed)
        PL.await_done(PL.run_pipeline(read_topic_stream(spark, feed, 1), sink, ckpt, trigger="availableNow"))
        counts.append(spark.read.schema(TRANSACTION_SCHEMA).parquet(sink).count())
        if i == 1:
            # Drop the last commit: its batch is in the sink but the checkpoint does not know it finished.
            commits = sorted((p for p in glob.glob(os.path.join(ckpt, "commits", "*")) if os.path.basename(p).isdigit()), key=lambda p: int(os.path.basename(p)))
            os.remove(commits[-1])
            crc = os.path.join(ckpt, "commits", f".{os.path.basename(commits[-1])}.crc")
            if os.path.exists(crc):
                os.remove(crc)
            PL.await_done(PL.run_pipeline(read_topic_stream(spark, feed, 1), sink, ckpt, trigger="availableNow"))
            assert spark.read.schema(TRANSACTION_SCHEMA).parquet(sink).count() == counts[-1]
    assert counts == sorted(counts)
    _same_multiset(spark.read.schema(TRANSACTION_SCHEMA).parquet(sink), parse_messages(msgs))


def test_dedup_stream_matches_batch_rule(spark, sf01):
    streamed = jobs.stream_dedup_within_watermark(spark, sf01)
    batch = dedup_within_horizon_batch(parsed_with_envelope(messages(spark, sf01)))
    _same_multiset(streamed.select(*batch.columns), batch)


def _same_totals(a, b, keys):
    # Sums may differ in the last bits: batches add the same values in another order.
    got = {tuple(r[k] for k in keys): (r["sales"], r["revenue"]) for r in a.collect()}
    want = {tuple(r[k] for k in keys): (r["sales"], r["revenue"]) for r in b.collect()}
    assert got.keys() == want.keys()
    for k, (n, rev) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(rev, rel=1e-9)


def test_running_totals_equal_batch_aggregate(spark, sf01):
    streamed = jobs.running_totals_upsert_stream(spark, sf01)
    batch = running_totals(parsed_with_envelope(messages(spark, sf01)))
    _same_totals(streamed, batch, ["productCategory", "currency"])


def test_hourly_stream_equals_batch(spark, sf01):
    streamed = jobs.hourly_revenue_stream(spark, sf01)
    batch = hourly_revenue(parsed_with_envelope(messages(spark, sf01)))
    cols = ["window_start", "window_end", "currency", "sales"]
    _same_multiset(streamed.select(*cols), batch.select(*cols))


def test_upsert_store_replaces_groups_across_batches(spark, sf001, tmp_path):
    from saleslane.streaming.upserts import read_store, start_upsert_stream

    feed, store, ckpt = str(tmp_path / "topic"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    msgs = messages(spark, sf001)
    for part in (msgs.where("partition < 3"), msgs.where("partition >= 3")):
        part.write.mode("append").parquet(feed)
        agg = running_totals(parse_messages(read_topic_stream(spark, feed, 1)))
        PL.await_done(start_upsert_stream(agg, ["productCategory", "currency"], store, ckpt))
    final = read_store(spark, store, agg.schema)
    _same_totals(final, running_totals(parse_messages(msgs)), ["productCategory", "currency"])


def test_dispute_join_stream_matches_batch_join(spark, sf01):
    streamed = jobs.dispute_transaction_join_stream(spark, sf01)
    sales = parsed_with_envelope(messages(spark, sf01)).where("transactionId is not null and transactionDate is not null")
    disputes = spark.read.parquet(os.path.join(sf01, "disputes.parquet"))
    cond = (
        (sales.transactionId == disputes.transactionId)
        & (disputes.opened_at >= sales.transactionDate)
        & (disputes.opened_at <= sales.transactionDate + F.expr("INTERVAL 90 DAYS"))
    )
    batch = disputes.join(sales, cond).select(
        "dispute_id", disputes.transactionId, "partition", "offset", "opened_at", "transactionDate", "revenue", "is_fraud"
    )
    _same_multiset(streamed.select(*batch.columns), batch)


def test_land_partitioned_round_trip(spark, sf01, tmp_path):
    from pyspark.sql import types as T

    out = str(tmp_path / "by_day")
    back = jobs.land_partitioned_by_day(spark, sf01, out=out)
    batch = parse_messages(messages(spark, sf01))
    _same_multiset(back.drop("day"), batch.select(*[c for c in jobs.LANDED_BY_DAY_COLUMNS if c != "day"]))
    assert back.where("transactionDate is not null and day is null").count() == 0
    # The folder itself keeps every column of the job plus day.
    schema = T.StructType(list(TRANSACTION_SCHEMA.fields) + [T.StructField("day", T.DateType())])
    folder = spark.read.schema(schema).option("basePath", f"{out}/sales").parquet(f"{out}/sales")
    _same_multiset(folder.select(*TRANSACTION_COLUMNS), batch)


def test_dedup_across_batches_matches_batch_rule(spark, sf01, tmp_path):
    from saleslane.operators.scans import global_positions
    from saleslane.streaming.dedup import read_kept, start_dedup_stream

    feed, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "kept"), str(tmp_path / "ckpt")
    msgs = messages(spark, sf01)
    ordered = global_positions(msgs, [F.col("timestamp"), F.col("partition"), F.col("offset")])
    n = msgs.count()
    # Four files in message-time order, read one per micro-batch.
    for k in range(4):
        part = ordered.where((F.col("position") > n * k // 4) & (F.col("position") <= n * (k + 1) // 4)).drop("position")
        part.coalesce(1).write.mode("append").parquet(feed)
    parsed = parse_messages(read_topic_stream(spark, feed, 1), keep=["timestamp", "partition", "offset"])
    q = PL.await_done(start_dedup_stream(parsed, sink, ckpt))
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 4
    batch = dedup_within_horizon_batch(parsed_with_envelope(msgs))
    _same_multiset(read_kept(spark, sink), batch)
    # After a lost commit the last batch runs again and lands nothing twice.
    for name in ("3", ".3.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    PL.await_done(start_dedup_stream(parsed, sink, ckpt))
    _same_multiset(read_kept(spark, sink), batch)


def _messages_at(spark, rows):
    """Parsed messages made up for the tests: (partition, offset, message time, sale time, revenue), one customer's."""
    times = [F.col(c).cast("timestamp").alias(c) for c in ("timestamp", "transactionDate")]
    made = spark.createDataFrame(rows, "partition int, offset bigint, timestamp string, transactionDate string, revenue double")
    return made.select("partition", "offset", *times, "revenue", F.lit("USD").alias("currency"))


def test_hourly_windows_close_by_the_slowest_partition_and_are_corrected(spark, tmp_path):
    from saleslane.streaming.upserts import emit_closed_windows, hourly_revenue_and_clocks, read_closed, start_upsert_stream

    feed, store, closed, ckpt = (str(tmp_path / n) for n in ("rows", "store", "closed", "ckpt"))
    batches = [
        # Partition 1 lags behind: nothing closes, although partition 0 has passed the window by nine days.
        [(0, 1, "2024-07-01 10:00:00", "2024-07-01 09:10:00", 1.0), (1, 1, "2024-07-01 11:00:00", None, None),
         (0, 2, "2024-07-10 11:00:00", None, None)],
        # Partition 1 adds a sale that still counts, then catches up: the window closes with both sales.
        [(1, 2, "2024-07-05 00:00:00", "2024-07-01 09:20:00", 2.0), (1, 3, "2024-07-09 10:00:01", None, None)],
        # Times run backwards: one more sale corrects the closed window; the last one is too old to count.
        [(0, 3, "2024-07-09 09:00:00", "2024-07-01 09:30:00", 4.0), (0, 4, "2024-07-12 00:00:00", "2024-07-01 09:40:00", 8.0)],
    ]
    emitted = []
    for rows in batches:
        made = _messages_at(spark, rows)
        made.coalesce(1).write.mode("append").parquet(feed)
        agg = hourly_revenue_and_clocks(spark.readStream.schema(made.schema).parquet(feed))
        query = start_upsert_stream(agg, ["window_start", "currency", "partition"], store, ckpt, after=emit_closed_windows(closed))
        PL.await_done(query)
        final = read_closed(spark, closed)
        emitted.append([(r["sales"], r["revenue"]) for r in final.collect()] if final else [])
    assert emitted == [[], [(2, 3.0)], [(3, 7.0)]]
    assert spark.read.parquet(closed).count() == 2
