"""Generated sales: domains, uniqueness, and independence from partitioning."""

import os

from pyspark.sql import functions as F

from saleslane.functions.codec import parse_messages
from saleslane.operators.quality import UUID_V4
from saleslane.schema import DOMAINS, SALE_COLUMNS
from saleslane.sources.generator import generate_run_sales, produce_transactions


def _runs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "producer_runs.parquet")).orderBy("run_id").limit(3)


def test_messages_parse_within_domains(spark, sf001):
    runs = _runs(spark, sf001)
    msgs = produce_transactions(spark, runs, seed=7)
    expected = runs.agg(F.sum(F.col("rows_per_second") * F.col("run_seconds"))).first()[0]
    assert msgs.count() == expected
    rows = parse_messages(msgs.select("key", "value")).join(
        msgs.select(F.col("key").cast("string").alias("transactionId")).distinct(), "transactionId"
    )
    assert rows.count() == expected
    for c in SALE_COLUMNS:
        assert rows.where(F.col(c).isNull()).count() == 0, c
    for field, values in DOMAINS.items():
        assert rows.where(~F.col(field).isin(*values)).count() == 0, field
    assert rows.where(~F.col("transactionId").rlike(UUID_V4)).count() == 0
    assert rows.select("transactionId").distinct().count() == expected
    assert rows.where((F.col("productPrice") < 10) | (F.col("productPrice") > 1000)).count() == 0
    assert rows.where(F.abs(F.col("productPrice") * 100 - F.round(F.col("productPrice") * 100)) > 1e-6).count() == 0
    assert rows.where((F.col("productQuantity") < 1) | (F.col("productQuantity") > 10)).count() == 0
    wire = msgs.select(F.get_json_object(F.col("value").cast("string"), "$.transactionDate").alias("w"))
    assert wire.where(~F.col("w").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}$")).count() == 0


def test_sale_times_lie_in_run_windows(spark, sf001):
    runs = _runs(spark, sf001)
    sales = generate_run_sales(spark, runs, seed=7).join(runs.select("run_id", "window_start", "window_end", "started_at", "run_seconds"), "run_id")
    bad = sales.where(
        (F.col("transactionDate") < F.col("window_start")) | (F.col("transactionDate") > F.col("window_end"))
        | ((F.unix_micros("window_end") - F.unix_micros("transactionDate")) % 1_000_000 != 0)
        | (F.col("timestamp") < F.col("started_at"))
        | (F.unix_micros("timestamp") > F.unix_micros("started_at") + F.col("run_seconds").cast("long") * 1_000_000)
    )
    assert bad.count() == 0


def test_same_seed_same_rows_for_any_partitioning(spark, sf001):
    runs = _runs(spark, sf001)
    a = generate_run_sales(spark, runs, seed=3, num_partitions=1)
    b = generate_run_sales(spark, runs, seed=3, num_partitions=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_run_sales(spark, runs, seed=4, num_partitions=5)
    assert c.select("transactionId").intersect(a.select("transactionId")).count() == 0


def test_paced_stream_emits_its_rate_every_second_until_the_run_ends(spark, tmp_path):
    import time
    from datetime import datetime, timezone

    from saleslane.sources.generator import run_generated_stream

    # A made-up run of six seconds at four rows per second.
    run = {"run_id": 99, "rows_per_second": 4, "run_seconds": 6, "lookback_seconds": 600,
           "window_end": datetime(2024, 7, 10, 8, 0, 0, 123456, tzinfo=timezone.utc)}
    start = time.time()
    query = run_generated_stream(spark, run, 5, str(tmp_path / "rows"), str(tmp_path / "ckpt"))
    elapsed = time.time() - start
    progress = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert [p["numInputRows"] for p in progress] == [4] * 6
    assert elapsed >= 5.0
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert rows.count() == rows.select("transactionId").distinct().count() == 24
    # Three times as fast: the same rows in two batches.
    fast = run_generated_stream(spark, run, 5, str(tmp_path / "rows2"), str(tmp_path / "ckpt2"), speed=3)
    assert [p["numInputRows"] for p in fast.recentProgress if p["numInputRows"] > 0] == [12, 12]
    again = spark.read.parquet(str(tmp_path / "rows2"))
    assert again.exceptAll(rows).count() == 0 and rows.exceptAll(again).count() == 0
