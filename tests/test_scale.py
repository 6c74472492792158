"""Jobs on inputs where a shortcut for small tables would show: many runs, far dates, one common value."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from saleslane.operators.delivery import producer_run_throughput
from saleslane.operators.quality import domain_outcomes
from saleslane.operators.revenue import hourly_revenue_outliers
from saleslane.operators.scans import exact_percentiles, global_positions
from saleslane.operators.versions import current_transactions
from saleslane.plans.tables import messages
from saleslane.schema import TRANSACTION_SCHEMA

T0 = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def runs():
    """12,000 made-up producer runs: start, end, half of them overlapping the next."""
    rng = random.Random(3)
    starts = [T0 + timedelta(minutes=7 * i, microseconds=rng.randrange(10**6)) for i in range(12_000)]
    return [(i, s, s + timedelta(minutes=rng.choice([3, 10]))) for i, s in enumerate(starts)]


@pytest.fixture(scope="module")
def times(runs):
    """Made-up times in, between and exactly on the edges of the runs."""
    rng = random.Random(4)
    inside = [T0 + timedelta(seconds=rng.uniform(-1000, 7 * 60 * 12_000 + 1000)) for _ in range(300)]
    return inside + [runs[5][1], runs[7][2], runs[11_999][2], runs[11_999][2] + timedelta(microseconds=1), None]


def test_domain_check_takes_any_number_of_runs(spark, runs, times):
    sales = spark.createDataFrame([(t,) for t in times], "transactionDate timestamp")
    parsed = sales.select(*[
        F.col(f.name) if f.name == "transactionDate" else F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields
    ])
    windows = spark.createDataFrame(runs, "run_id long, window_start timestamp, window_end timestamp")
    got = {r["outcome"]: r["rows"] for r in domain_outcomes(parsed, windows).where("field = 'transactionDate'").collect()}
    ok = sum(t is not None and any(a <= t <= b for _, a, b in runs) for t in times)
    assert got == {"ok": ok, "null": 1, "out_of_domain": len(times) - 1 - ok}


def test_throughput_counts_messages_in_every_overlapping_run(spark, runs, times):
    table = spark.createDataFrame(
        [(i, a, b, 1, 60) for i, a, b in runs], "run_id long, started_at timestamp, stopped_at timestamp, rows_per_second int, run_seconds int"
    )
    sent = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    got = {r["run_id"]: r["messages"] for r in producer_run_throughput(sent, table).where("messages > 0").collect()}
    want = {i: sum(t is not None and a <= t < b for t in times) for i, a, b in runs}
    assert got == {i: n for i, n in want.items() if n}


def test_outliers_with_a_date_far_in_the_future(spark):
    # Made-up sales: a steady day, then one hour with far more revenue; one date read from milliseconds.
    rows = [(T0 + timedelta(hours=h), 10.0 + h % 2) for h in range(30)] + [(T0 + timedelta(hours=30), 500.0)]
    sales = spark.createDataFrame(rows, "transactionDate timestamp, revenue double")
    far = spark.range(1).select(F.timestamp_micros(F.lit(1_720_000_000_000_000_000)).alias("transactionDate"), F.lit(1.0).alias("revenue"))
    found = hourly_revenue_outliers(sales.union(far).withColumn("currency", F.lit("USD"))).select(F.unix_micros("hour").alias("h"), "mean_24h").collect()
    t0 = sales.agg(F.min(F.unix_micros("transactionDate"))).first()[0]
    assert [(r["h"] - t0) // 3_600_000_000 for r in found] == [30]
    assert found[0]["mean_24h"] == pytest.approx(10.5)


def test_ranks_without_exchange_reuse_and_with_one_common_value(spark):
    rows = spark.range(0, 20_000, numPartitions=6).select(F.when(F.col("id") % 10 < 8, 1.0).otherwise(F.rand(1) * 9).alias("v"), "id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_positions(rows, ["v", "id"])
        assert ranked.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (20_000, 1, 20_000)
        found = exact_percentiles(rows.withColumn("k", F.lit("all")), ["k"], "v", {"p10": 0.1, "p50": 0.5, "max": 1.0}).first()
        want = rows.agg(F.expr("percentile(v, array(0.1, 0.5, 1.0))")).first()[0]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [found["p10"], found["p50"], found["max"]] == pytest.approx(want)


def test_current_versions_parse_each_message_once(spark, sf001):
    current = current_transactions(messages(spark, sf001), ["currency", "revenue"])
    plan = current._jdf.queryExecution().executedPlan().toString()
    parsing = [line for line in plan.split("\n") if "from_json" in line]
    assert len(parsing) == 1 and "Filter" not in parsing[0]
