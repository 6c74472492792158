"""Sketches, mining and the fraud model against brute force or their stated guarantees."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslane.functions.codec import parse_messages
from saleslane.functions.timecols import utc_day
from saleslane.operators import sketches as SK
from saleslane.operators.versions import current_transactions
from saleslane.plans import jobs
from saleslane.plans.tables import messages


@pytest.fixture(scope="module")
def current(spark, sf01):
    return current_transactions(messages(spark, sf01)).cache()


def test_heavy_hitters_guarantee(spark, sf01):
    parsed = parse_messages(messages(spark, sf01))
    got = {r["customerId"]: r["est_messages"] for r in SK.heavy_hitter_customers(parsed).collect()}
    counts = Counter(r["customerId"] for r in parsed.where("customerId is not null").select("customerId").collect())
    n = sum(counts.values())
    for c, k in counts.items():
        if k > 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert counts[c] - 0.005 * n <= est <= counts[c]


def test_heavy_hitters_with_tiny_partitions(spark, sf01):
    parsed = parse_messages(messages(spark, sf01)).repartition(37)
    got = {r["customerId"] for r in SK.heavy_hitter_customers(parsed).collect()}
    counts = Counter(r["customerId"] for r in parsed.where("customerId is not null").select("customerId").collect())
    n = sum(counts.values())
    assert {c for c, k in counts.items() if k > 0.01 * n} <= got


def test_approx_quantiles_rank_bounds(current):
    out = SK.approx_revenue_quantiles(current).collect()
    base = current.where("transactionDate is not null and revenue is not null and not isnan(revenue) and currency in ('USD','GBP')")
    groups = {}
    for r in base.select(utc_day("transactionDate").alias("day"), "currency", "revenue").collect():
        groups.setdefault((r["day"], r["currency"]), []).append(r["revenue"])
    for r in out:
        vals = sorted(groups[(r["day"], r["currency"])])
        n = len(vals)
        assert r["rows"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            lo, hi = max(1, math.floor(q * n - 0.01 * n)), min(n, math.ceil(q * n + 0.01 * n))
            assert r[col] in vals[lo - 1:hi], (r, q)


def test_approx_distinct_within_error(spark, sf01):
    parsed = parse_messages(messages(spark, sf01))
    got = {(r["day"], r["currency"]): r["approx_customers"] for r in SK.approx_distinct_customers(parsed).collect()}
    exact = parsed.where("transactionDate is not null and customerId is not null").groupBy(
        utc_day("transactionDate").alias("day"), "currency").agg(F.count_distinct("customerId").alias("n")).collect()
    ok = sum(1 for r in exact if abs(got[(r["day"], r["currency"])] - r["n"]) <= 0.05 * r["n"])
    assert ok >= 0.95 * len(exact)
    assert all(got[(r["day"], r["currency"])] > 0 for r in exact)


def test_stratified_sample_is_reproducible_and_balanced(current):
    a = SK.stratified_sample(current, seed=11)
    b = SK.stratified_sample(current.repartition(13), seed=11)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    strata = current.groupBy("currency", "productCategory").count().collect()
    kept = {(r["currency"], r["productCategory"]): r["count"] for r in a.groupBy("currency", "productCategory").count().collect()}
    for r in strata:
        m = r["count"]
        k = kept.get((r["currency"], r["productCategory"]), 0)
        assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def test_fraud_model_auc(spark, sf01):
    out = jobs.fraud_model_training(spark, sf01).collect()[0]
    assert out["examples"] > 0 and out["positives"] > 0
    assert out["test_auc"] >= 0.70


def test_scoring_stream_quality(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = jobs.fraud_scoring_stream(spark, sf01)
    assert scores.where("fraud_score < 0 or fraud_score > 1 or fraud_score is null").count() == 0
    disputes = spark.read.parquet(f"{sf01}/disputes.parquet").where("is_fraud is not null")
    labels = disputes.groupBy("transactionId").agg(F.max(F.col("is_fraud").cast("double")).alias("label"))
    scored = scores.join(labels, "transactionId")
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(scored)
    assert auc >= 0.70
    # Byte-equal messages (retries, replays) must get equal scores.
    msgs = messages(spark, sf01).select("partition", "offset", F.sha2("value", 256).alias("digest"))
    per_value = scores.join(msgs, ["partition", "offset"]).groupBy("digest").agg(F.countDistinct("fraud_score").alias("n"))
    assert per_value.where("n > 1").count() == 0


def test_heavy_hitters_count_only_messages_that_name_a_customer(spark):
    # Made up: most messages name nobody, so 15 of the 1,000 that do are more than 1%.
    ids = ["busy"] * 15 + [f"c{i}" for i in range(985)] + [None] * 50_000
    rows = spark.createDataFrame([(c,) for c in ids], "customerId string").repartition(3)
    assert "busy" in {r["customerId"] for r in SK.heavy_hitter_customers(rows).collect()}
