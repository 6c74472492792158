"""Distributed ordered scans against brute force, with one key holding most rows."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslane.operators.scans import exact_percentiles, global_positions, keyed_scan, ntile_of, time_bucket


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    t0 = datetime(2024, 7, 1)
    rows = []
    for i in range(3000):
        # About two thirds of rows belong to one hot key; a few values are null.
        key = "hot" if rng.random() < 0.66 else f"k{rng.randint(0, 40)}"
        ts = t0 + timedelta(seconds=rng.randint(0, 5 * 86400))
        v = None if rng.random() < 0.05 else rng.uniform(-5, 100)
        rows.append((key, ts, f"id{i:05d}", v))
    return spark.createDataFrame(rows, "k string, ts timestamp, id string, v double")


def test_keyed_scan_matches_sequential(spark, skewed):
    out = keyed_scan(
        skewed, ["k"], ["ts", "id"], time_bucket("ts", 3600),
        sums={"run": F.coalesce("v", F.lit(0.0))}, previous={"prev_id": F.col("id")}, maxes={"mx": F.col("v")},
    ).collect()
    pdf = skewed.toPandas().sort_values(["k", "ts", "id"])
    expected = {}
    for k, g in pdf.groupby("k"):
        run, prev, mx = 0.0, None, None
        for pos, r in enumerate(g.itertuples(), 1):
            run += 0.0 if np.isnan(r.v) else r.v
            if not np.isnan(r.v):
                mx = r.v if mx is None else max(mx, r.v)
            expected[r.id] = (pos, run, prev, mx)
            prev = r.id
    assert len(out) == len(expected)
    for r in out:
        pos, run, prev, mx = expected[r["id"]]
        assert r["position"] == pos and r["prev_id"] == prev
        assert r["run"] == pytest.approx(run, rel=1e-9, abs=1e-9)
        assert (r["mx"] is None and mx is None) or r["mx"] == pytest.approx(mx)


def test_global_positions_and_tiles(spark, skewed):
    out = global_positions(skewed, [F.col("v").asc_nulls_first(), F.col("id")], sums={"cum": "v"}, num_partitions=7)
    got = sorted((r["position"], r["id"], r["cum"]) for r in out.collect())
    pdf = skewed.toPandas()
    pdf["v0"] = pdf["v"].fillna(-np.inf)
    pdf = pdf.sort_values(["v0", "id"])
    cum = pdf["v"].fillna(0).cumsum().tolist()
    assert [g[0] for g in got] == list(range(1, len(pdf) + 1))
    assert [g[1] for g in got] == pdf["id"].tolist()
    assert [g[2] for g in got] == pytest.approx(cum, rel=1e-9)
    n = len(pdf)
    tiles = out.select(ntile_of(F.col("position"), F.lit(n), 5).alias("t")).groupBy("t").count().collect()
    sizes = sorted((r["t"], r["count"]) for r in tiles)
    assert [s for _, s in sizes] == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]


def test_exact_percentiles_match_numpy(spark, skewed):
    out = {r["k"]: r for r in exact_percentiles(skewed, ["k"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).collect()}
    pdf = skewed.toPandas().dropna()
    for k, g in pdf.groupby("k"):
        vals = g["v"].to_numpy()
        assert out[k]["rows"] == len(vals)
        for name, p in [("p10", 0.1), ("p50", 0.5), ("p99", 0.99)]:
            assert out[k][name] == pytest.approx(np.percentile(vals, p * 100), rel=1e-9)
