"""Feed checks without reference SQL, against plain-Python brute force on the same rows."""

import json
import math
import os
import re
from collections import Counter

import pytest

from saleslane.functions.codec import parse_messages
from saleslane.plans import feed as FD
from saleslane.plans.tables import messages
from saleslane.schema import DOMAINS, SALE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _first_object(raw):
    if raw is None:
        return None
    text = bytes(raw).decode("utf-8", errors="replace").lstrip()
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _keys_in_order(raw):
    # Top-level names with repeats, as the text spells them.
    if raw is None:
        return None
    text = bytes(raw).decode("utf-8", errors="replace").lstrip()
    names = []

    def hook(pairs):
        names.append([k for k, _ in pairs])
        return dict(pairs)

    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=hook).raw_decode(text)
    except ValueError:
        return None
    return names[-1] if isinstance(obj, dict) else None


def test_schema_drift_matches_python_json(spark, folder):
    got = {r["field"]: (r["messages"], r["expected"]) for r in FD.schema_drift_report(spark, folder).collect()}
    counts = Counter()
    for r in messages(spark, folder).select("value").collect():
        keys = _keys_in_order(r["value"])
        if keys is not None:
            counts.update(set(keys))
    for name in SALE_COLUMNS:
        counts.setdefault(name, 0)
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    assert all(v[1] == (k in SALE_COLUMNS) for k, v in got.items())


UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_domain_check_matches_python(spark, folder):
    got = {(r["field"], r["outcome"]): r["rows"] for r in FD.generated_feed_domain_check(spark, folder).collect()}
    runs = spark.read.parquet(os.path.join(folder, "producer_runs.parquet")).select("window_start", "window_end").collect()
    expected = Counter()
    for r in parse_messages(messages(spark, folder)).collect():
        for f in SALE_COLUMNS:
            v = r[f]
            if v is None:
                expected[(f, "null")] += 1
                continue
            if f == "transactionId":
                ok = bool(UUID.match(v))
            elif f in DOMAINS:
                ok = v in DOMAINS[f]
            elif f == "productPrice":
                ok = (not math.isnan(v)) and 10 <= v <= 1000 and abs(v * 100 - round(v * 100)) < 1e-6
            elif f == "productQuantity":
                ok = 1 <= v <= 10
            elif f == "customerId":
                ok = len(v) > 0 and v == v.strip()
            else:
                ok = any(w["window_start"] <= v <= w["window_end"] for w in runs)
            expected[(f, "ok" if ok else "out_of_domain")] += 1
    assert got == dict(expected)
