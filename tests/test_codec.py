"""Parsing, encoding and the shape of the job's plan."""

import json
import math
from datetime import datetime, timezone

import pytest

from saleslane.functions.codec import encode_messages, parse_messages
from saleslane.schema import SALE_COLUMNS, TRANSACTION_COLUMNS

# A well-formed sale message; each case below damages one part of it.
BASE = {
    "transactionId": "a", "productId": "product1", "productName": "laptop", "productCategory": "home",
    "productPrice": 19.99, "productQuantity": 3, "productBrand": "sony", "currency": "USD",
    "customerId": "user1", "transactionDate": "2024-07-10T08:15:30.000000", "paymentMethod": "debit_card",
}


def _text(**override) -> bytes:
    parts = []
    for k, v in BASE.items():
        raw = override.get(k, json.dumps(v))
        parts.append(f'"{k}": {raw}')
    return ("{" + ", ".join(parts) + "}").encode()


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


FIELD_CASES = [
    ("productQuantity", '"three"', None, None),
    ("productQuantity", '"3"', None, None),
    ("productQuantity", "3.0", None, None),
    ("productQuantity", "2147483648", None, None),
    ("productQuantity", "-2", -2, -39.98),
    ("productQuantity", "5", 5, 99.94999999999999),
    ("productPrice", "null", None, None),
    ("productPrice", "20", 20.0, 60.0),
    ("productPrice", '"19.99"', None, None),
    ("productPrice", '"NaN"', "nan", "nan"),
    ("transactionId", "42", "42", 59.97),
    ("transactionId", '{"k":1}', '{"k":1}', 59.97),
    ("transactionDate", '"yesterday"', None, 59.97),
    ("transactionDate", '"2024-07-10T08:15:30.123456"', _utc(2024, 7, 10, 8, 15, 30, 123456), 59.97),
    ("transactionDate", '"2024-07-10T08:15:30.000000+0700"', _utc(2024, 7, 10, 1, 15, 30), 59.97),
    ("transactionDate", '"2024-07-10"', _utc(2024, 7, 10), 59.97),
    ("transactionDate", "1720599330", _utc(2024, 7, 10, 8, 15, 30), 59.97),
]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    return {r["i"]: r for r in parse_messages(df, keep=["i"]).collect()}


def _same(a, b):
    if b == "nan":
        return a is not None and math.isnan(a)
    if isinstance(b, datetime):
        return a is not None and a.replace(tzinfo=timezone.utc) == b if a.tzinfo is None else a == b
    if isinstance(b, float) and a is not None:
        return a == b
    return a == b


def test_field_level_damage_nulls_only_that_field(spark):
    rows = _parse(spark, [_text(**{f: raw}) for f, raw, _, _ in FIELD_CASES])
    for i, (field, raw, expected, revenue) in enumerate(FIELD_CASES):
        r = rows[i]
        got = r[field]
        if isinstance(expected, datetime):
            got = got.replace(tzinfo=timezone.utc)
        assert _same(got, expected), (field, raw, got)
        assert _same(r["revenue"], revenue), (field, raw, r["revenue"])
        for other in SALE_COLUMNS:
            if other != field:
                assert r[other] is not None, (field, raw, other)


def test_whole_message_cases(spark):
    base = _text()
    cases = {
        "missing": base.replace(b'"currency": "USD", ', b""),
        "miscased": base.replace(b'"currency"', b'"Currency"'),
        "unknown": base[:-1] + b', "note": "x"}',
        "repeated": base[:-1] + b', "productPrice": 5}',
        "two_objects": base + base,
        "bad_utf8": base.replace(b"user1", b"us\xffer1"),
        "null": None, "empty": b"", "empty_object": b"{}", "plain": b"hello",
        "truncated": base[:60], "array": b"[" + base + b"]",
    }
    names = list(cases)
    rows = _parse(spark, [cases[n] for n in names])
    got = {n: rows[i] for i, n in enumerate(names)}
    assert got["missing"]["currency"] is None and got["missing"]["productPrice"] == 19.99
    assert got["miscased"]["currency"] is None
    assert got["unknown"]["revenue"] == pytest.approx(59.97)
    assert got["repeated"]["productPrice"] == 5.0
    assert got["two_objects"]["transactionId"] == "a"
    assert got["bad_utf8"]["customerId"] == "us�er1"
    for n in ["null", "empty", "empty_object", "plain", "truncated", "array"]:
        assert all(got[n][c] is None for c in TRANSACTION_COLUMNS), n
    assert len(rows) == len(cases)


def test_encode_then_parse_returns_the_values(spark, sf01):
    from saleslane.plans.tables import documents

    docs = documents(spark, sf01).select(*SALE_COLUMNS)
    encoded = encode_messages(docs)
    back = parse_messages(encoded).select(*SALE_COLUMNS)
    assert back.exceptAll(docs).count() == 0
    assert docs.exceptAll(back).count() == 0


def test_wire_text_ignores_session_zone(spark):
    from saleslane.functions.codec import wire_time

    df = spark.createDataFrame([(_utc(2024, 7, 10, 8, 15, 30, 123456),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        text = df.select(wire_time("ts").alias("w")).first()["w"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2024-07-10T08:15:30.123456"


def test_job_plan_is_one_narrow_stage(spark, sf01):
    import contextlib
    import io

    from saleslane.plans.tables import table_path
    from saleslane.sources.topic import read_topic

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        parse_messages(read_topic(spark, table_path(sf01, "tx_messages"))).explain("formatted")
    plan = buf.getvalue()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json(") == 1


def test_parse_json_then_flatten_equals_parse_messages(spark, sf01):
    from saleslane.functions.codec import flatten, parse_json, with_revenue
    from saleslane.plans.tables import messages

    msgs = messages(spark, sf01).select("value")
    stepwise = with_revenue(flatten(parse_json(msgs)))
    direct = parse_messages(msgs)
    assert stepwise.columns == direct.columns
    assert stepwise.exceptAll(direct).count() == 0


def test_generate_transactions_window(spark):
    from saleslane.sources.generator import generate_transactions

    end = _utc(2024, 7, 10, 8, 15, 30, 123456)
    df = generate_transactions(spark, 500, end, 604800, seed=1)
    rows = df.collect()
    assert len(rows) == 500 and len({r["transactionId"] for r in rows}) == 500
    for r in rows:
        t = r["transactionDate"].replace(tzinfo=timezone.utc)
        assert 0 <= (end - t).total_seconds() <= 604800 and t.microsecond == 123456
