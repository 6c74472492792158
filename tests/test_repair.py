"""Recovery of sales from rejected messages.  All messages here are made up and damaged on purpose."""

import json
from datetime import datetime

from saleslane.operators.repair import repaired_sales
from saleslane.plans import jobs
from saleslane.plans.feed import quarantined_messages
from saleslane.schema import ENVELOPE_SCHEMA, TRANSACTION_SCHEMA

SALE = {
    "transactionId": "t", "productId": "product1", "productName": "laptop", "productCategory": "home", "productPrice": 20.5,
    "productQuantity": 3, "productBrand": "sony", "currency": "USD", "customerId": "ann",
    "transactionDate": "2024-07-01T12:30:00.000000", "paymentMethod": "credit_card",
}


def changed(**fields):
    return json.dumps({**SALE, **fields})


def renamed(old, new):
    return json.dumps({new if k == old else k: v for k, v in SALE.items()})


def recovered(spark, values, key=b"k"):
    rows = [(0, i, key, v.encode() if v is not None else None) for i, v in enumerate(values)]
    found = repaired_sales(spark.createDataFrame(rows, "partition int, offset long, key binary, value binary")).collect()
    return {r["offset"]: r for r in found}


def test_each_repair(spark):
    good = [
        f"[{changed()}] and more text",
        renamed("productPrice", "PRODUCTPRICE"),
        changed(productPrice=" 20.5 ", productQuantity="3.0"),
        changed(productQuantity=3.0),
        changed(currency=" usd\t"),
        changed(transactionId=None),
        renamed("transactionDate", "TransactionDate"),
        json.dumps({"CURRENCY": "EUR", "Currency": "usd", **{k: v for k, v in SALE.items() if k != "currency"}}),
        renamed("transactionDate", "TRANSACTIONDATE").replace('"2024-07-01T12:30:00.000000"', "1719837000"),
    ]
    found = recovered(spark, good)
    assert sorted(found) == list(range(len(good)))
    for i, row in found.items():
        assert (row["productPrice"], row["productQuantity"], row["revenue"], row["currency"]) == (20.5, 3, 61.5, "USD")
        assert row["transactionId"] == ("k" if i == 5 else "t")
        assert row["transactionDate"] == datetime(2024, 7, 1, 12, 30)


def test_what_stays_in_quarantine(spark):
    bad = [
        None, "", "{}", "plain text", "[]", changed()[:-20], f"[{changed()}, {changed()}]", f"[[{changed()}]]",
        changed(productPrice="20,5"), changed(productPrice="0x14"), changed(productPrice=5000), changed(productPrice="NaN"),
        changed(productQuantity=2.5), changed(productQuantity="three"), changed(productQuantity=11), changed(productQuantity="99999999999999999999999"),
        changed(currency="US D"), changed(customerId="  "), changed(transactionDate="yesterday"),
        changed(currency=None).replace("{", '{"CURRENCY": "USD", ', 1),
    ]
    assert recovered(spark, bad) == {}
    assert recovered(spark, [changed(transactionId=None)], key=b"") == recovered(spark, [changed(transactionId=None)], key=None) == {}


def test_job_moves_recovered_sales(spark, odd, tmp_path):
    base = str(tmp_path / "repair")
    moved = {(r["partition"], r["offset"]) for r in jobs.repair_quarantined_messages(spark, odd, out=base).collect()}
    before = {(r["partition"], r["offset"]) for r in quarantined_messages(spark, odd).collect()}
    left = {(r["partition"], r["offset"]) for r in jobs.read_quarantine(spark, base).collect()}
    assert moved and left == before - moved and moved <= before
    rows = jobs.messages(spark, odd).count()
    collection = spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{base}/collection").count()
    assert collection + jobs.read_quarantine(spark, base).count() == rows


def test_job_can_empty_the_quarantine(spark, tmp_path):
    rows = [(b"k", changed(currency=c).encode(), "sales", 0, i, datetime(2024, 7, 1, 13), 0) for i, c in enumerate(["usd", "USD"])]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "tx_messages.parquet"))
    base = str(tmp_path / "repair")
    assert [r["offset"] for r in jobs.repair_quarantined_messages(spark, str(tmp_path), out=base).collect()] == [0]
    assert jobs.read_quarantine(spark, base).count() == 0
    assert spark.read.parquet(f"{base}/collection").count() == 2
