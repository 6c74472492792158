"""Streaming jobs over tables that are folders of Parquet files.  All sales and disputes here are made up."""

import json
from datetime import datetime, timedelta

import pytest

from saleslane.plans import jobs
from saleslane.schema import ENVELOPE_SCHEMA

START = datetime(2024, 7, 1, 12)
SALES, REPEATED, CUSTOMERS = 300, 30, 20


def message(i, offset):
    at = START + timedelta(seconds=offset)
    sale = {
        "transactionId": f"t{i}", "productId": "product1", "productName": "laptop", "productCategory": "home", "productPrice": 20.5 + i,
        "productQuantity": 1 + i % 5, "productBrand": "sony", "currency": "USD", "customerId": f"c{i % CUSTOMERS}",
        "transactionDate": START.isoformat(timespec="microseconds"), "paymentMethod": ["credit_card", "online_transfer"][i % 2],
    }
    return (f"t{i}".encode(), json.dumps(sale).encode(), "sales", 0, offset, at, 0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A topic of 300 sales, of which 30 come twice, and a dispute for every third sale."""
    path = str(tmp_path_factory.mktemp("tables"))
    sent = [message(i % SALES, i) for i in range(SALES + REPEATED)]
    spark.createDataFrame(sent, ENVELOPE_SCHEMA).repartition(3).write.parquet(f"{path}/tx_messages.parquet")
    opened = [(i, f"t{i}", START + timedelta(days=1), i % 2 == 1) for i in range(0, SALES, 3)]
    disputes = spark.createDataFrame(opened, "dispute_id long, transactionId string, opened_at timestamp, is_fraud boolean")
    disputes.repartition(2).write.parquet(f"{path}/disputes.parquet")
    return path


def test_disputes_join_every_copy_of_their_sale(spark, folder):
    found = [(r["dispute_id"], r["offset"]) for r in jobs.dispute_transaction_join_stream(spark, folder).collect()]
    assert sorted(found) == sorted((i % SALES, i) for i in range(SALES + REPEATED) if i % SALES % 3 == 0)


def test_scores_are_reported_by_payment_method(spark, folder):
    report = {r["paymentMethod"]: r for r in jobs.fraud_scores_by_payment_method(spark, folder).collect()}
    assert {k: r["scored"] for k, r in report.items()} == {"credit_card": 165, "online_transfer": 165}
    assert report["online_transfer"]["mean_score"] > report["credit_card"]["mean_score"]


def test_every_message_is_scored(spark, folder):
    scored = jobs.fraud_scoring_stream(spark, folder).collect()
    assert sorted(r["offset"] for r in scored) == list(range(SALES + REPEATED))


def test_each_customer_raises_one_alert_at_the_fifth_sale(spark, folder):
    found = [(r["customerId"], r["transactionId"]) for r in jobs.rapid_purchase_alerts(spark, folder).collect()]
    assert sorted(found) == sorted((f"c{i}", f"t{i + 4 * CUSTOMERS}") for i in range(CUSTOMERS))


def test_repeated_messages_land_once(spark, folder):
    kept = jobs.stream_dedup_within_watermark(spark, folder).collect()
    assert sorted(r["offset"] for r in kept) == list(range(SALES))
