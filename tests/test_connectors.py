"""Connector adapters: option names only (no broker or database runs here), and the file round trip."""

from pyspark.sql import functions as F

from saleslane.sources.store import mongodb_options
from saleslane.sources.topic import kafka_options, offset_range


def test_kafka_options():
    # Placeholder host names, made up for the test.
    opts = kafka_options("broker-a:9092,broker-b:9093", "sales", "earliest", maxOffsetsPerTrigger=500)
    assert opts == {
        "kafka.bootstrap.servers": "broker-a:9092,broker-b:9093",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_mongodb_options():
    # Placeholder connection text, made up for the test.
    opts = mongodb_options("mongodb://db:27017", "shop", "transaction")
    assert opts["spark.mongodb.connection.uri"] == "mongodb://db:27017"
    assert opts["spark.mongodb.database"] == "shop" and opts["spark.mongodb.collection"] == "transaction"


def test_offset_range_reads_only_the_range(spark, sf01):
    from saleslane.plans.tables import messages

    msgs = messages(spark, sf01)
    picked = offset_range(msgs, {0: (10, 20), 3: (0, 5)})
    rows = picked.select("partition", "offset").collect()
    assert sorted((r[0], r[1]) for r in rows) == sorted(
        (r[0], r[1]) for r in msgs.where("(partition = 0 and offset >= 10 and offset < 20) or (partition = 3 and offset < 5)")
        .select("partition", "offset").collect()
    )


def test_backfill_of_a_range_matches_brute_force(spark, sf01):
    from saleslane.operators.store import as_stored
    from saleslane.operators.versions import latest_transaction_version
    from saleslane.plans.jobs import backfill_offset_range
    from saleslane.plans.tables import documents, messages
    from saleslane.schema import TRANSACTION_COLUMNS

    ranges = {0: (100, 400), 2: (0, 50)}
    got = backfill_offset_range(spark, sf01, ranges)
    msgs = messages(spark, sf01)
    in_range = msgs.where("(partition = 0 and offset >= 100 and offset < 400) or (partition = 2 and offset < 50)")
    src = as_stored(latest_transaction_version(in_range))
    docs = documents(spark, sf01).select(*TRANSACTION_COLUMNS)
    ids = [r[0] for r in src.select("transactionId").collect()]
    kept = docs.where(~F.col("transactionId").isin(ids) | F.col("transactionId").isNull())
    expected = kept.unionByName(src).select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_publish_and_read_back(spark, sf01):
    from saleslane.plans.jobs import publish_and_read_topic
    from saleslane.plans.tables import documents
    from saleslane.schema import SALE_COLUMNS

    back = publish_and_read_topic(spark, sf01)
    docs = documents(spark, sf01).select(*SALE_COLUMNS)
    assert back.select(*SALE_COLUMNS).exceptAll(docs).count() == 0
    assert docs.exceptAll(back.select(*SALE_COLUMNS)).count() == 0
