"""Live commands: which connector, options and job they put together.  No broker or database runs here."""

import pytest
from pyspark.sql import functions as F

from saleslane import live
from saleslane.functions.codec import parse_messages
from saleslane.plans.tables import documents, messages, table_path
from saleslane.schema import TRANSACTION_COLUMNS
from saleslane.sources.topic import kafka_writer, read_topic_stream
from saleslane.streaming import pipeline

# Placeholder addresses, made up for the tests.
TOPIC = ["--servers", "broker:9092", "--topic", "sales"]
STORE = ["--uri", "mongodb://db"]


def parsed(*args):
    return live._parser().parse_args(args)


def test_land_reads_the_topic_and_writes_the_collection(spark, sf001, tmp_path, monkeypatch):
    asked = {}

    def topic(session, servers, name):
        asked["topic"] = (servers, name)
        return read_topic_stream(session, table_path(sf001, "tx_messages"))

    def database(source, uri, name, collection, checkpoint, trigger):
        asked["store"] = (uri, name, collection)
        return pipeline.run_pipeline(source, str(tmp_path / "landed"), checkpoint, trigger)

    monkeypatch.setattr(live, "read_kafka_stream", topic)
    monkeypatch.setattr(live, "run_pipeline_to_mongodb", database)
    live.land(spark, parsed("land", *TOPIC, *STORE, "--checkpoint", str(tmp_path / "ckpt"), "--trigger", "availableNow"))
    assert asked == {"topic": ("broker:9092", "sales"), "store": ("mongodb://db", "db", "transaction")}
    assert spark.read.parquet(str(tmp_path / "landed")).count() == messages(spark, sf001).count()


def test_publish_sends_encoded_sales_at_its_rate(spark, tmp_path, monkeypatch):
    def files(rows, servers, topic, checkpoint):
        assert (servers, topic) == ("broker:9092", "sales")
        return rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", str(tmp_path / "sent"))

    monkeypatch.setattr(live, "kafka_writer", files)
    live.publish(spark, parsed("publish", *TOPIC, "--checkpoint", str(tmp_path / "ckpt"), "--rate", "5", "--seconds", "2"))
    sent = spark.read.parquet(str(tmp_path / "sent"))
    sales = parse_messages(sent, keep=["key"])
    assert sales.count() == 10
    assert sales.where(F.col("key").cast("string") == F.col("transactionId")).where("revenue > 0").count() == 10


def test_query_reads_the_collection_as_a_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(live, "read_mongodb", lambda session, *store: documents(session, sf001))
    assert live.query(spark, parsed("query", *STORE, "select * from transactions")).columns == TRANSACTION_COLUMNS


def test_kafka_needs_its_connector(spark, tmp_path):
    rows = spark.readStream.format("rate").load().select(F.lit(b"k").alias("key"), F.lit(b"v").alias("value"))
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_writer(rows, "broker:9092", "sales", str(tmp_path)).start()
