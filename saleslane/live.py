"""Commands against live services: a Kafka topic and a MongoDB collection.

    python -m saleslane.live land    --servers a:9092,b:9092 --topic sales --uri mongodb://db --checkpoint /shared/ckpt/sales
    python -m saleslane.live publish --servers a:9092 --topic sales --seconds 3600 --rate 1 --checkpoint /shared/ckpt/producer
    python -m saleslane.live query   --uri mongodb://db "select currency, sum(revenue) from transactions group by currency"

``land`` runs the streaming job until it is stopped, and goes on from its
checkpoint when started again.  ``publish`` sends generated sales at a steady
pace for a time.  ``query`` reads the collection as the table ``transactions``.
Start them with spark-submit and the Kafka and MongoDB connectors in --packages.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from saleslane.functions.codec import encode_messages
from saleslane.session import build_session
from saleslane.sources.generator import run_paced, stream_transactions
from saleslane.sources.store import landed_transactions, read_mongodb
from saleslane.sources.topic import kafka_writer, read_kafka_stream
from saleslane.streaming.pipeline import run_pipeline_to_mongodb


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Topic to collection, until stopped; a failure of the stream is raised here."""
    source = read_kafka_stream(spark, args.servers, args.topic)
    run_pipeline_to_mongodb(source, args.uri, args.database, args.collection, args.checkpoint, args.trigger).awaitTermination()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generated sales of the last days to the topic, ``rate`` of them in every second."""
    run = {
        "run_id": args.seed, "rows_per_second": args.rate, "run_seconds": args.seconds,
        "lookback_seconds": args.days_back * 86_400, "window_end": datetime.now(timezone.utc),
    }
    messages = encode_messages(stream_transactions(spark, run, args.seed))
    run_paced(kafka_writer(messages, args.servers, args.topic, args.checkpoint), run)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The answer to a SQL text over the live collection."""
    landed_transactions(read_mongodb(spark, args.uri, args.database, args.collection)).createOrReplaceTempView("transactions")
    return spark.sql(args.sql)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Run the sales feed against live services.")
    commands = parser.add_subparsers(dest="command", required=True)
    topic, store = argparse.ArgumentParser(add_help=False), argparse.ArgumentParser(add_help=False)
    topic.add_argument("--servers", required=True, help="brokers, host:port, joined by commas")
    topic.add_argument("--topic", required=True)
    topic.add_argument("--checkpoint", required=True, help="shared folder that keeps this job's progress")
    store.add_argument("--uri", required=True, help="MongoDB connection text")
    store.add_argument("--database", default="db")
    store.add_argument("--collection", default="transaction")

    landing = commands.add_parser("land", parents=[topic, store], help="stream the topic into the collection")
    landing.add_argument("--trigger", help="interval such as '10 seconds', or availableNow; default: as fast as data arrives")
    sending = commands.add_parser("publish", parents=[topic], help="send generated sales to the topic")
    sending.add_argument("--rate", type=int, default=1, help="sales per second")
    sending.add_argument("--seconds", type=int, default=3600, help="how long to send")
    sending.add_argument("--days-back", type=int, default=7, help="sale times lie in so many days before the start")
    sending.add_argument("--seed", type=int, default=42)
    asking = commands.add_parser("query", parents=[store], help="ask the collection in SQL")
    asking.add_argument("sql")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"saleslane-{args.command}")
    answer = {"land": land, "publish": publish, "query": query}[args.command](spark, args)
    if answer is not None:
        answer.show(100, truncate=False)


if __name__ == "__main__":
    main()
