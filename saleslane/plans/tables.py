"""Loading the feed's tables from a folder of Parquet files named after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslane.sources.store import read_documents
from saleslane.sources.topic import read_topic


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The topic stand-in ``tx_messages``.

    Its scan has one task per split of the files.  ``partitions`` deals the
    raw messages over that many tasks first, for a topic in a few large row groups.
    """
    topic = read_topic(spark, table_path(folder, "tx_messages"))
    return topic.repartition(partitions) if partitions else topic


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed collection ``tx_documents``."""
    return read_documents(spark, table_path(folder, "tx_documents"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other table of the folder (profiles, disputes, delivery reports, runs)."""
    return spark.read.parquet(table_path(folder, name))
