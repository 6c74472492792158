"""The landed document collection: read, register, write.

Offline, a folder of Parquet files stands in for the collection; with the
MongoDB Spark connector on the classpath the same calls go to a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslane.schema import DOCUMENT_SCHEMA, TRANSACTION_COLUMNS


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents with their ``_id`` and the twelve transaction columns."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)


def landed_transactions(documents: DataFrame) -> DataFrame:
    """The collection in the job's twelve-column schema, values as stored."""
    return documents.select(*TRANSACTION_COLUMNS)


def register_collection(spark: SparkSession, path: str, view: str = "transactions") -> DataFrame:
    """Expose the collection as a temporary view for SQL and reporting tools."""
    df = landed_transactions(read_documents(spark, path))
    df.createOrReplaceTempView(view)
    return spark.table(view)


def mongodb_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Writer/reader options for the MongoDB Spark connector (version 10 keys)."""
    return {
        "spark.mongodb.connection.uri": uri,
        "spark.mongodb.database": database,
        "spark.mongodb.collection": collection,
    }


def read_mongodb(spark: SparkSession, uri: str, database: str, collection: str) -> DataFrame:
    """The collection from MongoDB, in the document schema."""
    return (
        spark.read.format("mongodb").options(**mongodb_options(uri, database, collection))
        .schema(DOCUMENT_SCHEMA).load()
    )


def with_insert_time(documents: DataFrame) -> DataFrame:
    """Add ``inserted_at``: the second held in the first 8 hex digits of an ObjectId."""
    seconds = F.conv(F.substring("_id", 1, 8), 16, 10).cast("long")
    return documents.withColumn("inserted_at", F.timestamp_seconds(seconds))
