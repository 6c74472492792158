"""One current row per transaction, and exact redeliveries.

The topic is at least once: producer retries and replays repeat a message and
corrections reuse a transactionId with new values.  The current version of a
transaction is the message with the greatest (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.functions.codec import parse_messages
from saleslane.schema import TRANSACTION_COLUMNS

ENVELOPE_KEEP = ["timestamp", "partition", "offset"]


def parsed_with_envelope(messages: DataFrame) -> DataFrame:
    """The job's twelve columns plus message timestamp, partition and offset."""
    return parse_messages(messages, keep=ENVELOPE_KEEP)


def current_versions(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest message per non-null transactionId, with envelope columns and ``copies``.

    A grouped ``max_by`` instead of a window: partial aggregation combines
    repeats of a key map-side, so even a transactionId replayed a huge number
    of times is reduced before the shuffle.  ``columns`` limits the carried
    sale columns (transactionId is always kept); fewer columns mean a
    narrower shuffle and, through JSON schema pruning, a cheaper parse.
    """
    chosen = TRANSACTION_COLUMNS if columns is None else columns
    wanted = [c for c in chosen if c != "transactionId" and c not in ENVELOPE_KEEP]
    carried = wanted + ENVELOPE_KEEP
    payload = F.struct(*[F.col(c) for c in carried])
    order = F.struct("timestamp", "partition", "offset")
    # Rows without an id go after the aggregation: a filter before it would be
    # pushed below the parse and parse every message a second time.
    agg = (
        parsed.groupBy("transactionId")
        .agg(F.max_by(payload, order).alias("row"), F.count("transactionId").alias("copies"))
        .where(F.col("copies") > 0)
    )
    return agg.select("transactionId", *[F.col(f"row.{c}").alias(c) for c in carried], "copies")


def latest_transaction_version(messages: DataFrame) -> DataFrame:
    """Current transactions: the twelve columns plus ``copies``."""
    return current_versions(parsed_with_envelope(messages)).select(*TRANSACTION_COLUMNS, "copies")


def current_transactions(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current transactions with envelope columns, the input of most reports.

    Pass ``columns`` to carry only the sale columns a report reads.
    """
    return current_versions(parsed_with_envelope(messages), columns)


def drop_redelivered(messages: DataFrame) -> DataFrame:
    """Keep the first of each group of byte-equal (key, value) messages.

    Groups are formed on SHA-256 digests and lengths of key and value (null
    kept distinct from empty), so the shuffle carries 70 bytes per message
    instead of whole payloads.  Returns partition, offset and ``copies``.
    """
    def digest(c: str):
        return F.struct(F.col(c).isNull(), F.length(c), F.sha2(F.col(c), 256))

    first = F.struct("timestamp", "partition", "offset")
    agg = (
        messages.groupBy(digest("key").alias("k"), digest("value").alias("v"))
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    return agg.select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"), "copies")


# Reference SQL (DuckDB) over ``parsed_messages`` (the job's rows with timestamp, partition, offset).
LATEST_TRANSACTION_VERSION_SQL = """
select * exclude (rn) from (
  select transactionId, productId, productName, productCategory, productPrice, productQuantity, productBrand,
         currency, customerId, transactionDate, paymentMethod, revenue,
         count(*) over (partition by transactionId) as copies,
         row_number() over (partition by transactionId order by timestamp desc, partition desc, "offset" desc) as rn
  from parsed_messages where transactionId is not null)
where rn = 1
"""

# Reference SQL over the raw topic table ``tx_messages``.
DROP_REDELIVERED_MESSAGES_SQL = """
select partition, "offset", copies from (
  select partition, "offset", count(*) over (partition by key, value) as copies,
         row_number() over (partition by key, value order by timestamp, partition, "offset") as rn
  from tx_messages)
where rn = 1
"""
