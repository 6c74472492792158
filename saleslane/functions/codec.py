"""Message codec: payload text, permissive JSON parse, flatten, revenue, encode.

These are the projections of the streaming job.  Each is a ``DataFrame ->
DataFrame`` function of native expressions, so batch backfills and Structured
Streaming run the same code and the whole chain stays in one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.schema import SALE_COLUMNS, SALE_SCHEMA, TRANSACTION_COLUMNS

PARSED = "sale"


def payload_text(value: Column | str = "value") -> Column:
    """Message value read as UTF-8 text; invalid bytes become U+FFFD when parsed."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_sale(text: Column, time_zone: str = "UTC") -> Column:
    """Parse text into the eleven-field sale struct, permissively.

    Spark's JSON reader on its defaults gives the feed's rules: a mistyped
    field nulls only itself, unparseable text nulls every field, names match
    case-sensitively and the last of repeated names wins.  Wall times without
    an offset are read in ``time_zone``; no timestamp pattern is set, so
    offsets, bare dates and epoch seconds are accepted too.
    """
    return F.from_json(text, SALE_SCHEMA, {"timeZone": time_zone})


def parse_json(df: DataFrame, schema=None, time_zone: str = "UTC", column: str = "value", into: str = PARSED) -> DataFrame:
    """Replace the message columns by one struct column ``into`` parsed from ``column`` (text or bytes)."""
    text = payload_text(column)
    parsed = F.from_json(text, schema or SALE_SCHEMA, {"timeZone": time_zone})
    return df.select(parsed.alias(into), *[c for c in df.columns if c != column])


def flatten(df: DataFrame, column: str = PARSED) -> DataFrame:
    """Lift the fields of a struct column to top level, keeping their names and order."""
    return df.select(f"{column}.*", *[c for c in df.columns if c != column])


def with_revenue(df: DataFrame) -> DataFrame:
    """Append revenue = price * quantity (the int widens to double; nulls give null)."""
    return df.withColumn("revenue", F.col("productPrice") * F.col("productQuantity"))


def parse_messages(messages: DataFrame, keep: list[str] | None = None, time_zone: str = "UTC") -> DataFrame:
    """Messages -> the job's twelve columns, one row per message.

    ``keep`` lists envelope columns (for example ``partition``, ``offset``,
    ``timestamp``) to carry after the twelve columns.  Nothing is filtered: a
    damaged message becomes a row of nulls.
    """
    keep = list(keep or [])
    parsed = messages.select(parse_sale(payload_text("value"), time_zone).alias(PARSED), *keep)
    flat = parsed.select(*[F.col(f"{PARSED}.{c}").alias(c) for c in SALE_COLUMNS], *keep)
    return with_revenue(flat).select(*TRANSACTION_COLUMNS, *keep)


def wire_time(ts: Column | str) -> Column:
    """Sale time as producer wire text: UTC wall time with six fractional digits, no offset."""
    from saleslane.functions.timecols import utc_wall_text

    return utc_wall_text(ts)


def encode_messages(df: DataFrame, key: str = "transactionId") -> DataFrame:
    """Rows with the eleven sale fields -> ``key``/``value`` binary messages.

    The value holds the fields in wire order; null fields are written as JSON
    null and the sale time is rendered as wire text in UTC.  Other columns of
    ``df`` are carried after ``key`` and ``value``.
    """
    ordered = [wire_time(c).alias(c) if c == "transactionDate" else F.col(c) for c in SALE_COLUMNS]
    value = F.to_json(F.struct(*ordered), {"ignoreNullFields": "false"})
    rest = [c for c in df.columns if c not in SALE_COLUMNS and c not in ("revenue", "key", "value")]
    return df.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        *rest,
    )
