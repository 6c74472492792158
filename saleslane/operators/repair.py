"""Recover sales from quarantined messages whose damage has only one sensible repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.functions.codec import parse_sale, payload_text, with_revenue
from saleslane.operators.quality import rejection_reason
from saleslane.schema import SALE_COLUMNS, TRANSACTION_COLUMNS

# A number as JSON writes it.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _field(name: str) -> Column:
    """The entry of a field: its exact spelling if there is one, else the last in any case."""
    exact = F.filter("entries", lambda e: e["key"] == name)
    alike = F.filter("entries", lambda e: F.lower(e["key"]) == name.lower())
    return F.coalesce(F.try_element_at(exact, F.lit(-1)), F.try_element_at(alike, F.lit(-1)))


def _sale_time(text: Column, entry: Column) -> Column:
    """The time as the feed's parser reads it: a number counts seconds, text is a wall time."""
    is_number = F.rlike(text, F.concat(F.lit("[\"']"), entry["key"], F.lit("[\"']\\s*:\\s*-?[0-9]")))
    quoted = F.regexp_replace(F.to_json(F.array(entry["value"])), r"^\[|\]$", "")
    value = F.when(is_number, entry["value"]).otherwise(quoted)
    return parse_sale(F.concat(F.lit('{"transactionDate":'), value, F.lit("}")))["transactionDate"]


def repaired_sales(messages: DataFrame) -> DataFrame:
    """``partition``, ``offset`` and the job's twelve columns of every rejected message that passes all rules once repaired.

    Repairs: an array around a single object, field names in another case,
    numbers sent as text, whole quantities with a fraction of zero, currencies
    with other case or spaces, and a missing id that the message key holds.
    Missing, unreadable and out-of-range values stay as they are.
    """
    text = payload_text("value")
    wrapped = F.from_json(text, "array<map<string,string>>")
    alone = F.map_entries(F.when(F.size(wrapped) == 1, wrapped[0]))
    read = messages.select("partition", "offset", "key", text.alias("text"), F.coalesce(F.map_entries(F.from_json(text, "map<string,string>")), alone).alias("entries"))
    found = read.select("*", *[_field(c).alias(f"_{c}") for c in SALE_COLUMNS])
    value = lambda c: F.col(f"_{c}")["value"]
    number = lambda c, kind: F.when(_stripped(value(c)).rlike(JSON_NUMBER), _stripped(value(c)).try_cast(kind))
    quantity = number("productQuantity", "decimal(38,18)")
    key = payload_text("key")
    repaired = {
        "transactionId": F.coalesce(value("transactionId"), F.when(key != "", key)),
        "productPrice": number("productPrice", "double"),
        "productQuantity": F.when(quantity == F.floor(quantity), quantity.try_cast("int")),
        "currency": F.upper(_stripped(value("currency"))),
        "transactionDate": _sale_time(F.col("text"), F.col("_transactionDate")),
    }
    sales = with_revenue(found.select("partition", "offset", *[repaired.get(c, value(c)).alias(c) for c in SALE_COLUMNS]))
    return sales.where(rejection_reason().isNull()).select("partition", "offset", *TRANSACTION_COLUMNS)
