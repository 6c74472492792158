"""Aggregate expressions used by the revenue reports.

Revenue is an unrounded double that may be null or NaN on damaged messages.
Reports sum it ignoring both, and never convert between currencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column | str) -> Column:
    """The value, or null when it is NaN (infinities are kept)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def revenue_sum(c: Column | str = "revenue") -> Column:
    """Sum ignoring null and NaN; 0.0 when nothing is left."""
    return F.coalesce(F.sum(finite_or_null(c)), F.lit(0.0))


def revenue_mean(c: Column | str = "revenue") -> Column:
    """Mean ignoring null and NaN; null when nothing is left."""
    return F.avg(finite_or_null(c))


def quantity_sum(c: Column | str = "productQuantity") -> Column:
    """Sum of non-null quantities as bigint; 0 when there are none."""
    return F.coalesce(F.sum(F.col(c) if isinstance(c, str) else c), F.lit(0)).cast("long")


def is_listed_currency(c: Column | str = "currency") -> Column:
    """True when the currency text is exactly USD or GBP."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isin("USD", "GBP")
