"""Disputes joined to the sales they dispute, as both streams arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def disputes_with_sales(sales: DataFrame, disputes: DataFrame, horizon_days: int = 90,
                        sales_delay: str = "90 days", disputes_delay: str = "90 days") -> DataFrame:
    """Inner stream-stream join on transactionId with sale <= opened_at <= sale + ``horizon_days``.

    Watermarks on both event times bound the join state: a sale can be
    dropped once the disputes watermark passes its time plus the horizon.
    The delays must cover how far each stream's event times arrive out of order.
    """
    s = (
        sales.where(F.col("transactionId").isNotNull() & F.col("transactionDate").isNotNull())
        .select(F.col("transactionId").alias("s_id"), "partition", "offset", "transactionDate", "revenue")
        .withWatermark("transactionDate", sales_delay)
    )
    d = disputes.select("dispute_id", F.col("transactionId").alias("d_id"), "opened_at", "is_fraud").withWatermark(
        "opened_at", disputes_delay
    )
    cond = (
        (F.col("s_id") == F.col("d_id"))
        & (F.col("opened_at") >= F.col("transactionDate"))
        & (F.col("opened_at") <= F.col("transactionDate") + F.expr(f"INTERVAL {horizon_days} DAYS"))
    )
    joined = d.join(s, cond, "inner")
    return joined.select(
        "dispute_id", F.col("d_id").alias("transactionId"), "partition", "offset", "opened_at", "transactionDate", "revenue", "is_fraud"
    )
