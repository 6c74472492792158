"""Chargeback disputes joined to the sales they dispute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.functions.text import normalised_reason
from saleslane.functions.timecols import seconds_between


def dispute_flags(disputes: DataFrame) -> DataFrame:
    """One row per disputed transactionId: ``fraud`` true if any of its disputes says fraud."""
    return disputes.groupBy("transactionId").agg(
        F.coalesce(F.max(F.col("is_fraud").cast("int")) == 1, F.lit(False)).alias("fraud")
    )


def dispute_rate_by_payment_method(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Sales, disputed sales, fraud sales and dispute rate per (payment method, currency)."""
    flags = dispute_flags(disputes).withColumn("_disputed", F.lit(True))
    joined = current.select("transactionId", "paymentMethod", "currency").join(flags, "transactionId", "left")
    per = joined.groupBy("paymentMethod", "currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.col("_disputed")).alias("disputed"),
        F.count(F.when(F.col("fraud"), True)).alias("fraud"),
    )
    return per.select("*", (F.col("disputed") / F.col("sales")).alias("dispute_rate"))


def disputed_amount_by_reason(disputes: DataFrame) -> DataFrame:
    """Count, claimed amount and outcome counts per normalised reason."""
    return disputes.groupBy(normalised_reason("reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("disputes"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.count(F.when(F.col("status") == "open", True)).alias("open"),
        F.count(F.when(F.col("status") == "won", True)).alias("won"),
        F.count(F.when(F.col("status") == "lost", True)).alias("lost"),
        F.count(F.when(F.col("is_fraud"), True)).alias("fraud"),
    )


def dispute_latency(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Days from sale to dispute per normalised reason, with unmatched disputes counted.

    A dispute pairs with the current transaction of its id when that sale has
    a time; a dispute whose id matches no current transaction is unmatched.
    """
    sales = current.select("transactionId", "transactionDate", F.lit(True).alias("_hit"))
    joined = disputes.select("transactionId", "opened_at", normalised_reason("reason").alias("reason")).join(
        sales, "transactionId", "left"
    )
    days = seconds_between("opened_at", "transactionDate") / 86400.0
    paired = F.col("transactionDate").isNotNull()
    return joined.groupBy("reason").agg(
        F.count(F.when(paired, True)).alias("disputes"),
        F.avg(F.when(paired, days)).alias("avg_days"),
        F.max(F.when(paired, days)).alias("max_days"),
        F.count(F.when(F.col("_hit").isNull(), True)).alias("unmatched"),
    )


# Reference SQL (DuckDB) over ``disputes`` and ``current_transactions``.
NORMALISED_REASON_SQL = "regexp_replace(lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g')), '\\s', '_', 'g')"

DISPUTED_AMOUNT_BY_REASON_SQL = f"""
select {NORMALISED_REASON_SQL} as reason, count(*) as disputes, coalesce(sum(amount), 0.0) as amount,
       count(*) filter (where status = 'open') as open, count(*) filter (where status = 'won') as won,
       count(*) filter (where status = 'lost') as lost, count(*) filter (where is_fraud) as fraud
from disputes group by 1
"""

DISPUTE_RATE_BY_PAYMENT_METHOD_SQL = """
with f as (select transactionId, bool_or(coalesce(is_fraud, false)) as fraud from disputes group by 1)
select paymentMethod, currency, count(*) as sales, count(f.transactionId) as disputed,
       count(*) filter (where f.fraud) as fraud, count(f.transactionId) / count(*) as dispute_rate
from current_transactions c left join f using (transactionId) group by 1, 2
"""

DISPUTE_LATENCY_SQL = f"""
with j as (select {NORMALISED_REASON_SQL} as reason, d.opened_at, c.transactionDate, c.transactionId as hit
           from disputes d left join current_transactions c using (transactionId))
select reason, count(*) filter (where transactionDate is not null) as disputes,
       avg((epoch_us(opened_at) - epoch_us(transactionDate)) / 86400e6) filter (where transactionDate is not null) as avg_days,
       max((epoch_us(opened_at) - epoch_us(transactionDate)) / 86400e6) filter (where transactionDate is not null) as max_days,
       count(*) filter (where hit is null) as unmatched
from j group by 1
"""
