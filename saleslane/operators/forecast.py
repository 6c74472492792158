"""How often each customer will buy in the coming days, from how often they bought so far.

Customers buy at rates of their own, spread over all customers like a gamma
distribution.  A customer's few purchases say little about their rate, so the
forecast leans on the rates of all customers until there are more.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def purchases(parsed: DataFrame) -> DataFrame:
    """``customerId`` and ``at`` (microseconds) of every purchase, as its first message has them."""
    first = F.min_by(F.struct("customerId", F.unix_micros("timestamp").alias("at")), F.struct("timestamp", "partition", "offset"))
    grouped = parsed.groupBy("transactionId").agg(first.alias("first"), F.count("transactionId").alias("copies"))
    return grouped.where("copies > 0").select("first.*").where("customerId is not null")


def expected_purchases(bought: DataFrame, until: datetime, days: int = HORIZON_DAYS) -> DataFrame:
    """``customerId``, ``purchases`` up to ``until`` and ``forecast``, the number expected in the ``days`` after it.

    Two moments of the customers' counts fit the gamma distribution; they and
    the first purchase's time are all that reaches the Spark driver.
    """
    end = F.unix_micros(F.lit(until))
    counts = bought.where(F.col("at") <= end).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.max(end - F.col("at")).alias("_span"),
    )
    mean, variance, span = counts.agg(F.avg("purchases"), F.var_pop("purchases"), F.max("_span")).first()
    if mean is None:
        return counts.select("customerId", "purchases", F.lit(0.0).alias("forecast"))
    observed = max(span / MICROS_PER_DAY, 1.0)
    # Counts vary more than a Poisson distribution by what the rates add; with no such excess all rates are alike.
    shape = mean * mean / max(variance - mean, 1e-9 * mean)
    forecast = days * (F.col("purchases") + shape) / (observed * (1 + shape / mean))
    return counts.select("customerId", "purchases", forecast.alias("forecast"))


def tested_forecast(bought: DataFrame, latest: datetime, days: int = HORIZON_DAYS) -> DataFrame:
    """The forecast made ``days`` before ``latest``, next to what customers bought since."""
    cutoff = latest - timedelta(days=days)
    since = bought.where(F.col("at") > F.unix_micros(F.lit(cutoff))).groupBy("customerId").agg(F.count(F.lit(1)).alias("actual"))
    made = expected_purchases(bought, cutoff, days).withColumnRenamed("purchases", "purchases_before")
    return made.join(since, "customerId", "left").select("customerId", "purchases_before", "forecast", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
