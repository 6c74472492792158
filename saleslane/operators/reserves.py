"""Disputes still to come for sales already made, in number and money.

The delay between a sale and its dispute is taken as exponential.  Recent
sales have only shown their quick disputes, so the mean delay is fitted with
each sale's age in view: what is compared is how likely a delay is among those
that could have been seen by now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.functions.measures import finite_or_null
from saleslane.functions.timecols import seconds_between, utc_day
from saleslane.operators.scans import materialize

SECONDS_PER_DAY = 86_400.0
# Mean delays that are tried, in days: from half a day to three months, in steps of about 7%.
MEAN_DELAYS = [0.5 * 180 ** (i / 79) for i in range(80)]


def _seen_share(mean_delay: float) -> Column:
    """Share of a sale's disputes that are open by its age."""
    return -F.expm1(-F.col("age") / F.lit(mean_delay))


def _likelihood(mean_delay: float) -> Column:
    """Log likelihood of the delays seen so far."""
    seen = F.log(F.lit(mean_delay)) + F.log(_seen_share(mean_delay))
    return F.sum(F.when(F.col("so_far") > 0, -F.col("delays") / mean_delay - F.col("so_far") * seen))


def _sales_with_disputes(current: DataFrame, disputes: DataFrame, cutoff: datetime) -> DataFrame:
    """One row per sale up to ``cutoff`` with its age in days and what its disputes come to before and after it."""
    end = F.lit(cutoff)
    sales = current.where(F.col("transactionDate") <= end).select("transactionId", "currency", "transactionDate")
    amount = F.coalesce(finite_or_null("amount"), F.lit(0.0))
    early = F.col("opened_at") <= end
    known = early & (F.abs(finite_or_null("amount")) != float("inf"))
    claims = disputes.groupBy("transactionId").agg(
        F.count_if(early).alias("so_far"),
        F.sum(F.when(early, F.unix_micros("opened_at") / 1e6)).alias("opened"),
        F.count_if(known).alias("priced"),
        F.sum(F.when(known, amount)).alias("claimed"),
        F.count_if(~early).alias("later"),
        F.sum(F.when(~early, amount)).alias("later_amount"),
    )
    joined = sales.join(claims, "transactionId", "left").na.fill(0, ["so_far", "opened", "priced", "claimed", "later", "later_amount"])
    # A sale made at the cutoff itself has had no time yet; a second keeps its logarithm finite.
    age = F.greatest(seconds_between(end, "transactionDate"), F.lit(1.0)) / SECONDS_PER_DAY
    delays = F.greatest(F.col("opened") - F.col("so_far") * F.unix_micros("transactionDate") / 1e6, F.lit(0.0)) / SECONDS_PER_DAY
    return joined.select(
        utc_day("transactionDate").alias("sale_day"), "currency", age.alias("age"), delays.alias("delays"), "so_far", "priced", "claimed", "later", "later_amount"
    )


def dispute_reserve_forecast(current: DataFrame, disputes: DataFrame, cutoff: datetime) -> DataFrame:
    """Expected further disputes and their amount per (sale day, currency), next to those opened since ``cutoff``.

    Only disputes opened up to ``cutoff`` shape the forecast.  Without any, it is
    zero.  Two rows of totals reach the Spark driver.
    """
    sales = materialize(_sales_with_disputes(current, disputes, cutoff))
    fits = sales.agg(*[_likelihood(m).alias(str(i)) for i, m in enumerate(MEAN_DELAYS)]).first()
    mean_delay = max(zip(fits, MEAN_DELAYS))[1] if fits[0] is not None else MEAN_DELAYS[0]
    total = sales.agg(F.sum("so_far"), F.sum(_seen_share(mean_delay)), F.sum("claimed"), F.sum("priced")).first()
    rate = total[0] / total[1] if total[1] else 0.0
    claim = max(total[2] / total[3], 0.0) if total[3] else 0.0
    forecast = F.lit(rate) * F.sum(1 - _seen_share(mean_delay))
    return sales.groupBy("sale_day", "currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("so_far").alias("disputes_so_far"),
        forecast.alias("forecast"),
        (forecast * claim).alias("forecast_amount"),
        F.sum("later").alias("actual"),
        F.sum("later_amount").alias("actual_amount"),
    )


# Reference SQL (DuckDB) over ``current_transactions``, ``tx_messages`` and ``disputes``: all but the forecasts.
DISPUTES_AROUND_CUTOFF_SQL = """
with cut as (select max(timestamp) as cutoff from tx_messages),
s as (select transactionId, transactionDate::date as sale_day, currency from current_transactions, cut where transactionDate <= cutoff)
select sale_day, currency, count(distinct s.transactionId) as sales, count(dispute_id) filter (opened_at <= cutoff) as disputes_so_far,
  count(dispute_id) filter (opened_at > cutoff) as actual,
  coalesce(sum(amount) filter (opened_at > cutoff and not isnan(amount)), 0.0) as actual_amount
from s cross join cut left join disputes using (transactionId) group by sale_day, currency
"""
