"""Revenue as finance needs it: as it was known on each day, and as monthly statements after disputes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslane.functions.measures import finite_or_null, revenue_sum
from saleslane.functions.timecols import utc_day

INFINITY = float("inf")


def _change(side: str, sign: int) -> Column:
    """What one version of a transaction adds to its group, or takes away from it when it is replaced."""
    row = F.col(side)
    revenue = finite_or_null(row["revenue"])
    infinite = F.abs(revenue) == INFINITY
    return F.when(
        row["sale_day"].isNotNull(),
        F.struct(
            row["sale_day"].alias("sale_day"),
            row["currency"].alias("currency"),
            F.lit(sign).alias("sales"),
            F.when(revenue.isNotNull(), F.lit(sign)).otherwise(0).alias("valued"),
            F.when(~infinite, sign * revenue).otherwise(0.0).alias("revenue"),
            F.when(infinite & (revenue > 0), F.lit(sign)).otherwise(0).alias("above"),
            F.when(infinite & (revenue < 0), F.lit(sign)).otherwise(0).alias("below"),
        ),
    )


def revenue_as_known_each_day(parsed: DataFrame) -> DataFrame:
    """Sales and revenue per (sale day, currency) as they stood at the end of each day on which they changed.

    Of every transaction only the last message of each day matters.  It adds
    its sale to one group and takes the version before it out of that version's
    group; running sums over the days' changes are the states.
    """
    version = F.struct(utc_day("transactionDate").alias("sale_day"), "currency", "revenue")
    daily = parsed.groupBy("transactionId", utc_day("timestamp").alias("known_day")).agg(
        F.max_by(version, F.struct("timestamp", "partition", "offset")).alias("new"), F.count("transactionId").alias("copies")
    ).where("copies > 0")
    earlier = Window.partitionBy("transactionId").orderBy("known_day")
    versions = daily.select("transactionId", "known_day", "new", F.lag("new").over(earlier).alias("old"))
    changes = versions.select("known_day", F.explode(F.array_compact(F.array(_change("new", 1), _change("old", -1)))).alias("c"))
    counts = ["sales", "valued", "revenue", "above", "below"]
    by_day = changes.select("known_day", "c.*").groupBy("sale_day", "currency", "known_day").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.partitionBy("sale_day", "currency").orderBy("known_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = by_day.select("sale_day", "currency", "known_day", *[F.sum(c).over(so_far).alias(c) for c in counts])
    # Nothing but rounding errors is left when no revenue is.
    revenue = (
        F.when(F.col("valued") == 0, 0.0)
        .when((F.col("above") > 0) & (F.col("below") > 0), float("nan"))
        .when(F.col("above") > 0, INFINITY)
        .when(F.col("below") > 0, -INFINITY)
        .otherwise(F.col("revenue"))
    )
    return state.select("sale_day", "currency", "known_day", F.col("sales").cast("long").alias("sales"), revenue.alias("revenue"))


def monthly_settlement(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Gross sales, money lost to disputes, money on hold and the rest, per (month of sale, payment method, currency).

    Disputes are added up per transaction before the join, so a sale disputed
    twice counts once in the gross sales.
    """
    of_status = lambda status: revenue_sum(F.when(F.col("status") == status, F.col("amount")))
    claims = disputes.groupBy("transactionId").agg(of_status("lost").alias("lost"), of_status("open").alias("held"))
    sales = current.select("transactionId", F.trunc(utc_day("transactionDate"), "month").alias("month"), "paymentMethod", "currency", "revenue")
    statement = sales.join(claims, "transactionId", "left").groupBy("month", "paymentMethod", "currency").agg(
        F.count(F.lit(1)).alias("sales"), revenue_sum().alias("gross"), revenue_sum("lost").alias("charged_back"), revenue_sum("held").alias("on_hold")
    )
    return statement.withColumn("payout", F.col("gross") - F.col("charged_back") - F.col("on_hold"))


# Reference SQL (DuckDB) over ``parsed_messages``: every day's state from scratch.
REVENUE_AS_KNOWN_EACH_DAY_SQL = """
with m as (select *, timestamp::date as d from parsed_messages where transactionId is not null),
days as (select distinct d as known_day from m),
versions as (
  select known_day, arg_max(struct_pack(p := partition, o := "offset", day := transactionDate::date, c := currency, r := revenue),
                            (timestamp, partition, "offset")) as v
  from days join m on d <= known_day group by known_day, transactionId),
states as (
  select known_day, v.day as sale_day, v.c as currency, count(*) as sales,
         coalesce(sum(v.r) filter (where not isnan(v.r)), 0.0) as revenue, list(v.p || ':' || v.o order by v.p, v.o) as standing
  from versions where v.day is not null group by all),
groups as (select distinct sale_day, currency from states),
every as (select g.sale_day, g.currency, days.known_day, coalesce(sales, 0) as sales, coalesce(revenue, 0.0) as revenue,
                 coalesce(standing, []) as standing
          from groups g cross join days
          left join states s on s.known_day = days.known_day and s.sale_day = g.sale_day and s.currency is not distinct from g.currency)
select sale_day, currency, known_day, sales, revenue from (
  select *, lag(standing, 1, []) over (partition by sale_day, currency order by known_day) as before from every)
where standing != before
"""

# Reference SQL over ``current_transactions`` and ``disputes``.
MONTHLY_SETTLEMENT_SQL = """
with s as (select date_trunc('month', transactionDate)::date as month, paymentMethod, currency, transactionId, revenue from current_transactions),
gross as (select month, paymentMethod, currency, count(*) as sales, coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as gross from s group by all),
claims as (
  select month, paymentMethod, currency, coalesce(sum(amount) filter (where status = 'lost' and not isnan(amount)), 0.0) as charged_back,
         coalesce(sum(amount) filter (where status = 'open' and not isnan(amount)), 0.0) as on_hold
  from s join disputes using (transactionId) group by all)
select g.*, coalesce(charged_back, 0.0) as charged_back, coalesce(on_hold, 0.0) as on_hold,
       gross - coalesce(charged_back, 0.0) - coalesce(on_hold, 0.0) as payout
from gross g left join claims c on g.month is not distinct from c.month and g.paymentMethod is not distinct from c.paymentMethod
                                and g.currency is not distinct from c.currency
"""
