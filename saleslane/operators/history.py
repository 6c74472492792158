"""What was known about a customer when each sale arrived: features for fraud models, free of hindsight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.functions.timecols import MICROS_PER_DAY
from saleslane.operators.scans import keyed_scan, materialize, time_bucket

COUNTS = ["purchases", "valued", "revenue", "disputes"]


def first_versions(parsed: DataFrame) -> DataFrame:
    """Every purchase that names a customer, as its first message has it; ``seen_at`` is that message's time."""
    values = F.struct("customerId", F.col("timestamp").alias("seen_at"), "currency", "paymentMethod", "revenue")
    grouped = parsed.groupBy("transactionId").agg(
        F.min_by(values, F.struct("timestamp", "partition", "offset")).alias("first"), F.count("transactionId").alias("copies")
    )
    return grouped.where("copies > 0").select("transactionId", "first.*").where("customerId is not null")


def _topic(kind: str, value: Column | None = None) -> Column:
    """Which of a customer's histories a row belongs to; a null value has one of its own."""
    return F.lit(kind) if value is None else F.concat(F.lit(kind), F.coalesce(F.concat(F.lit("="), value), F.lit("")))


def _entry(topic: Column, **counts: Column) -> Column:
    """Something that happened: it counts for every question asked at a later time."""
    adds = [counts.get(c, F.lit(0)).cast("double").alias(c) for c in COUNTS]
    return F.struct(topic.alias("topic"), F.col("seen_at").alias("at"), F.lit(1).alias("turn"), F.lit(None).cast("string").alias("asked"), *adds)


def _question(topic: Column, asked: str, at: Column | str = "seen_at") -> Column:
    """A question for the totals of everything before ``at``; at equal times it comes before the entries."""
    at = F.col(at) if isinstance(at, str) else at
    return F.struct(topic.alias("topic"), at.alias("at"), F.lit(0).alias("turn"), F.lit(asked).alias("asked"), *[F.lit(0.0).alias(c) for c in COUNTS])


def customer_history_at_sale(parsed: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per purchase, the customer's purchases, usual revenue, payment methods and disputes before it was seen.

    Entries and questions of a customer are put in one order of time, and
    running totals answer the questions.  The order is scanned in ranges of an
    hour, so a customer with a large share of all sales is many tasks.
    """
    bought = materialize(first_versions(parsed))
    revenue = F.col("revenue")
    finite = revenue.isNotNull() & ~F.isnan(revenue) & (F.abs(revenue) != float("inf"))
    a_day_ago = F.timestamp_micros(F.unix_micros("seen_at") - MICROS_PER_DAY)
    currency, method = _topic("currency", F.col("currency")), _topic("method", F.col("paymentMethod"))
    rows = F.array(
        _entry(_topic("all"), purchases=F.lit(1)),
        _entry(currency, valued=finite.cast("int"), revenue=F.when(finite, revenue).otherwise(0.0)),
        _entry(method, purchases=F.lit(1)),
        _question(_topic("all"), "now"),
        _question(_topic("all"), "a day ago", a_day_ago),
        _question(currency, "currency"),
        _question(method, "method"),
    )
    of_sales = bought.select("customerId", "transactionId", F.explode(rows).alias("r")).select("customerId", "transactionId", "r.*")
    # A dispute is known once it is open and its purchase has been seen.
    known = disputes.select("transactionId", "opened_at").join(bought.select("transactionId", "customerId", "seen_at"), "transactionId")
    of_disputes = known.withColumn("seen_at", F.greatest("seen_at", "opened_at")).select(
        "customerId", "transactionId", _entry(_topic("all"), disputes=F.lit(1)).alias("r")
    ).select("customerId", "transactionId", "r.*")
    timeline = materialize(of_sales.union(of_disputes))
    totals = keyed_scan(timeline, ["customerId", "topic"], ["at", "turn", "transactionId"], time_bucket("at", 3600), sums={f"{c}_so_far": F.col(c) for c in COUNTS})

    answer = lambda asked, total: F.max(F.when(F.col("asked") == asked, F.col(f"{total}_so_far")))
    answers = totals.where("asked is not null").groupBy("transactionId").agg(
        answer("now", "purchases").cast("long").alias("purchases_before"),
        (answer("now", "purchases") - answer("a day ago", "purchases")).cast("long").alias("purchases_last_day"),
        F.try_divide(answer("currency", "revenue"), answer("currency", "valued")).alias("usual_revenue"),
        (answer("method", "purchases") == 0).alias("new_payment_method"),
        answer("now", "disputes").cast("long").alias("disputes_before"),
    )
    return bought.select("transactionId", "customerId", "seen_at").join(answers, "transactionId")


# Reference SQL (DuckDB) over ``parsed_messages`` and ``disputes``: every purchase against the whole history.
CUSTOMER_HISTORY_AT_SALE_SQL = """
with p as (
  select transactionId, customerId, timestamp as seen_at, currency, paymentMethod, revenue from parsed_messages
  where transactionId is not null
  qualify row_number() over (partition by transactionId order by timestamp, partition, "offset") = 1),
d as (select p.customerId, p.seen_at, opened_at from disputes join p using (transactionId))
select a.transactionId, a.customerId, a.seen_at, count(b.transactionId) as purchases_before,
  count(b.transactionId) filter (b.seen_at >= a.seen_at - interval 24 hours) as purchases_last_day,
  avg(b.revenue) filter (isfinite(b.revenue) and b.currency is not distinct from a.currency) as usual_revenue,
  count(b.transactionId) filter (b.paymentMethod is not distinct from a.paymentMethod) = 0 as new_payment_method,
  (select count(*) from d where d.customerId = a.customerId and d.seen_at < a.seen_at and d.opened_at < a.seen_at) as disputes_before
from p a left join p b on b.customerId = a.customerId and b.seen_at < a.seen_at
where a.customerId is not null group by a.transactionId, a.customerId, a.seen_at, a.currency, a.paymentMethod
"""
