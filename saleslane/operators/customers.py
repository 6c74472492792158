"""Customer reports over current transactions.

Customers are compared as exact text.  One customer may hold a large share of
all sales, so ordered per-customer work goes through ``keyed_scan`` (ranges of
sale time per customer) and global ranks through ``global_positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslane.functions.measures import finite_or_null, is_listed_currency, revenue_sum
from saleslane.functions.text import canonical_customer_id
from saleslane.functions.timecols import seconds_between, utc_week_start
from saleslane.operators.scans import global_positions, keyed_scan, materialize, ntile_of, time_bucket

# Width of the sale-time ranges a customer's purchases are cut into for ordered scans:
# a buyer holding a third of all sales still spreads over one task per hour of sales.
SCAN_BUCKET_SECONDS = 3600


def customer_summary(current: DataFrame) -> DataFrame:
    """Purchases, revenue per listed currency and first/last purchase per customer."""
    buyers = current.where(F.col("customerId").isNotNull())
    return buyers.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("purchases"),
        revenue_sum(F.when(F.col("currency") == "USD", F.col("revenue"))).alias("revenue_usd"),
        revenue_sum(F.when(F.col("currency") == "GBP", F.col("revenue"))).alias("revenue_gbp"),
        F.min("transactionDate").alias("first_purchase"),
        F.max("transactionDate").alias("last_purchase"),
    )


def top_customers_by_revenue(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most revenue per listed currency (ties by id)."""
    per = (
        current.where(F.col("customerId").isNotNull() & is_listed_currency())
        .groupBy("currency", "customerId")
        .agg(revenue_sum().alias("revenue"))
    )
    w = Window.partitionBy("currency").orderBy(F.col("revenue").desc(), F.col("customerId").asc())
    ranked = per.select("currency", F.row_number().over(w).alias("rank"), "customerId", "revenue")
    return ranked.where(F.col("rank") <= k)


def customer_rfm_scores(current: DataFrame, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles of USD buyers.

    The three measures are ranked worst to best in one range-partitioned sort
    over (measure, value, customerId) -- no single-task global window -- and
    each rank is cut into ``tiles`` consecutive groups, larger groups first.
    """
    base = current.where(
        F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull() & (F.col("currency") == "USD")
    )
    per = base.groupBy("customerId").agg(
        F.max("transactionDate").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        revenue_sum().alias("monetary"),
    )
    per = materialize(per)
    # The reference instant is one scalar: the latest sale time in the set.
    latest = per.agg(F.max("_last")).first()[0]
    per = per.select(
        "customerId",
        F.floor(seconds_between(F.lit(latest), "_last") / 86400).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    # Worst first: older (more recency days), fewer purchases, less money.
    measures = F.array(
        F.struct(F.lit(0).alias("m"), (-F.col("recency_days")).cast("double").alias("v")),
        F.struct(F.lit(1).alias("m"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit(2).alias("m"), F.col("monetary").alias("v")),
    )
    long = per.select("customerId", F.explode(measures).alias("x")).select("customerId", "x.m", "x.v")
    ranked = global_positions(long, [F.col("m"), F.col("v"), F.col("customerId")], reuse_input=False)
    n = F.col("total_rows") / 3
    rank = F.col("position") - F.col("m") * n
    tiled = ranked.select("customerId", "m", ntile_of(rank, n, tiles).alias("t"))
    scores = tiled.groupBy("customerId").agg(
        *[F.max(F.when(F.col("m") == i, F.col("t"))).alias(name) for i, name in enumerate(["r_score", "f_score", "m_score"])]
    )
    return per.join(scores, "customerId").select(
        "customerId", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def first_purchase_cohorts(current: DataFrame) -> DataFrame:
    """Active customers per (cohort week of first purchase, weeks since)."""
    base = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    weekly = base.select("customerId", utc_week_start("transactionDate").alias("week")).distinct()
    first = weekly.groupBy("customerId").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weekly.join(first, "customerId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_customers", "cohort_size")


def repeat_purchase_gaps(current: DataFrame, bucket_seconds: int = SCAN_BUCKET_SECONDS) -> DataFrame:
    """Seconds since the customer's previous purchase, for every purchase that has one."""
    base = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull()).select(
        "customerId", "transactionDate", "transactionId"
    )
    scanned = keyed_scan(
        base,
        keys=["customerId"],
        order=["transactionDate", "transactionId"],
        bucket=time_bucket("transactionDate", bucket_seconds),
        previous={"_prev_ts": F.col("transactionDate"), "previous_id": F.col("transactionId")},
    )
    return scanned.where(F.col("position") > 1).select(
        "transactionId",
        "customerId",
        "previous_id",
        seconds_between("transactionDate", "_prev_ts").alias("gap_seconds"),
    )


def running_revenue_per_customer(current: DataFrame, bucket_seconds: int = SCAN_BUCKET_SECONDS) -> DataFrame:
    """Purchase number and cumulative revenue per (customer, currency) in sale-time order."""
    base = current.where(
        F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull() & F.col("currency").isNotNull()
    ).select("customerId", "currency", "transactionDate", "transactionId", "revenue")
    scanned = keyed_scan(
        base,
        keys=["customerId", "currency"],
        order=["transactionDate", "transactionId"],
        bucket=time_bucket("transactionDate", bucket_seconds),
        sums={"running_revenue": F.coalesce(finite_or_null("revenue"), F.lit(0.0))},
    )
    return scanned.select(
        "transactionId", "customerId", "currency", F.col("position").cast("int").alias("purchase_no"), "running_revenue"
    )


def customer_sessions(current: DataFrame, gap_minutes: int = 30, bucket_seconds: int = SCAN_BUCKET_SECONDS) -> DataFrame:
    """Shopping sessions: a new session starts when a purchase comes ``gap_minutes`` or more after the previous one.

    Two per-customer ordered scans in sale-time ranges (``keyed_scan``): the
    first finds each purchase's predecessor and marks session starts, the
    second carries the latest start forward as the session key.  Sessions are
    then summed with map-side partial aggregation, so a bulk buyer is spread
    over tasks whatever the session settings are.
    """
    base = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull()).select(
        "customerId", "transactionDate", "transactionId", "revenue", "currency"
    )
    order = ["transactionDate", "transactionId"]
    bucket = time_bucket("transactionDate", bucket_seconds)
    with_prev = keyed_scan(base, ["customerId"], order, bucket, previous={"_prev": F.col("transactionDate")})
    gap = F.lit(gap_minutes * 60_000_000)
    starts = with_prev.select(
        *base.columns,
        F.when(
            F.col("_prev").isNull() | (F.unix_micros("transactionDate") - F.unix_micros("_prev") >= gap),
            F.col("transactionDate"),
        ).alias("_start"),
    )
    keyed = keyed_scan(starts, ["customerId"], order, bucket, maxes={"session_start": F.col("_start")})
    sessions = keyed.groupBy("customerId", "session_start").agg(
        F.max("transactionDate").alias("_last"),
        F.count(F.lit(1)).alias("purchases"),
        revenue_sum().alias("revenue"),
        F.count_distinct("currency").alias("currencies"),
    )
    end = F.timestamp_micros(F.unix_micros("_last") + gap)
    return sessions.select("customerId", "session_start", end.alias("session_end"), "purchases", "revenue", "currencies")


def customer_concentration(current: DataFrame) -> DataFrame:
    """Each customer's share of purchases and the cumulative share down the ranking."""
    per = current.groupBy("customerId").agg(F.count(F.lit(1)).alias("purchases"))
    ranked = global_positions(
        per, [F.col("purchases").desc(), F.col("customerId").asc_nulls_last()], sums={"_cum": "purchases"}
    )
    total = F.col("total__cum")
    return ranked.select(
        "customerId",
        F.col("position").alias("rank"),
        "purchases",
        (F.col("purchases") / total).alias("share"),
        (F.col("_cum") / total).alias("cumulative_share"),
    )


def customer_id_variants(parsed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Canonical ids (trimmed, NFC, lower case) shared by two or more raw spellings.

    The canonical form is computed once per distinct spelling, so the Python
    UDF sees the id dictionary, not the message stream.
    """
    spellings = parsed.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(F.count(F.lit(1)).alias("_m"))
    canon = spellings.select("customerId", "_m", canonical_customer_id("customerId").alias("canonical"))
    shared = canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings"), F.sum("_m").alias("messages")).where(
        F.col("spellings") >= 2
    )
    names = profiles.select("username").distinct().select(canonical_customer_id("username").alias("canonical")).distinct()
    flagged = shared.join(names.withColumn("has_profile", F.lit(True)), "canonical", "left")
    return flagged.select(
        "canonical", "spellings", F.col("messages").cast("long").alias("messages"), F.coalesce("has_profile", F.lit(False)).alias("has_profile")
    )


# Reference SQL (DuckDB) over a view ``current_transactions``; used to cross-check.
CUSTOMER_SUMMARY_SQL = """
select customerId, count(*) as purchases,
  coalesce(sum(revenue) filter (where currency = 'USD' and not isnan(revenue)), 0.0) as revenue_usd,
  coalesce(sum(revenue) filter (where currency = 'GBP' and not isnan(revenue)), 0.0) as revenue_gbp,
  min(transactionDate) as first_purchase, max(transactionDate) as last_purchase
from current_transactions where customerId is not null group by customerId
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
with g as (select currency, customerId, coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as revenue
           from current_transactions where customerId is not null and currency in ('USD', 'GBP') group by 1, 2),
r as (select currency, cast(row_number() over (partition by currency order by revenue desc, customerId) as int) as rank,
             customerId, revenue from g)
select * from r where rank <= 10
"""

REPEAT_PURCHASE_GAPS_SQL = """
with o as (select transactionId, customerId, transactionDate,
                  lag(transactionId) over w as previous_id, lag(transactionDate) over w as prev
           from current_transactions where customerId is not null and transactionDate is not null
           window w as (partition by customerId order by transactionDate, transactionId))
select transactionId, customerId, previous_id,
       (epoch_us(transactionDate) - epoch_us(prev)) / 1e6 as gap_seconds
from o where previous_id is not null or prev is not null
"""

RUNNING_REVENUE_PER_CUSTOMER_SQL = """
select transactionId, customerId, currency,
  cast(row_number() over w as int) as purchase_no,
  sum(case when revenue is null or isnan(revenue) then 0.0 else revenue end) over (w rows between unbounded preceding and current row) as running_revenue
from current_transactions
where customerId is not null and transactionDate is not null and currency is not null
window w as (partition by customerId, currency order by transactionDate, transactionId)
"""

CUSTOMER_SESSIONS_SQL = """
with o as (select customerId, transactionDate as ts, revenue, currency,
                  lag(transactionDate) over (partition by customerId order by transactionDate) as prev
           from current_transactions where customerId is not null and transactionDate is not null),
m as (select *, sum(case when prev is null or ts - prev >= interval 30 minute then 1 else 0 end)
                  over (partition by customerId order by ts rows between unbounded preceding and current row) as sid from o)
select customerId, min(ts) as session_start, max(ts) + interval 30 minute as session_end, count(*) as purchases,
       coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as revenue, count(distinct currency) as currencies
from m group by customerId, sid
"""

CUSTOMER_CONCENTRATION_SQL = """
with g as (select customerId, count(*) as purchases from current_transactions group by customerId),
r as (select customerId, row_number() over (order by purchases desc, customerId asc nulls last) as rank, purchases,
             purchases / sum(purchases) over () as share from g)
select customerId, rank, purchases, share,
       sum(share) over (order by rank rows between unbounded preceding and current row) as cumulative_share
from r
"""

FIRST_PURCHASE_COHORTS_SQL = """
with w as (select distinct customerId, date_trunc('week', transactionDate)::date as week
           from current_transactions where customerId is not null and transactionDate is not null),
f as (select customerId, min(week) as cohort_week from w group by 1),
s as (select cohort_week, count(*) as cohort_size from f group by 1)
select f.cohort_week, cast((w.week - f.cohort_week) / 7 as int) as week_offset, count(*) as active_customers,
       s.cohort_size
from w join f using (customerId) join s using (cohort_week) group by 1, 2, 4
"""

CUSTOMER_RFM_SCORES_SQL = """
with b as (select * from current_transactions
           where customerId is not null and transactionDate is not null and currency = 'USD'),
g as (select customerId, max(transactionDate) as last, count(*) as frequency,
             coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as monetary from b group by 1),
m as (select max(transactionDate) as mx from b)
select customerId,
  cast(floor((epoch_us(mx) - epoch_us(last)) / 86400e6) as int) as recency_days, frequency, monetary,
  cast(ntile(5) over (order by floor((epoch_us(mx) - epoch_us(last)) / 86400e6) desc, customerId) as int) as r_score,
  cast(ntile(5) over (order by frequency, customerId) as int) as f_score,
  cast(ntile(5) over (order by monetary, customerId) as int) as m_score
from g, m
"""

CUSTOMER_ID_VARIANTS_SQL = """
with s as (select customerId, count(*) as m from parsed_messages where customerId is not null group by 1),
c as (select lower(nfc_normalize(regexp_replace(customerId, '^\\s+|\\s+$', '', 'g'))) as canonical, customerId, m from s),
g as (select canonical, count(*) as spellings, sum(m) as messages from c group by 1 having count(*) >= 2),
u as (select distinct lower(nfc_normalize(regexp_replace(username, '^\\s+|\\s+$', '', 'g'))) as canonical from customer_profiles)
select g.canonical, spellings, messages, u.canonical is not null as has_profile from g left join u using (canonical)
"""
