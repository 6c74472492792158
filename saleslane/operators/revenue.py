"""Revenue reports over current transactions.

Every report groups on exact text (odd case and spaces form their own groups,
null is a group), sums revenue ignoring null and NaN and never converts
between currencies.  All are single hash aggregations with map-side partial
aggregation, so a hot group (one currency, one category) is combined before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslane.functions.measures import finite_or_null, is_listed_currency, quantity_sum, revenue_mean, revenue_sum
from saleslane.functions.timecols import MICROS_PER_HOUR, floor_div, utc_day, utc_hour


def revenue_by_currency(current: DataFrame) -> DataFrame:
    """Sales, quantity and revenue per currency text."""
    return current.groupBy("currency").agg(
        F.count(F.lit(1)).alias("sales"), quantity_sum().alias("quantity"), revenue_sum().alias("revenue")
    )


def revenue_by_category(current: DataFrame) -> DataFrame:
    """Sales, quantity, revenue and mean price per (category, currency)."""
    return current.groupBy("productCategory", "currency").agg(
        F.count(F.lit(1)).alias("sales"),
        quantity_sum().alias("quantity"),
        revenue_sum().alias("revenue"),
        F.avg(finite_or_null("productPrice")).alias("avg_price"),
    )


def revenue_by_product(current: DataFrame) -> DataFrame:
    """Sales, quantity and revenue per (productId, productName, currency)."""
    return current.groupBy("productId", "productName", "currency").agg(
        F.count(F.lit(1)).alias("sales"), quantity_sum().alias("quantity"), revenue_sum().alias("revenue")
    )


def revenue_by_brand(current: DataFrame) -> DataFrame:
    """Sales, revenue and mean basket revenue per (brand, currency)."""
    return current.groupBy("productBrand", "currency").agg(
        F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue"), revenue_mean().alias("avg_revenue")
    )


def revenue_by_payment_method(current: DataFrame) -> DataFrame:
    """Sales and revenue per (payment method, currency), with the share of the currency's revenue."""
    per = current.groupBy("paymentMethod", "currency").agg(
        F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue")
    )
    # The per-currency total is a window over the aggregated rows (one row per group).
    total = F.sum("revenue").over(Window.partitionBy("currency"))
    return per.select("*", F.when(total != 0, F.col("revenue") / total).alias("share"))


def daily_revenue(current: DataFrame) -> DataFrame:
    """Sales, distinct buyers and revenue per (UTC day, currency)."""
    return (
        current.where(F.col("transactionDate").isNotNull())
        .groupBy(utc_day("transactionDate").alias("day"), "currency")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("customerId").alias("customers"),
            revenue_sum().alias("revenue"),
        )
    )


def daily_revenue_change(current: DataFrame) -> DataFrame:
    """Day-over-day change and 7-day moving mean per currency, missing days as 0.

    Works on the daily aggregate (one row per day and currency), so the
    calendar fill and the windows touch a table bounded by the time span.
    """
    daily = daily_revenue(current).where(is_listed_currency()).select("day", "currency", "revenue")
    span = daily.groupBy("currency").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("currency", F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = calendar.join(daily, ["currency", "day"], "left").select(
        "day", "currency", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    w = Window.partitionBy("currency").orderBy("day")
    return filled.select(
        "day",
        "currency",
        "revenue",
        (F.col("revenue") - F.lag("revenue").over(w)).alias("change"),
        F.avg("revenue").over(w.rowsBetween(-6, 0)).alias("moving_avg_7"),
    )


def revenue_cube(current: DataFrame) -> DataFrame:
    """All subsets of (category, brand, payment method) per currency; level is the rolled-up bit mask."""
    dims = ["productCategory", "productBrand", "paymentMethod"]
    listed = current.where(is_listed_currency())
    # Aggregate to the finest grain first; the cube then expands the small grouped table, not the sales.
    fine = listed.groupBy("currency", *dims).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(finite_or_null("revenue")).alias("_r")
    )
    cube = fine.cube("currency", *dims).agg(
        F.grouping_id("currency", *dims).alias("_gid"),
        F.sum("_n").alias("sales"),
        F.coalesce(F.sum("_r"), F.lit(0.0)).alias("revenue"),
    )
    # grouping_id bits: currency=8, category=4, brand=2, payment=1; keep rows where currency is grouped.
    return cube.where(F.col("_gid") < 8).select(
        "currency", *dims, F.col("_gid").cast("int").alias("level"), "sales", "revenue"
    )


def revenue_rollup_day_category(current: DataFrame) -> DataFrame:
    """Totals per currency, per (currency, day) and per (currency, day, category)."""
    listed = current.where(is_listed_currency() & F.col("transactionDate").isNotNull()).select(
        "currency", utc_day("transactionDate").alias("day"), "productCategory", "revenue"
    )
    # Aggregate to the finest grain first; the rollup then expands the small grouped table.
    fine = listed.groupBy("currency", "day", "productCategory").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(finite_or_null("revenue")).alias("_r")
    )
    roll = fine.rollup("currency", "day", "productCategory").agg(
        F.grouping_id("currency", "day", "productCategory").alias("_gid"),
        F.sum("_n").alias("sales"),
        F.coalesce(F.sum("_r"), F.lit(0.0)).alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return roll.where(F.col("_gid") < 4).select("currency", "day", "productCategory", level.alias("level"), "sales", "revenue")


def category_payment_pivot(current: DataFrame) -> DataFrame:
    """Revenue per (currency, category) with one column per payment method and a total.

    Written as conditional sums rather than ``pivot`` so the scan runs once and
    no distinct-values job is needed to find the pivot columns.
    """
    listed = current.where(is_listed_currency())
    methods = ["credit_card", "debit_card", "online_transfer"]
    return listed.groupBy("currency", "productCategory").agg(
        *[revenue_sum(F.when(F.col("paymentMethod") == m, F.col("revenue"))).alias(m) for m in methods],
        revenue_sum().alias("total"),
    )


def quantity_and_price_histogram(current: DataFrame) -> DataFrame:
    """Counts per quantity value and per 100-wide price band, in one scan and one shuffle."""
    price_ok = F.col("productPrice").isNotNull() & ~F.isnan("productPrice")
    entries = F.array(
        F.when(F.col("productQuantity").isNotNull(), F.struct(F.lit("quantity").alias("measure"), F.col("productQuantity").cast("long").alias("bucket"))),
        F.when(price_ok, F.struct(F.lit("price").alias("measure"), F.floor(F.col("productPrice") / 100).cast("long").alias("bucket"))),
    )
    exploded = current.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(F.col("e.measure").alias("measure"), F.col("e.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("sales")
    )


def top_products_per_day(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` product names with most revenue per (UTC day, currency)."""
    base = current.where(
        F.col("transactionDate").isNotNull() & F.col("productName").isNotNull() & is_listed_currency()
    )
    per = base.groupBy(utc_day("transactionDate").alias("day"), "currency", "productName").agg(revenue_sum().alias("revenue"))
    w = Window.partitionBy("day", "currency").orderBy(F.col("revenue").desc(), F.col("productName").asc())
    return per.select("day", "currency", F.row_number().over(w).alias("rank"), "productName", "revenue").where(
        F.col("rank") <= k
    )


def largest_sales_per_day(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest sales by revenue per (UTC day, currency).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per day and currency.
    """
    base = current.where(
        F.col("transactionDate").isNotNull()
        & F.col("revenue").isNotNull()
        & ~F.isnan("revenue")
        & is_listed_currency()
    ).select(utc_day("transactionDate").alias("day"), "currency", "transactionId", "revenue")
    w = Window.partitionBy("day", "currency").orderBy(F.col("revenue").desc(), F.col("transactionId").asc())
    ranked = base.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select("day", "currency", "rank", "transactionId", "revenue")


def sliding_revenue_windows(current: DataFrame, width_hours: int = 24) -> DataFrame:
    """Revenue over ``width_hours``-hour windows starting on every whole UTC hour.

    Sales are first summed per (hour, currency); each hourly row then feeds the
    ``width_hours`` windows containing it.  The expansion happens on the
    hourly aggregate, not on the sales.
    """
    hourly = (
        current.where(F.col("transactionDate").isNotNull())
        .groupBy(utc_hour("transactionDate").alias("hour"), "currency")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(finite_or_null("revenue")).alias("revenue"))
    )
    shifts = F.sequence(F.lit(0), F.lit(width_hours - 1))
    expanded = hourly.select("currency", "sales", "revenue", "hour", F.explode(shifts).alias("k"))
    start = F.timestamp_micros(F.unix_micros("hour") - F.col("k") * F.lit(MICROS_PER_HOUR))
    windows = expanded.groupBy(start.alias("window_start"), "currency").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_hours * MICROS_PER_HOUR))
    return windows.select("window_start", end.alias("window_end"), "currency", "sales", "revenue")


def hourly_revenue_outliers(current: DataFrame, history_hours: int = 24, threshold: float = 3.0) -> DataFrame:
    """Hours whose revenue lies more than ``threshold`` population deviations from the previous day's hours.

    Hours without sales count as zero.  Only those within ``history_hours`` of
    an hour with sales are listed: any other has a history without deviation.
    """
    listed = current.where(is_listed_currency() & F.col("transactionDate").isNotNull())
    hourly = listed.groupBy(utc_hour("transactionDate").alias("hour"), "currency").agg(revenue_sum().alias("revenue"))
    hourly = hourly.select("currency", "revenue", floor_div(F.unix_micros("hour"), MICROS_PER_HOUR).alias("number"))
    span = hourly.groupBy("currency").agg(F.min("number").alias("h0"), F.max("number").alias("h1"))
    near = hourly.select("*", F.explode(F.sequence(F.lit(-history_hours), F.lit(history_hours))).alias("k"))
    filled = (
        near.groupBy("currency", (F.col("number") + F.col("k")).alias("number"))
        .agg(F.sum(F.when(F.col("k") == 0, F.col("revenue")).otherwise(0.0)).alias("revenue"))
        .join(span, "currency")
        .where(F.col("number").between(F.col("h0"), F.col("h1")))
        .select(F.timestamp_micros(F.col("number") * MICROS_PER_HOUR).alias("hour"), "number", "currency", "revenue")
    )
    w = Window.partitionBy("currency").orderBy("number").rangeBetween(-history_hours, -1)
    stats = filled.select(
        "hour",
        "currency",
        "revenue",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("revenue").over(w).alias("mean_24h"),
        F.stddev_pop("revenue").over(w).alias("_sd"),
    )
    z = (F.col("revenue") - F.col("mean_24h")) / F.col("_sd")
    return (
        stats.where((F.col("_n") == history_hours) & (F.col("_sd") > 0))
        .select("hour", "currency", "revenue", "mean_24h", z.alias("z"))
        .where(F.abs("z") > threshold)
    )


# Reference SQL (DuckDB) over a view ``current_transactions`` holding the
# current rows; used to cross-check the reports above.
REVENUE_SUM = "coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0)"

REVENUE_BY_CURRENCY_SQL = f"""
select currency, count(*) as sales, coalesce(sum(productQuantity), 0) as quantity, {REVENUE_SUM} as revenue
from current_transactions group by currency
"""

REVENUE_BY_CATEGORY_SQL = f"""
select productCategory, currency, count(*) as sales, coalesce(sum(productQuantity), 0) as quantity,
       {REVENUE_SUM} as revenue, avg(productPrice) filter (where not isnan(productPrice)) as avg_price
from current_transactions group by productCategory, currency
"""

REVENUE_BY_PRODUCT_SQL = f"""
select productId, productName, currency, count(*) as sales, coalesce(sum(productQuantity), 0) as quantity,
       {REVENUE_SUM} as revenue
from current_transactions group by productId, productName, currency
"""

REVENUE_BY_BRAND_SQL = f"""
select productBrand, currency, count(*) as sales, {REVENUE_SUM} as revenue,
       avg(revenue) filter (where not isnan(revenue)) as avg_revenue
from current_transactions group by productBrand, currency
"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""
with g as (select paymentMethod, currency, count(*) as sales, {REVENUE_SUM} as revenue
           from current_transactions group by paymentMethod, currency)
select *, case when sum(revenue) over (partition by currency) <> 0
               then revenue / sum(revenue) over (partition by currency) end as share from g
"""

DAILY_REVENUE_SQL = f"""
select cast(transactionDate as date) as day, currency, count(*) as sales, count(distinct customerId) as customers,
       {REVENUE_SUM} as revenue
from current_transactions where transactionDate is not null group by 1, 2
"""

CATEGORY_PAYMENT_PIVOT_SQL = """
select currency, productCategory,
  coalesce(sum(revenue) filter (where paymentMethod = 'credit_card' and not isnan(revenue)), 0.0) as credit_card,
  coalesce(sum(revenue) filter (where paymentMethod = 'debit_card' and not isnan(revenue)), 0.0) as debit_card,
  coalesce(sum(revenue) filter (where paymentMethod = 'online_transfer' and not isnan(revenue)), 0.0) as online_transfer,
  coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as total
from current_transactions where currency in ('USD', 'GBP') group by 1, 2
"""

QUANTITY_AND_PRICE_HISTOGRAM_SQL = """
select 'quantity' as measure, cast(productQuantity as bigint) as bucket, count(*) as sales
from current_transactions where productQuantity is not null group by 2
union all
select 'price', cast(floor(productPrice / 100) as bigint), count(*)
from current_transactions where productPrice is not null and not isnan(productPrice) group by 2
"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
with g as (select cast(transactionDate as date) as day, currency, productName, {REVENUE_SUM} as revenue
           from current_transactions
           where transactionDate is not null and productName is not null and currency in ('USD', 'GBP')
           group by 1, 2, 3),
r as (select day, currency, cast(row_number() over (partition by day, currency order by revenue desc, productName) as int) as rank,
             productName, revenue from g)
select * from r where rank <= 3
"""

LARGEST_SALES_PER_DAY_SQL = """
with r as (select cast(transactionDate as date) as day, currency,
                  cast(row_number() over (partition by cast(transactionDate as date), currency
                                          order by revenue desc, transactionId) as int) as rank,
                  transactionId, revenue
           from current_transactions
           where transactionDate is not null and revenue is not null and not isnan(revenue) and currency in ('USD', 'GBP'))
select * from r where rank <= 10
"""

SLIDING_REVENUE_WINDOWS_SQL = """
with s as (select transactionDate as ts, currency, revenue from current_transactions where transactionDate is not null),
w as (select date_trunc('hour', ts) - k * interval 1 hour as window_start, currency, revenue
      from s, range(24) t(k))
select window_start, window_start + interval 24 hour as window_end, currency, count(*) as sales,
       coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as revenue
from w group by 1, 3
"""

REVENUE_CUBE_SQL = f"""
select currency, productCategory, productBrand, paymentMethod,
       cast(grouping(productCategory) * 4 + grouping(productBrand) * 2 + grouping(paymentMethod) as int) as level,
       count(*) as sales, {REVENUE_SUM} as revenue
from current_transactions where currency in ('USD', 'GBP')
group by grouping sets (
  (currency, productCategory, productBrand, paymentMethod), (currency, productCategory, productBrand),
  (currency, productCategory, paymentMethod), (currency, productBrand, paymentMethod), (currency, productCategory),
  (currency, productBrand), (currency, paymentMethod), (currency))
"""

REVENUE_ROLLUP_DAY_CATEGORY_SQL = f"""
select currency, cast(transactionDate as date) as day, productCategory,
       cast(grouping(cast(transactionDate as date)) + grouping(productCategory) as int) as level,
       count(*) as sales, {REVENUE_SUM} as revenue
from current_transactions where transactionDate is not null and currency in ('USD', 'GBP')
group by grouping sets ((currency, cast(transactionDate as date), productCategory),
                        (currency, cast(transactionDate as date)), (currency))
"""

DAILY_REVENUE_CHANGE_SQL = f"""
with d as (select cast(transactionDate as date) as day, currency, {REVENUE_SUM} as revenue
           from current_transactions where transactionDate is not null and currency in ('USD', 'GBP') group by 1, 2),
span as (select currency, min(day) as d0, max(day) as d1 from d group by 1),
cal as (select currency, cast(unnest(generate_series(d0, d1, interval 1 day)) as date) as day from span),
f as (select cal.day, cal.currency, coalesce(d.revenue, 0.0) as revenue from cal left join d using (currency, day))
select day, currency, revenue, revenue - lag(revenue) over (partition by currency order by day) as change,
       avg(revenue) over (partition by currency order by day rows between 6 preceding and current row) as moving_avg_7
from f
"""

HOURLY_REVENUE_OUTLIERS_SQL = """
with h as (select date_trunc('hour', transactionDate) as hour, currency,
                  coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as revenue
           from current_transactions where transactionDate is not null and currency in ('USD', 'GBP') group by 1, 2),
span as (select currency, min(hour) as h0, max(hour) as h1 from h group by 1),
cal as (select currency, unnest(generate_series(h0, h1, interval 1 hour)) as hour from span),
f as (select cal.hour, cal.currency, coalesce(h.revenue, 0.0) as revenue from cal left join h using (currency, hour)),
s as (select *, count(*) over w as n, avg(revenue) over w as mean_24h, stddev_pop(revenue) over w as sd from f
      window w as (partition by currency order by hour rows between 24 preceding and 1 preceding))
select hour, currency, revenue, mean_24h, (revenue - mean_24h) / sd as z
from s where n = 24 and sd > 0 and abs((revenue - mean_24h) / sd) > 3
"""
