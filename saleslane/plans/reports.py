"""Report jobs over current transactions of the topic.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from saleslane.operators import customers as C
from saleslane.operators import revenue as R
from saleslane.operators import settlement as S
from saleslane.operators.accounts import linked_customer_accounts as linked_accounts
from saleslane.operators.history import customer_history_at_sale as history_at_sale
from saleslane.operators.reserves import dispute_reserve_forecast as reserve_forecast
from saleslane.operators.versions import current_transactions, latest_transaction_version, parsed_with_envelope
from saleslane.plans.tables import messages, table


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current transactions of the folder's topic, carrying only ``columns`` (all when none given)."""
    return current_transactions(messages(spark, folder), list(columns) or None)


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per transactionId with the number of messages carrying it."""
    return latest_transaction_version(messages(spark, folder))


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue per currency text."""
    return R.revenue_by_currency(_current(spark, folder, "currency", "productQuantity", "revenue"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity, revenue and mean price per (category, currency)."""
    return R.revenue_by_category(_current(spark, folder, "productCategory", "currency", "productQuantity", "revenue", "productPrice"))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue per (product id, product name, currency)."""
    return R.revenue_by_product(_current(spark, folder, "productId", "productName", "currency", "productQuantity", "revenue"))


def revenue_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and mean basket revenue per (brand, currency)."""
    return R.revenue_by_brand(_current(spark, folder, "productBrand", "currency", "revenue"))


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and share of the currency's revenue per (payment method, currency)."""
    return R.revenue_by_payment_method(_current(spark, folder, "paymentMethod", "currency", "revenue"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, distinct buyers and revenue per (UTC sale day, currency)."""
    return R.daily_revenue(_current(spark, folder, "transactionDate", "currency", "customerId", "revenue"))


def daily_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change and 7-day moving mean of daily revenue per listed currency."""
    return R.daily_revenue_change(_current(spark, folder, "transactionDate", "currency", "customerId", "revenue"))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over every subset of (category, brand, payment method) per listed currency."""
    return R.revenue_cube(_current(spark, folder, "currency", "productCategory", "productBrand", "paymentMethod", "revenue"))


def revenue_rollup_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue totals per currency, per (currency, day) and per (currency, day, category)."""
    return R.revenue_rollup_day_category(_current(spark, folder, "currency", "transactionDate", "productCategory", "revenue"))


def category_payment_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (currency, category) with one column per payment method."""
    return R.category_payment_pivot(_current(spark, folder, "currency", "productCategory", "paymentMethod", "revenue"))


def quantity_and_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per quantity value and per 100-wide price band."""
    return R.quantity_and_price_histogram(_current(spark, folder, "productQuantity", "productPrice"))


def top_products_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three product names with most revenue per (UTC day, currency)."""
    return R.top_products_per_day(_current(spark, folder, "transactionDate", "productName", "currency", "revenue"))


def largest_sales_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest sales per (UTC day, currency)."""
    return R.largest_sales_per_day(_current(spark, folder, "transactionDate", "currency", "revenue"))


def sliding_revenue_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over 24-hour windows starting on every UTC hour, per currency."""
    return R.sliding_revenue_windows(_current(spark, folder, "transactionDate", "currency", "revenue"))


def hourly_revenue_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose revenue is more than three deviations from the previous 24 hours."""
    return R.hourly_revenue_outliers(_current(spark, folder, "transactionDate", "currency", "revenue"))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, revenue per listed currency and first/last purchase per customer."""
    return C.customer_summary(_current(spark, folder, "customerId", "currency", "revenue", "transactionDate"))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with most revenue per listed currency."""
    return C.top_customers_by_revenue(_current(spark, folder, "customerId", "currency", "revenue"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintiles of USD buyers."""
    return C.customer_rfm_scores(_current(spark, folder, "customerId", "transactionDate", "currency", "revenue"))


def first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per (week of first purchase, weeks since)."""
    return C.first_purchase_cohorts(_current(spark, folder, "customerId", "transactionDate"))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each purchase and the customer's previous one."""
    return C.repeat_purchase_gaps(_current(spark, folder, "customerId", "transactionDate"))


def running_revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase number and cumulative revenue per (customer, currency)."""
    return C.running_revenue_per_customer(_current(spark, folder, "customerId", "currency", "transactionDate", "revenue"))


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Shopping sessions separated by 30 minutes without a purchase."""
    return C.customer_sessions(_current(spark, folder, "customerId", "transactionDate", "revenue", "currency"))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's share of purchases and the cumulative share down the ranking."""
    return C.customer_concentration(_current(spark, folder, "customerId"))


def customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that differ only in spaces, case or Unicode form."""
    from saleslane.functions.codec import parse_messages

    return C.customer_id_variants(parse_messages(messages(spark, folder)), table(spark, folder, "customer_profiles"))


def revenue_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, buyers and revenue per (age band on the sale date, listed currency)."""
    from saleslane.operators.profiles import latest_customer_profile
    from saleslane.operators.profiles import revenue_by_age_band as by_band

    return by_band(_current(spark, folder, "currency", "customerId", "transactionDate", "revenue"), latest_customer_profile(table(spark, folder, "customer_profiles")))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate revenue quantiles 0.5/0.9/0.99 per (UTC day, listed currency)."""
    from saleslane.operators.sketches import approx_revenue_quantiles as q

    return q(_current(spark, folder, "transactionDate", "revenue", "currency"))


def stratified_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of current sales, the same rate in every (currency, category)."""
    from saleslane.operators.sketches import stratified_sample as sample

    return sample(_current(spark, folder, "currency", "productCategory"), seed)


def product_affinity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between product names bought by one customer on one day."""
    from saleslane.operators.mining import product_affinity_rules as rules

    return rules(_current(spark, folder, "customerId", "productName", "transactionDate"))


def customer_purchase_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Customer pairs whose (name, brand) item sets have Jaccard similarity >= 0.6."""
    from saleslane.operators.mining import customer_purchase_similarity as sim

    return sim(_current(spark, folder, "customerId", "productName", "productBrand"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five spending segments of customers, a fixed point of k-means."""
    from saleslane.operators.mining import customer_segments as seg

    return seg(_current(spark, folder, "customerId", "revenue", "paymentMethod"))


def revenue_by_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per spending segment (from ``customer_segments``) and currency."""
    from saleslane.operators.mining import customer_segments as seg
    from saleslane.operators.mining import revenue_by_segment

    current = _current(spark, folder, "customerId", "revenue", "paymentMethod", "currency")
    return revenue_by_segment(current, seg(current))


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next seven days of revenue per listed currency (trend plus weekday effect)."""
    from saleslane.operators.mining import daily_revenue_forecast as forecast

    return forecast(_current(spark, folder, "transactionDate", "currency", "revenue"))


def price_percentiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price quartiles and extremes per product category."""
    from pyspark.sql import functions as F

    from saleslane.operators.scans import exact_percentiles

    cur = _current(spark, folder, "productPrice", "productCategory").where(F.col("productPrice").isNotNull() & ~F.isnan("productPrice"))
    # The extremes are the 0 and 1 percentiles of the same ranked pass.
    probs = {"min_price": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_price": 1.0}
    pct = exact_percentiles(cur, ["productCategory"], "productPrice", probs)
    return pct.select("productCategory", "rows", "min_price", "p25", "p50", "p75", "max_price")


# Reference SQL (DuckDB) over ``current_transactions`` for the price percentile report.
PRICE_PERCENTILES_BY_CATEGORY_SQL = """
select productCategory, count(*) as rows, min(productPrice) as min_price,
       quantile_cont(productPrice, 0.25) as p25, quantile_cont(productPrice, 0.5) as p50,
       quantile_cont(productPrice, 0.75) as p75, max(productPrice) as max_price
from current_transactions where productPrice is not null and not isnan(productPrice) group by 1
"""


def revenue_as_known_each_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale day's sales and revenue as they stood at the end of every day that changed them."""
    return S.revenue_as_known_each_day(parsed_with_envelope(messages(spark, folder)))


def monthly_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales, money lost or on hold through disputes, and the rest, per month, payment method and currency."""
    current = _current(spark, folder, "transactionDate", "paymentMethod", "currency", "revenue")
    return S.monthly_settlement(current, table(spark, folder, "disputes"))


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts tied together by shared mail or postal addresses, and their groups' confirmed fraud."""
    return linked_accounts(table(spark, folder, "customer_profiles"), _current(spark, folder, "customerId"), table(spark, folder, "disputes"))


def customer_history_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about the customer when each sale's first message arrived."""
    return history_at_sale(parsed_with_envelope(messages(spark, folder)), table(spark, folder, "disputes"))


def dispute_reserve_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Disputes still to come per sale day and currency, as of the latest message, next to those that did come."""
    from pyspark.sql import functions as F

    topic = messages(spark, folder)
    latest = topic.agg(F.max("timestamp")).first()[0] or datetime(1970, 1, 2)  # an empty topic has no sales to forecast for
    return reserve_forecast(_current(spark, folder, "transactionDate", "currency"), table(spark, folder, "disputes"), latest)
