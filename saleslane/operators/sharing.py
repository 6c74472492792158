"""Sales for outside analysts: keyed tokens for customers, and no trait that only a few of them share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.functions.timecols import utc_day

LEAST_CUSTOMERS = 5
SALE_FIELDS = ["productName", "productCategory", "productBrand", "productPrice", "productQuantity", "currency", "paymentMethod", "revenue"]


def customer_token(customer: Column | str, secret: str) -> Column:
    """A stand-in for an id: equal for equal ids, and not to be derived from an id without ``secret``.

    The id is hashed between two keys made from the secret, so a token cannot be
    extended to that of a longer id.  Null stays null.
    """
    customer = F.col(customer) if isinstance(customer, str) else customer
    inner = F.sha2(F.concat(F.sha2(F.lit(f"inner:{secret}"), 256), customer), 256)
    return F.sha2(F.concat(F.sha2(F.lit(f"outer:{secret}"), 256), inner), 256)


def shareable_sales(current: DataFrame, profiles: DataFrame, secret: str, least_customers: int = LEAST_CUSTOMERS) -> DataFrame:
    """Every current transaction with its buyer's token, sex and decade of birth, and without their name or contacts.

    ``profiles`` holds one row per username.  A pair of sex and decade that
    fewer than ``least_customers`` buyers share is left out of their sales.
    """
    decade = F.year("birthdate") - F.pmod(F.year("birthdate"), F.lit(10))
    traits = profiles.select(F.col("username").alias("customerId"), "sex", decade.cast("int").alias("birth_decade"))
    buyers = current.select("customerId").where("customerId is not null").distinct().join(traits, "customerId", "left")
    common = buyers.groupBy("sex", "birth_decade").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_customers)
    same = buyers["sex"].eqNullSafe(common["sex"]) & buyers["birth_decade"].eqNullSafe(common["birth_decade"])
    shown = buyers.join(common, same, "left_semi").where("sex is not null or birth_decade is not null")
    return current.join(shown, "customerId", "left").select(
        customer_token("customerId", secret).alias("customer_token"), "sex", "birth_decade",
        utc_day("transactionDate").alias("sale_day"), *SALE_FIELDS,
    )


# Reference SQL (DuckDB) over ``current_transactions`` and ``customer_profiles``, all but the tokens.
# Ids stand in for them; repeated snapshots are ranked as in the current profile.
SHAREABLE_SALES_SQL = """
with buyers as (
  select distinct customerId, sex, (year(birthdate) - year(birthdate) % 10)::int as birth_decade
  from current_transactions left join latest_profiles on username = customerId where customerId is not null),
common as (select sex, birth_decade from buyers group by all having count(*) >= 5)
select c.customerId, k.sex, k.birth_decade, transactionDate::date as sale_day, productName, productCategory, productBrand,
       productPrice, productQuantity, currency, paymentMethod, revenue
from current_transactions c left join buyers b using (customerId)
left join common k on b.customerId is not null and k.sex is not distinct from b.sex and k.birth_decade is not distinct from b.birth_decade
"""
