"""Customer profile snapshots: current profile, version history and as-of lookups.

Snapshots of a username may repeat or change; versions are runs of equal
(name, sex, address, mail, birthdate) tuples in capture order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.functions.measures import is_listed_currency, revenue_sum
from saleslane.functions.timecols import utc_day
from saleslane.operators.scans import keyed_scan, time_bucket

ATTRIBUTES = ["name", "sex", "address", "mail", "birthdate"]


def latest_customer_profile(profiles: DataFrame) -> DataFrame:
    """Most recent snapshot per username (ties: smallest attribute tuple), with the snapshot count.

    A grouped ``min_by`` keyed on (-captured_at, attributes) keeps the pick in
    a partial aggregation instead of a per-username window.
    """
    pick = F.struct(*ATTRIBUTES, "captured_at")
    key = F.struct((-F.unix_micros("captured_at")).alias("k"), *[F.col(a) for a in ATTRIBUTES])
    agg = profiles.groupBy("username").agg(F.min_by(pick, key).alias("p"), F.count(F.lit(1)).alias("snapshots"))
    return agg.select("username", *[F.col(f"p.{a}").alias(a) for a in ATTRIBUTES], F.col("p.captured_at").alias("captured_at"), "snapshots")


def profile_versions(profiles: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Versions per username with ``position`` (1 = earliest), valid_from and valid_to.

    Ordered per username with ``keyed_scan`` (capture-time ranges), so a
    username with a huge number of snapshots is still spread over tasks; the
    next version is found by an equi-join on (username, position + 1).
    """
    distinct = profiles.select("username", *ATTRIBUTES, "captured_at").distinct()
    attrs = F.struct(*ATTRIBUTES)
    order = ["captured_at", *ATTRIBUTES]
    scanned = keyed_scan(
        distinct, keys=["username"], order=order, bucket=time_bucket("captured_at", bucket_seconds),
        previous={"_prev": attrs},
    )
    starts = scanned.where(~F.coalesce(attrs.eqNullSafe(F.col("_prev")), F.lit(False))).select(
        "username", *ATTRIBUTES, F.col("captured_at").alias("valid_from")
    )
    numbered = keyed_scan(
        starts, keys=["username"], order=["valid_from", *ATTRIBUTES], bucket=time_bucket("valid_from", bucket_seconds)
    )
    following = numbered.select("username", (F.col("position") - 1).alias("position"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, ["username", "position"], "left")


def customer_profile_history(profiles: DataFrame) -> DataFrame:
    """Validity intervals per username, one per run of equal attribute tuples."""
    versions = profile_versions(profiles)
    return versions.select(
        "username", *ATTRIBUTES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def profile_as_of_sale(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each sale with the profile version valid at its sale time.

    Before the first version, the first version applies; a buyer without
    profile or a sale without time or buyer gets null profile columns.  The
    join is an equi-join on the buyer plus an interval condition, so a bulk
    buyer's partition is split by adaptive skew-join handling.
    """
    hist = profile_versions(profiles).select(
        "username", "sex", "birthdate", "valid_from", "valid_to", (F.col("position") == 1).alias("_first"),
    )
    ts = F.col("transactionDate")
    in_interval = (hist.valid_from <= ts) & (hist.valid_to.isNull() | (ts < hist.valid_to))
    before_first = hist._first & (ts < hist.valid_from)
    sales = current.select("transactionId", "customerId", "transactionDate", "revenue", "currency")
    # Sales without buyer or time cannot match; they skip the shuffle instead of piling into one partition.
    matchable = F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull()
    keyed = sales.where(matchable)
    joined = keyed.join(hist, (keyed.customerId == hist.username) & (in_interval | before_first), "left")
    profile = ["sex", "birthdate", F.col("valid_from").alias("profile_from")]
    unmatched = sales.where(~matchable).select(
        *sales.columns, F.lit(None).cast("string").alias("sex"), F.lit(None).cast("date").alias("birthdate"),
        F.lit(None).cast("timestamp").alias("profile_from"),
    )
    return joined.select(*sales.columns, *profile).unionByName(unmatched)


def age_band(age) -> F.Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 25, "under_25")
        .when(age < 35, "25_34")
        .when(age < 45, "35_44")
        .when(age < 55, "45_54")
        .when(age < 65, "55_64")
        .otherwise("65_plus")
    )


def whole_years(born, on) -> F.Column:
    """Completed years between two dates."""
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return years - F.when(before_birthday, 1).otherwise(0)


def revenue_by_age_band(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Sales, buyers and revenue per (age band on the sale date, currency)."""
    sales = current.where(is_listed_currency()).select("customerId", "currency", "transactionDate", "revenue")
    prof = latest.select(F.col("username"), "birthdate")
    # Sales without a buyer cannot match a profile; they skip the join's shuffle.
    keyed = sales.where(F.col("customerId").isNotNull())
    joined = keyed.join(prof, keyed.customerId == prof.username, "left").drop("username").unionByName(
        sales.where(F.col("customerId").isNull()).withColumn("birthdate", F.lit(None).cast("date"))
    )
    age = whole_years(F.col("birthdate"), utc_day("transactionDate"))
    return joined.groupBy(age_band(age).alias("band"), "currency").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("customerId").alias("customers"), revenue_sum().alias("revenue")
    )


def buyers_without_profile(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Buyers whose id matches no username exactly, with purchases and a trimmed-match flag."""
    buyers = current.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(F.count(F.lit(1)).alias("purchases"))
    names = profiles.select("username").distinct()
    missing = buyers.join(names, buyers.customerId == names.username, "left_anti")
    trimmed = missing.select("customerId", "purchases", F.trim("customerId").alias("_t"))
    flagged = trimmed.join(names.withColumn("_hit", F.lit(True)), F.col("_t") == F.col("username"), "left")
    return flagged.select("customerId", "purchases", F.coalesce("_hit", F.lit(False)).alias("trimmed_match"))


# Reference SQL (DuckDB) over ``customer_profiles`` and ``current_transactions``.
LATEST_CUSTOMER_PROFILE_SQL = """
select username, name, sex, address, mail, birthdate, captured_at, snapshots from (
  select *, count(*) over (partition by username) as snapshots,
         row_number() over (partition by username order by captured_at desc, name asc nulls first, sex asc nulls first,
                            address asc nulls first, mail asc nulls first, birthdate asc nulls first) as rn
  from customer_profiles)
where rn = 1
"""

CUSTOMER_PROFILE_HISTORY_SQL = """
with d as (select distinct username, name, sex, address, mail, birthdate, captured_at from customer_profiles),
o as (select *, lag(struct_pack(name, sex, address, mail, birthdate)) over w as prev
      from d window w as (partition by username order by captured_at, name asc nulls first, sex asc nulls first,
                          address asc nulls first, mail asc nulls first, birthdate asc nulls first)),
v as (select * from o where prev is null or prev is distinct from struct_pack(name, sex, address, mail, birthdate))
select username, name, sex, address, mail, birthdate, captured_at as valid_from,
       lead(captured_at) over (partition by username order by captured_at, name asc nulls first, sex asc nulls first,
                               address asc nulls first, mail asc nulls first, birthdate asc nulls first) as valid_to,
       lead(captured_at) over (partition by username order by captured_at, name asc nulls first, sex asc nulls first,
                               address asc nulls first, mail asc nulls first, birthdate asc nulls first) is null as is_current
from v
"""

BUYERS_WITHOUT_PROFILE_SQL = """
with b as (select customerId, count(*) as purchases from current_transactions where customerId is not null group by 1),
u as (select distinct username from customer_profiles)
select customerId, purchases, exists (select 1 from u where u.username = trim(b.customerId)) as trimmed_match
from b where customerId not in (select username from u)
"""

REVENUE_BY_AGE_BAND_SQL = """
with p as (select username, birthdate from (
             select *, row_number() over (partition by username order by captured_at desc, name asc nulls first,
                 sex asc nulls first, address asc nulls first, mail asc nulls first, birthdate asc nulls first) as rn
             from customer_profiles) where rn = 1),
s as (select c.*, p.birthdate, cast(c.transactionDate as date) as d from current_transactions c
      left join p on c.customerId = p.username where c.currency in ('USD', 'GBP')),
a as (select *, year(d) - year(birthdate) - case when month(d) < month(birthdate)
        or (month(d) = month(birthdate) and day(d) < day(birthdate)) then 1 else 0 end as age from s)
select case when age is null then 'unknown' when age < 25 then 'under_25' when age < 35 then '25_34'
            when age < 45 then '35_44' when age < 55 then '45_54' when age < 65 then '55_64' else '65_plus' end as band,
       currency, count(*) as sales, count(distinct customerId) as customers,
       coalesce(sum(revenue) filter (where not isnan(revenue)), 0.0) as revenue
from a group by 1, 2
"""

PROFILE_AS_OF_SALE_SQL = """
with d as (select distinct username, name, sex, address, mail, birthdate, captured_at from customer_profiles),
o as (select *, lag(struct_pack(name, sex, address, mail, birthdate)) over w as prev
      from d window w as (partition by username order by captured_at, name asc nulls first, sex asc nulls first,
                          address asc nulls first, mail asc nulls first, birthdate asc nulls first)),
v as (select * from o where prev is null or prev is distinct from struct_pack(name, sex, address, mail, birthdate)),
h as (select username, sex, birthdate, captured_at as valid_from,
             lead(captured_at) over w as valid_to, row_number() over w as pos
      from v window w as (partition by username order by captured_at, name asc nulls first, sex asc nulls first,
                          address asc nulls first, mail asc nulls first, birthdate asc nulls first))
select c.transactionId, c.customerId, c.transactionDate, c.revenue, c.currency, h.sex, h.birthdate, h.valid_from as profile_from
from current_transactions c left join h on c.customerId = h.username and c.transactionDate is not null
  and ((h.valid_from <= c.transactionDate and (h.valid_to is null or c.transactionDate < h.valid_to))
       or (h.pos = 1 and c.transactionDate < h.valid_from))
"""
