"""Feed quality: validation rules, quarantine, field profiles and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslane.functions.codec import payload_text
from saleslane.functions.timecols import MICROS_PER_DAY, floor_div, seconds_between
from saleslane.operators.scans import disjoint_pieces, exact_percentiles
from saleslane.schema import DOMAINS, PRICE_MAX, PRICE_MIN, QUANTITY_MAX, QUANTITY_MIN, SALE_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

# Lower-case UUID version 4 text.
UUID_V4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def rejection_reason(price: str = "productPrice") -> Column:
    """First failing validation rule of a parsed row, or null when it is valid.

    Rules in order: unparsed, missing_id, bad_price, bad_quantity,
    bad_currency, bad_date, missing_customer.  Values are checked as parsed.
    """
    p = F.col(price)
    q = F.col("productQuantity")
    all_null = F.lit(True)
    for c in SALE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return (
        F.when(all_null, "unparsed")
        .when(F.col("transactionId").isNull(), "missing_id")
        .when(p.isNull() | F.isnan(p) | (p < PRICE_MIN) | (p > PRICE_MAX), "bad_price")
        .when(q.isNull() | (q < QUANTITY_MIN) | (q > QUANTITY_MAX), "bad_quantity")
        .when(~F.coalesce(F.col("currency").isin("USD", "GBP"), F.lit(False)), "bad_currency")
        .when(F.col("transactionDate").isNull(), "bad_date")
        .when(F.col("customerId").isNull() | (F.trim("customerId") == ""), "missing_customer")
    )


def with_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", rejection_reason())


def message_quality_report(parsed: DataFrame) -> DataFrame:
    """Messages and share per validation outcome (``valid`` for rows passing every rule)."""
    outcome = F.coalesce(rejection_reason(), F.lit("valid"))
    counts = parsed.groupBy(outcome.alias("reason")).agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    return counts.select("reason", "messages", (F.col("messages") / total).alias("share"))


def field_null_profile(parsed: DataFrame) -> DataFrame:
    """Null and NaN counts for each of the twelve columns, in one scan."""
    doubles = {f.name for f in TRANSACTION_SCHEMA.fields if f.dataType.typeName() == "double"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in TRANSACTION_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"n_{c}"))
        aggs.append((F.count(F.when(F.isnan(c), True)) if c in doubles else F.lit(0).cast("long")).alias(f"x_{c}"))
    wide = parsed.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"x_{c}").cast("long").alias("nans")) for c in TRANSACTION_COLUMNS]
    )
    long = wide.select("_rows", F.explode(rows).alias("r"))
    return long.select(
        F.col("r.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("r.nulls").alias("nulls"),
        F.col("r.nans").alias("nans"),
        (F.col("r.nulls") / F.col("_rows")).alias("null_share"),
    )


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """Messages carrying each top-level field name, with the eleven expected names always listed."""
    text = payload_text("value")
    # A value counts when it parses as one object; trailing text is ignored as in the job.
    keys = F.json_object_keys(text)
    names = messages.select(F.explode(F.array_distinct(keys)).alias("field"))
    seen = names.groupBy("field").agg(F.count(F.lit(1)).alias("messages"))
    spark = messages.sparkSession
    expected = spark.createDataFrame([(c,) for c in SALE_COLUMNS], "field string")
    allf = seen.join(expected.withColumn("expected", F.lit(True)), "field", "full_outer")
    return allf.select(
        "field", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), F.coalesce("expected", F.lit(False)).alias("expected")
    )


def domain_outcomes(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (field, outcome) row counts against the producer's domains.

    A sale time is in its domain when it lies in the window (``window_start``
    to ``window_end``) of one of the ``runs``.  Outcomes are counted first, so
    only distinct sale times join the windows.
    """
    checks: dict[str, Column] = {}
    checks["transactionId"] = F.col("transactionId").rlike(UUID_V4)
    for field, values in DOMAINS.items():
        checks[field] = F.col(field).isin(*values)
    p = F.col("productPrice")
    checks["productPrice"] = (p >= PRICE_MIN) & (p <= PRICE_MAX) & (F.abs(p * 100 - F.round(p * 100)) < 1e-6)
    q = F.col("productQuantity")
    checks["productQuantity"] = (q >= 1) & (q <= 10)
    cid = F.col("customerId")
    # (?U): surrounding Unicode white space counts too.
    checks["customerId"] = (F.length(cid) > 0) & (cid == F.regexp_replace(cid, r"(?U)^\s+|\s+$", ""))
    checks["transactionDate"] = F.lit(False)  # until a window is found below
    outcomes = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.when(F.col(f).isNull(), "null").when(checks[f], "ok").otherwise("out_of_domain").alias("outcome"),
                (F.unix_micros(f) if f == "transactionDate" else F.lit(None).cast("long")).alias("at"),
            )
            for f in SALE_COLUMNS
        ]
    )
    counted = parsed.select(F.explode(outcomes).alias("o")).select("o.*").groupBy("field", "outcome", "at").agg(F.count(F.lit(1)).alias("n"))
    windows = disjoint_pieces(runs, "window_start", "window_end", MICROS_PER_DAY)
    found = counted.withColumn("slot", floor_div(F.col("at"), MICROS_PER_DAY)).join(
        windows.withColumnRenamed("slot", "day"),
        (F.col("slot") == F.col("day")) & F.col("at").between(F.col("piece_start"), F.col("piece_end")),
        "left",
    )
    outcome = F.when(F.col("piece_start").isNotNull(), "ok").otherwise(F.col("outcome"))
    return found.groupBy("field", outcome.alias("outcome")).agg(F.sum("n").alias("rows"))


def late_sales_report(parsed: DataFrame, horizon_days: int = 8) -> DataFrame:
    """Sales more than ``horizon_days`` older than their message, or dated after it."""
    ts = F.col("transactionDate")
    lag_micros = F.unix_micros("timestamp") - F.unix_micros("transactionDate")
    late = lag_micros > F.lit(horizon_days * MICROS_PER_DAY)
    future = lag_micros < 0
    rows = parsed.where(ts.isNotNull() & (late | future))
    whole = (lag_micros / F.lit(1_000_000)).cast("long")
    return rows.select(
        "partition", "offset", "transactionId", F.when(late, "late").otherwise("future").alias("kind"), whole.alias("lag_seconds")
    )


def arrival_lag_percentiles(parsed: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 and max of (message time - sale time) in seconds per currency."""
    lag = parsed.where(F.col("transactionDate").isNotNull()).select(
        "currency", seconds_between("timestamp", "transactionDate").alias("lag")
    )
    # The largest lag is the 1 percentile of the same ranked pass.
    pct = exact_percentiles(lag, ["currency"], "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max_lag": 1.0})
    return pct.select("currency", "rows", "p50", "p90", "p99", "max_lag")


# Reference SQL (DuckDB) over ``parsed_messages`` (the job's rows with timestamp, partition, offset).
REASON_SQL = """
case
  when transactionId is null and productId is null and productName is null and productCategory is null
       and productPrice is null and productQuantity is null and productBrand is null and currency is null
       and customerId is null and transactionDate is null and paymentMethod is null then 'unparsed'
  when transactionId is null then 'missing_id'
  when productPrice is null or isnan(productPrice) or productPrice < 10 or productPrice > 1000 then 'bad_price'
  when productQuantity is null or productQuantity < 1 or productQuantity > 10 then 'bad_quantity'
  when currency is null or currency not in ('USD', 'GBP') then 'bad_currency'
  when transactionDate is null then 'bad_date'
  when customerId is null or trim(customerId, ' ') = '' then 'missing_customer'
end
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
select partition, "offset", transactionId, reason from (select *, {REASON_SQL} as reason from parsed_messages)
where reason is not null
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
select coalesce({REASON_SQL}, 'valid') as reason, count(*) as messages,
       count(*) / sum(count(*)) over () as share
from parsed_messages group by 1
"""

LATE_SALES_REPORT_SQL = """
select partition, "offset", transactionId,
       case when epoch_us(timestamp) - epoch_us(transactionDate) > 8 * 86400e6 then 'late' else 'future' end as kind,
       cast(trunc((epoch_us(timestamp) - epoch_us(transactionDate)) / 1e6) as bigint) as lag_seconds
from parsed_messages
where transactionDate is not null
  and (epoch_us(timestamp) - epoch_us(transactionDate) > 8 * 86400e6 or transactionDate > timestamp)
"""

ARRIVAL_LAG_PERCENTILES_SQL = """
with l as (select currency, (epoch_us(timestamp) - epoch_us(transactionDate)) / 1e6 as lag
           from parsed_messages where transactionDate is not null)
select currency, count(*) as rows, quantile_cont(lag, 0.5) as p50, quantile_cont(lag, 0.9) as p90,
       quantile_cont(lag, 0.99) as p99, max(lag) as max_lag
from l group by 1
"""

FIELD_NULL_PROFILE_SQL = """
with c as (
  select count(*) as rows,
    count(*) filter (where transactionId is null) as n0, count(*) filter (where productId is null) as n1,
    count(*) filter (where productName is null) as n2, count(*) filter (where productCategory is null) as n3,
    count(*) filter (where productPrice is null) as n4, count(*) filter (where isnan(productPrice)) as x4,
    count(*) filter (where productQuantity is null) as n5, count(*) filter (where productBrand is null) as n6,
    count(*) filter (where currency is null) as n7, count(*) filter (where customerId is null) as n8,
    count(*) filter (where transactionDate is null) as n9, count(*) filter (where paymentMethod is null) as n10,
    count(*) filter (where revenue is null) as n11, count(*) filter (where isnan(revenue)) as x11
  from parsed_messages),
long as (
  select 'transactionId' as column_name, rows, n0 as nulls, 0 as nans from c
  union all select 'productId', rows, n1, 0 from c
  union all select 'productName', rows, n2, 0 from c
  union all select 'productCategory', rows, n3, 0 from c
  union all select 'productPrice', rows, n4, x4 from c
  union all select 'productQuantity', rows, n5, 0 from c
  union all select 'productBrand', rows, n6, 0 from c
  union all select 'currency', rows, n7, 0 from c
  union all select 'customerId', rows, n8, 0 from c
  union all select 'transactionDate', rows, n9, 0 from c
  union all select 'paymentMethod', rows, n10, 0 from c
  union all select 'revenue', rows, n11, x11 from c)
select column_name, rows, nulls, nans, nulls / rows as null_share from long
"""
