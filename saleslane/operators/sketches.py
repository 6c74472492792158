"""Bounded-memory summaries: approximate quantiles and distinct counts, heavy hitters, samples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslane.functions.measures import is_listed_currency
from saleslane.functions.timecols import utc_day


def approx_revenue_quantiles(current: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Revenue quantiles 0.5/0.9/0.99 per (UTC day, currency) from a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group (rank
    error at most n / accuracy) and merges partial summaries across tasks.
    """
    base = current.where(
        F.col("transactionDate").isNotNull() & F.col("revenue").isNotNull() & ~F.isnan("revenue") & is_listed_currency()
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    agg = base.groupBy(utc_day("transactionDate").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select("day", "currency", "rows", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_distinct_customers(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per (UTC day, currency) from a HyperLogLog++ sketch."""
    base = parsed.where(F.col("transactionDate").isNotNull() & F.col("customerId").isNotNull())
    return base.groupBy(utc_day("transactionDate").alias("day"), "currency").agg(
        F.approx_count_distinct("customerId", rsd).alias("approx_customers")
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of one string column.

    Keeps at most ``capacity`` counters; each estimate undercounts by at most
    (rows seen) / (capacity + 1).  Emits the counters and, under a null key,
    the number of rows seen.
    """

    def summarise(batches):
        counters: dict[str, int] = {}
        seen = 0
        for pdf in batches:
            col = pdf["customerId"].dropna()
            seen += len(col)
            for key, n in col.value_counts(sort=False).items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        rows = [(k, v) for k, v in counters.items()] + [(None, seen)]
        yield pd.DataFrame(rows, columns=["customerId", "n"])

    return summarise


def heavy_hitter_customers(parsed: DataFrame, share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Customers holding more than ``share`` of the messages that name one, in one pass with bounded memory.

    Each task summarises its rows with a Misra-Gries sketch of
    ceil(1 / error) counters; summed summaries undercount any customer by at
    most ``error`` * n.  A customer is reported when its estimate reaches
    (share - error) * n, so every customer above ``share`` is listed and none
    below ``share - error``.
    """
    capacity = int(-(-1 // error))
    schema = T.StructType([T.StructField("customerId", T.StringType()), T.StructField("n", T.LongType())])
    summaries = parsed.select("customerId").mapInPandas(_misra_gries(capacity), schema)
    merged = summaries.groupBy("customerId").agg(F.sum("n").alias("n"))
    # The summaries' row without a customer holds the number of messages that have one.
    total = merged.where(F.col("customerId").isNull()).select("n").scalar()
    hits = merged.where(F.col("customerId").isNotNull() & (F.col("n") >= F.lit(share - error) * total))
    return hits.select("customerId", F.col("n").alias("est_messages"))


def stratified_sample(current: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """Each current sale kept independently with probability ``fraction``, by a seeded hash of its id.

    The draw depends only on (seed, transactionId), so the sample is the same
    for any partitioning and every stratum is sampled at the same rate.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("transactionId")), F.lit(scale))
    kept = current.where(draw < F.lit(int(fraction * scale)))
    return kept.select("transactionId", "currency", "productCategory")
