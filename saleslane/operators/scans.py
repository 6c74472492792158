"""Ordered scans that stay distributed when one key holds a large share of rows.

Running totals, previous-row lookups, global ranks and exact percentiles all
need rows in order.  A plain window partitioned by the key sends every row of
a hot key (a bulk buyer, one topic partition) to a single task.  These helpers
split the order into ranges, scan each range in its own task, and fix the
ranges up with carries computed on a small summary table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslane.functions.timecols import floor_div


def disjoint_pieces(ranges: DataFrame, start: str, end: str, width_micros: int) -> DataFrame:
    """The union of closed time ranges as disjoint pieces: ``slot``, ``piece_start``, ``piece_end`` (microseconds).

    Ranges are cut at multiples of ``width_micros`` and merged within each
    slot, so a time joins on its slot number and lies in one piece at most.
    """
    first, last = F.unix_micros(start), F.unix_micros(end)
    cut = ranges.where(F.col(start) <= F.col(end)).select(
        first.alias("_a"), last.alias("_b"), F.explode(F.sequence(floor_div(first, width_micros), floor_div(last, width_micros))).alias("slot")
    )
    cut = cut.select(
        "slot", F.greatest("_a", F.col("slot") * width_micros).alias("_a"), F.least("_b", (F.col("slot") + 1) * width_micros - 1).alias("_b")
    ).distinct()
    in_order = Window.partitionBy("slot").orderBy("_a", "_b")
    reached = F.max("_b").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = cut.select("*", F.coalesce((F.col("_a") > reached).cast("int"), F.lit(1)).alias("_new"))
    numbered = marked.select("*", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_piece"))
    return numbered.groupBy("slot", "_piece").agg(F.min("_a").alias("piece_start"), F.max("_b").alias("piece_end")).drop("_piece")


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Bucket number of a timestamp for ``bucket_seconds``-wide ranges."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return floor_div(F.unix_micros(col), bucket_seconds * 1_000_000)


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    sums: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
) -> DataFrame:
    """Per-key ordered scan: position, running sums and maxima, and previous-row values.

    Rows of one key are ordered by ``order`` (which must be a total order
    within the key) and cut into ranges by ``bucket`` (non-decreasing in that
    order).  Each (key, bucket) range is scanned by a window in one task; a
    summary row per range carries counts, totals and the last row's values to
    the following ranges.  Adds ``position`` (1-based), one running column per
    ``sums`` and ``maxes`` entry (a running maximum ignores nulls) and one
    previous-row column per ``previous`` entry (null on the first row of a
    key).  Keys must be non-null.
    """
    sums = sums or {}
    previous = previous or {}
    maxes = maxes or {}
    b = df.withColumn("_bucket", bucket)
    for name, expr in {**sums, **previous, **maxes}.items():
        b = b.withColumn(f"_v_{name}", expr)
    in_range = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.select(
        "*",
        F.row_number().over(in_range).alias("_lpos"),
        *[F.sum(f"_v_{n}").over(upto).alias(f"_ls_{n}") for n in sums],
        *[F.lag(f"_v_{n}").over(in_range).alias(f"_lp_{n}") for n in previous],
        *[F.max(f"_v_{n}").over(upto).alias(f"_lm_{n}") for n in maxes],
    )
    last = F.struct(*order)
    summary = b.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max_by(f"_v_{n}", last).alias(f"_last_{n}") for n in previous],
        *[F.max(f"_v_{n}").alias(f"_m_{n}") for n in maxes],
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_c_n"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_c_{n}") for n in sums],
        *[F.lag(f"_last_{n}").over(by_bucket).alias(f"_cp_{n}") for n in previous],
        *[F.max(f"_m_{n}").over(before).alias(f"_cm_{n}") for n in maxes],
    )
    joined = local.join(carry, on=[*keys, "_bucket"], how="inner")
    out = joined.select(
        *df.columns,
        (F.col("_c_n") + F.col("_lpos")).alias("position"),
        *[(F.col(f"_c_{n}") + F.col(f"_ls_{n}")).alias(n) for n in sums],
        *[F.when(F.col("_lpos") == 1, F.col(f"_cp_{n}")).otherwise(F.col(f"_lp_{n}")).alias(n) for n in previous],
        *[F.greatest(F.col(f"_cm_{n}"), F.col(f"_lm_{n}")).alias(n) for n in maxes],
    )
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Range partitioning samples its input in a separate job, and a ranked table
    is often read twice; without this each read would re-run the whole
    upstream plan (parse, deduplicate, aggregate).  The copy lives in the
    cluster's shared ``spark.checkpoint.dir``, so it survives the loss of an
    executor, and reading it back cuts the lineage.
    """
    from saleslane.session import work_folder

    path = work_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def global_positions(
    df: DataFrame,
    order: list[Column | str],
    sums: dict[str, str] | None = None,
    num_partitions: int | None = None,
    reuse_input: bool = True,
) -> DataFrame:
    """Add ``position`` (1-based rank in a total order) and running sums over that order.

    The rows are range-partitioned on the order (bounds sampled by Spark, so a
    value shared by many rows is split across tasks), sorted inside each range
    and scanned per range with Arrow batches.  Per-range counts and totals (one
    row per range, a proven bound) give each range its starting offset.
    ``order`` must be total (end it with a unique column) for a stable result.
    ``sums`` maps output names to numeric input columns (nulls count as 0).
    With ``reuse_input`` the input is first staged as Parquet (see ``materialize``).
    """
    sums = sums or {}
    if reuse_input:
        df = materialize(df)
    # Without a fixed count, adaptive execution sizes the ranges from the data
    # (coalescing adjacent ranges keeps them in order).
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = by_range.sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    fields = list(ranged.schema.fields) + [T.StructField("_lpos", T.LongType(), False)]
    fields += [T.StructField(f"_ls_{k}", T.DoubleType(), True) for k in sums]
    schema = T.StructType(fields)
    sum_inputs = dict(sums)

    def scan(batches):
        pos = 0
        acc = {k: 0.0 for k in sum_inputs}
        for pdf in batches:
            m = len(pdf)
            pdf["_lpos"] = np.arange(pos + 1, pos + m + 1, dtype="int64")
            pos += m
            for k, src in sum_inputs.items():
                vals = pd.to_numeric(pdf[src], errors="coerce").astype("float64").fillna(0.0)
                cum = vals.cumsum() + acc[k]
                if m:
                    acc[k] = float(cum.iloc[-1])
                pdf[f"_ls_{k}"] = cum
            yield pdf

    # Written once: rows and range totals must come from the same ranges, and a
    # second run of the sort could sample other bounds.
    local = materialize(ranged.mapInPandas(scan, schema))
    totals = local.groupBy("_pid").agg(
        F.max("_lpos").alias("_n"), *[F.max_by(f"_ls_{k}", "_lpos").alias(f"_t_{k}") for k in sums]
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_c_n"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0.0)).alias(f"_c_{k}") for k in sums],
        F.sum("_n").over(everything).alias("_all_n"),
        *[F.sum(f"_t_{k}").over(everything).alias(f"_all_{k}") for k in sums],
    )
    joined = local.join(F.broadcast(offsets), on="_pid", how="inner")
    return joined.select(
        *df.columns,
        (F.col("_c_n") + F.col("_lpos")).alias("position"),
        *[(F.col(f"_c_{k}") + F.col(f"_ls_{k}")).alias(k) for k in sums],
        F.col("_all_n").alias("total_rows"),
        *[F.col(f"_all_{k}").alias(f"total_{k}") for k in sums],
    )


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position, larger tiles first, sizes differing by at most one."""
    q = F.floor(total / F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + 1)
    in_big = F.ceil(position / (q + 1))
    in_small = r + F.ceil((position - big) / q)
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")


def exact_percentiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    probs: dict[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact percentiles per group by linear interpolation between closest ranks.

    Equivalent to Spark's ``percentile`` (position p * (n - 1), 0-based) but
    without gathering a group's values in one buffer: values are ranked by a
    range-partitioned sort, and only the two rows bracketing each requested
    position are looked up.  Null values are skipped; the caller drops NaN.
    Returns ``groups``, ``rows`` and one column per ``probs`` entry.
    """
    # The row number splits a value that many rows share over several ranges.
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_x"))
    vals = materialize(vals.withColumn("_row", F.monotonically_increasing_id()))
    ranked = global_positions(vals, [*groups, "_x", "_row"], num_partitions=num_partitions, reuse_input=False)
    # Group sizes and first positions come from a table with one row per group,
    # ordered exactly like the range sort (ascending, nulls first).
    counts = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy(*[F.col(g).asc_nulls_first() for g in groups]).rowsBetween(Window.unboundedPreceding, -1)
    bounds = counts.select(*groups, "rows", (F.coalesce(F.sum("rows").over(in_order), F.lit(0)) + 1).alias("_start"))
    wanted = bounds.select(
        *groups,
        "rows",
        "_start",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("name"), (F.lit(p) * (F.col("rows") - 1)).alias("h")) for name, p in probs.items()])
        ).alias("_q"),
    ).select(*groups, "rows", "_start", F.col("_q.name").alias("_name"), F.col("_q.h").alias("_h"))
    wanted = wanted.select(
        "*",
        (F.col("_start") + F.floor("_h")).cast("long").alias("_lo"),
        (F.col("_start") + F.ceil("_h")).cast("long").alias("_hi"),
    )
    # Each ranked row is looked up at most twice per requested percentile: one pass over the ranks.
    needed = wanted.select(F.col("_lo").alias("position")).union(wanted.select(F.col("_hi").alias("position"))).distinct()
    at = ranked.join(needed, "position").select(F.col("position").alias("_p"), F.col("_x").alias("_v"))
    lo = at.withColumnRenamed("_p", "_lo").withColumnRenamed("_v", "_vlo")
    hi = at.withColumnRenamed("_p", "_hi").withColumnRenamed("_v", "_vhi")
    picked = wanted.join(lo, "_lo").join(hi, "_hi")
    frac = F.col("_h") - F.floor("_h")
    interp = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    result = picked.select(*groups, "rows", "_name", interp.alias("_val"))
    pivoted = result.groupBy(*groups, "rows").agg(*[F.max(F.when(F.col("_name") == n, F.col("_val"))).alias(n) for n in probs])
    return pivoted
