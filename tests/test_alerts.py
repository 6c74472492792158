"""Purchase alerts against a brute-force reading of the messages one by one."""

import random

import pytest
from pyspark.sql import functions as F

from saleslane.operators.versions import parsed_with_envelope
from saleslane.plans import jobs
from saleslane.plans.tables import messages
from saleslane.streaming import alerts
from saleslane.streaming import pipeline as PL

HOUR = 3_600_000_000
COLUMNS = ["customerId", "transactionId", "partition", "offset", "at"]


def brute_force(rows):
    found, seen, reached = set(), {}, {}
    for customer, sale, partition, offset, at in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        read = seen.setdefault(customer, [])
        read.append((at, sale))
        recent = [(t, s) for t, s in read if t >= at - HOUR]
        now = len({s for _, s in recent}) >= 5
        if now and not reached.get(customer):
            found.add((partition, offset, customer, sale, min(recent)[0], at))
        reached[customer] = now
    return found


def as_set(found):
    micros = [F.unix_micros(c).alias(c) for c in ("burst_start", "alerted_at")]
    rows = found.select("partition", "offset", "customerId", "transactionId", *micros).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def made_up_sales(n=3000):
    """Three customers over four days, with bursts, repeated ids and equal times."""
    draw, at, rows = random.Random(8), 1_720_000_000_000_000, []
    for i in range(n):
        at += draw.choice([0, 1_000_000, HOUR // 30, HOUR // 9, HOUR // 3])
        rows.append((draw.choice("aab") + draw.choice(["", "", "x"]), f"t{draw.randrange(i // 3 + 1)}", i % 3, i // 3, at))
    return rows


def test_busy_customers_are_scanned_in_overlapping_ranges(spark):
    rows = made_up_sales()
    sales = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, ["string", "string", "int", "bigint", "bigint"])))
    want = brute_force(rows)
    assert len(want) > 20
    assert as_set(alerts.purchase_alerts(sales.withColumn("seen", F.lit(False)))) == want


@pytest.mark.parametrize("batches", [1, 4, 11])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path, batches):
    rows = made_up_sales(800)
    feed, out, ckpt = (str(tmp_path / n) for n in ("rows", "out", "ckpt"))
    schema = "customerId string, transactionId string, partition int, offset bigint, timestamp timestamp"
    for k in range(batches):
        part = rows[len(rows) * k // batches : len(rows) * (k + 1) // batches]
        made = spark.createDataFrame(part, "customerId string, transactionId string, partition int, offset bigint, at bigint")
        made.select(*COLUMNS[:4], F.timestamp_micros("at").alias("timestamp")).coalesce(1).write.mode("append").parquet(feed)
        # The job is started anew for every part.
        PL.await_done(alerts.start_alert_stream(spark.readStream.schema(schema).parquet(feed), out, ckpt))
    assert as_set(alerts.read_alerts(spark, out)) == brute_force(rows)


def test_alerts_of_the_topic(spark, sf01):
    parsed = parsed_with_envelope(messages(spark, sf01)).where("transactionId is not null and customerId is not null")
    rows = [tuple(r) for r in parsed.select(*COLUMNS[:4], F.unix_micros("timestamp")).collect()]
    assert as_set(jobs.rapid_purchase_alerts(spark, sf01)) == brute_force(rows)
