"""UTC bucketing helpers are independent of the session zone, also before 1970."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from saleslane.functions.codec import wire_time
from saleslane.functions.timecols import (
    parse_utc_wall_text,
    seconds_between,
    truncate_to_millis,
    utc_day,
    utc_hour,
    utc_week_start,
)
from saleslane.schema import WIRE_TIME_FORMAT

CASES = [
    (datetime(2024, 7, 10, 23, 59, 59, 999999, tzinfo=timezone.utc), date(2024, 7, 10), datetime(2024, 7, 10, 23), date(2024, 7, 8)),
    (datetime(2024, 7, 14, 0, 0, tzinfo=timezone.utc), date(2024, 7, 14), datetime(2024, 7, 14, 0), date(2024, 7, 8)),
    (datetime(2024, 7, 15, 0, 30, tzinfo=timezone.utc), date(2024, 7, 15), datetime(2024, 7, 15, 0), date(2024, 7, 15)),
    (datetime(1969, 12, 31, 23, 30, 0, 500, tzinfo=timezone.utc), date(1969, 12, 31), datetime(1969, 12, 31, 23), date(1969, 12, 29)),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/St_Johns"])
def test_buckets_ignore_session_zone(spark, zone):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = df.select(
            utc_day("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h"), utc_week_start("ts").alias("w"),
            F.unix_micros(truncate_to_millis("ts")).alias("ms"), F.unix_micros("ts").alias("us"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r, (ts, day, hour, week) in zip(rows, CASES):
        assert r["d"] == day and r["w"] == week
        assert r["h"] == int(hour.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
        assert r["ms"] == r["us"] - r["us"] % 1000


def test_seconds_between_is_exact(spark):
    df = spark.createDataFrame([(datetime(2024, 7, 1, 0, 0, 0, 1), datetime(2024, 7, 1))], "a timestamp, b timestamp")
    assert df.select(seconds_between("a", "b")).first()[0] == pytest.approx(1e-6)


def test_wire_text_survives_the_changes_of_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # Both sides of the repeated autumn hour, and hours around the skipped one in spring.
        micros = [1730611800123456, 1730615400123456, 1710054000000001, 1710057600000000, -5]
        times = spark.createDataFrame([(m,) for m in [*micros, None]], "m long").select("m", F.timestamp_micros("m").alias("ts"))
        text = times.select("m", wire_time("ts").alias("text"))
        back = text.select("m", "text", F.unix_micros(parse_utc_wall_text("text", WIRE_TIME_FORMAT)).alias("back"))
        rows = back.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert all(r.m == r.back for r in rows)
    assert [r.text for r in rows[:2]] == ["2024-11-03T05:30:00.123456", "2024-11-03T06:30:00.123456"]
