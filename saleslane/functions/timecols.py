"""Time arithmetic that does not depend on the session time zone.

Reports bucket sale times by UTC day, hour and week.  ``to_date`` and
``date_trunc`` follow ``spark.sql.session.timeZone``, so these helpers work on
microseconds since the epoch instead; they stay plain codegen expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_week_start(ts: Column | str) -> Column:
    """Monday that starts the UTC week of a timestamp (1970-01-01 was a Thursday)."""
    day = floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond digits, as a store with millisecond dates keeps them."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def utc_wall_text(ts: Column | str) -> Column:
    """A timestamp as UTC wall time with microseconds, ``2024-07-01T12:30:00.000000``.

    Built from the microseconds since the epoch: formatting would go through
    local time, which skips an hour in spring and repeats one in autumn.
    """
    micros = F.unix_micros(_col(ts))
    rest = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))
    text = F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        day.cast("string"),
        floor_div(rest, MICROS_PER_HOUR),
        floor_div(rest, MICROS_PER_MINUTE) % 60,
        floor_div(rest, MICROS_PER_SECOND) % 60,
        rest % MICROS_PER_SECOND,
    )
    return F.when(micros.isNotNull(), text)


def parse_utc_wall_text(text: Column | str, pattern: str) -> Column:
    """Parse wall-time text as a UTC instant, by its distance from the epoch."""
    since = F.to_timestamp_ntz(_col(text), F.lit(pattern)) - F.expr("make_timestamp_ntz(1970, 1, 1, 0, 0, 0)")
    part = lambda field: F.extract(F.lit(field), since)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return F.timestamp_micros(minutes * MICROS_PER_MINUTE + (part("SECOND") * MICROS_PER_SECOND).cast("long"))
