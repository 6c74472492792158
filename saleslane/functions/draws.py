"""Repeatable pseudo-random draws as column expressions.

Each row hashes (seed, row id) once with SHA-512; the 128 hex digits are
read as sixteen 32-bit slots, one per drawn field.  Values depend only on
seed and row id, never on partitioning or execution order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 16


def row_digest(seed: Column, row_id: Column) -> Column:
    """SHA-512 hex digest of ``<seed>:<row id>`` (128 hex digits)."""
    return F.sha2(F.concat_ws(":", seed.cast("string"), row_id.cast("string")), 512)


def slot(digest: Column, i: int) -> Column:
    """Non-negative integer (0 .. 2^32 - 1) from hex digits 8i+1 .. 8i+8 of the digest."""
    if not 0 <= i < SLOTS:
        raise ValueError(f"slot {i} outside 0..{SLOTS - 1}")
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def random_choice(digest: Column, i: int, values: list[str]) -> Column:
    """Uniform pick from ``values`` (1-based ``element_at``, safe under ANSI mode)."""
    idx = (F.pmod(slot(digest, i), F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def random_int(digest: Column, i: int, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.pmod(slot(digest, i), F.lit(hi - lo + 1))).cast("int")


def random_price(digest: Column, i: int, lo: float, hi: float) -> Column:
    """Two-decimal price in [lo, hi], drawn in whole cents and divided as a double."""
    lo_c, hi_c = int(round(lo * 100)), int(round(hi * 100))
    cents = F.lit(lo_c) + F.pmod(slot(digest, i), F.lit(hi_c - lo_c + 1))
    return cents.cast("double") / F.lit(100.0)


def random_uuid(digest: Column) -> Column:
    """Version-4-shaped UUID text from hex digits 97..128 of the digest (version 4, variant 8)."""
    h = F.substring(digest, 97, 32)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
        F.lit("-8"), F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def random_time(digest: Column, i: int, end: Column, lookback_seconds: Column) -> Column:
    """``end`` minus a whole number of seconds in [0, lookback]; keeps ``end``'s microseconds."""
    back = F.pmod(slot(digest, i), lookback_seconds.cast("long") + 1)
    return F.timestamp_micros(F.unix_micros(end) - back * F.lit(1_000_000))


# Word lists for generated user names (adjective, noun, then four digits).
NAME_ADJECTIVES = ["amber", "brisk", "calm", "dusky", "eager", "frosty", "gentle", "hazy",
                   "ivory", "jolly", "keen", "lucky", "misty", "noble", "olive", "plucky"]
NAME_NOUNS = ["badger", "cedar", "falcon", "fjord", "gecko", "harbor", "heron", "lagoon",
              "lynx", "maple", "meadow", "pebble", "raven", "tundra", "walrus", "willow"]


def random_username(digest: Column, adjective: int, noun: int, digits: int) -> Column:
    """Generated user name such as ``keenharbor4821``."""
    return F.concat(
        random_choice(digest, adjective, NAME_ADJECTIVES),
        random_choice(digest, noun, NAME_NOUNS),
        random_int(digest, digits, 1000, 9999).cast("string"),
    )
