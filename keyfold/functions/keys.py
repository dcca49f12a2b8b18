"""Key, time and hashing expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parity(x: Column | str, modulus: int = 2) -> Column:
    """``x % modulus`` with the sign of ``x`` (so ``-3 % 2`` is ``-1``).

    Spark's ``%`` keeps the dividend's sign, as Java does; ``pmod`` would not.
    """
    return _col(x) % F.lit(modulus)


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column (long)."""
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def window_start(ts: Column | str, size_us: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_end(ts: Column | str, size_us: int) -> Column:
    """End (exclusive) of the tumbling window holding ``ts``."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(size_us))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero."""
    diff = micros(later) - micros(earlier)
    # Long division truncating toward zero, as Java's long arithmetic does.
    return F.when(diff >= 0, F.floor(diff / MICROS_PER_MS)).otherwise(
        -F.floor(-diff / MICROS_PER_MS)).cast("long")


def seeded_hash(seed: int | Column, key: Column | str) -> Column:
    """Reproducible pseudo-random long in [0, 2^32).

    The integer value of the first 8 hex digits of ``md5('<seed>:<key>')``.
    It depends only on the seed and the key, never on partitioning, task
    retries or execution order.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
