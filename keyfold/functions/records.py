"""Small per-record transformations used to shape event streams.

Each is a column-expression projection (JVM-side, no Python):

* :func:`pair_map` -- a value becomes a pair ``(x, y = x)`` entering a loop;
* :func:`tag_map` -- a value labelled with a branch name (``src``, ``sum``...);
* :func:`param_map` -- an integer wrapped as a parameter update ``val``;
* :func:`decrement` -- the countdown step ``(x, y) -> (x, y - 1)``;
* :func:`predicate_split` -- two complementary filters; a null test goes to
  neither side;
* :func:`assign_event_time` -- an epoch-millisecond field made the event-time
  column, optionally with a watermark for streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_map(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``y`` equal to ``x``."""
    return df.withColumn(y, F.col(x))


def tag_map(df: DataFrame, tag: str, value: Column | str, name: str = "name", out: str = "i") -> DataFrame:
    """Rows ``(name = tag, i = value as long)``, keeping the other columns."""
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(name, F.lit(tag)).withColumn(out, v.cast("long"))


def param_map(df: DataFrame, value: str = "x", val: str = "val") -> DataFrame:
    """Wrap an integer as a parameter update ``val``."""
    return df.withColumnRenamed(value, val)


def decrement(df: DataFrame, y: str = "y") -> DataFrame:
    """The countdown step: ``y - 1``."""
    return df.withColumn(y, F.col(y) - F.lit(1))


def predicate_split(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``predicate`` is true, and rows where it is false (nulls in neither)."""
    return df.filter(predicate), df.filter(~predicate)


def assign_event_time(df: DataFrame, millis: str, out: str = "event_time",
                      watermark_delay: str | None = None) -> DataFrame:
    """Make epoch milliseconds ``millis`` the timestamp column ``out``.

    On a stream, ``watermark_delay`` also declares Spark's event-time
    watermark (``"0 seconds"`` for in-order sources).
    """
    with_time = df.withColumn(out, F.timestamp_millis(F.col(millis)))
    return with_time.withWatermark(out, watermark_delay) if watermark_delay else with_time
