"""Sessions: stretches of activity of a key that a long enough silence ends.

Rows are cut into ordered partitions, so a key with a third of all rows is spread
over many tasks.  Each partition groups its own rows; a session that crosses a
border is put together from its parts afterwards.  There is at most one session
for each gap's length of time, so what is left for one key is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_MS, micros, millis_between
from keyfold.operators.scan import PART, join_parts, ordered_parts


def sessions(rows: DataFrame, key: str, time: str, value: str, gap_ms: int, *, order: tuple[str, ...] = (),
             partitions: int | None = None) -> DataFrame:
    """``(key, session_start, session_end, rows, sum, silence_ms)``, one row for each session.

    A row that comes ``gap_ms`` or more after the one before it starts a session.
    ``order`` are further columns that order rows of equal ``time``.  ``rows``
    counts all rows, ``sum`` adds their non-null values as 64-bit, 0 if none.
    ``silence_ms`` is the time since the end of the session before, null for the first.
    """
    parts = ordered_parts(rows.select(key, time, *order, F.col(value).alias("_v")), [key], [time, *order], partitions)
    by_part = Window.partitionBy(key).orderBy(PART)
    carried = (parts.groupBy(key, PART).agg(F.max(time).alias("_last"))
               .select(key, PART, F.max("_last").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
               .filter("_carried IS NOT NULL"))
    inside = Window.partitionBy(PART, key).orderBy(time, *order)
    before = F.coalesce(F.lag(time).over(inside), F.col("_carried"))
    starts = before.isNull() | (micros(time) - micros(before) >= gap_ms * MICROS_PER_MS)
    placed = (join_parts(parts, carried, [key]).withColumn("_starts", starts.cast("long"))
              .withColumn("_nth", F.sum("_starts").over(inside)))  # 0: goes on from an earlier partition
    pieces = placed.groupBy(key, PART, "_nth").agg(F.min(time).alias("_from"), F.max(time).alias("_to"), F.count("*").alias("rows"),
                                                   F.sum(F.col("_v").cast("long")).alias("sum"))
    number = F.sum((F.col("_nth") > 0).cast("long")).over(Window.partitionBy(key).orderBy(PART, "_nth"))
    whole = (pieces.withColumn("_session", number).groupBy(key, "_session")
             .agg(F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("rows").alias("rows"),
                  F.coalesce(F.sum("sum"), F.lit(0)).alias("sum")))
    ended = F.lag("session_end").over(Window.partitionBy(key).orderBy("_session"))
    return whole.select(key, "session_start", "session_end", "rows", "sum", millis_between(F.col("session_start"), ended).alias("silence_ms"))
