"""Running aggregates per key that split keys of any size.

A running aggregate ("sum of x so far for this source") as a plain window puts
every row of a key into one task, and one key can hold a third of all rows.
Here the rows are cut by their place in the order instead:

1. :func:`ordered_parts` range-partitions the rows by key and full order, and
   writes them once with their partition number.  A partition holds many small
   keys, or a stretch of a large one.  Bursts do not matter, as the ranges
   follow the rows and not the clock.
2. The running aggregate is computed inside each ``(partition, key)``.
3. A key that crosses partition borders gets the total of its earlier
   partitions added.  A partition can continue only one key, so this table has
   fewer rows than there are partitions, and it is broadcast.

Only associative aggregates (count, sum, min, max, last non-null) are offered,
which makes the combination exact.  The plan is the same for every input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sinks import write_and_read

PART = "_part"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` and input expression.

    ``kind`` is one of ``count`` (non-null values of ``expr``; ``lit(1)``
    counts rows), ``sum``, ``min``, ``max`` or ``last`` (last non-null value).
    """

    name: str
    kind: str
    expr: Column


def ordered_parts(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned by ``keys`` and ``order``, with the partition number ``_part``.

    Within a key, every row of a partition comes before every row of the next.
    The result is written and read back, so the numbers stay as they are when a
    task is repeated.  Without ``partitions`` the session's shuffle settings decide.
    """
    by = [F.col(c) for c in [*keys, *order]]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    return write_and_read(df.sparkSession, ranged.withColumn(PART, F.spark_partition_id()), "ordered_rows")


def join_parts(rows: DataFrame, parts: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join a table with one row per border-crossing key and partition to its rows; null keys match."""
    on = [*keys, PART]
    named = parts.select(*[F.col(c).alias(f"_on_{c}") if c in on else F.col(c) for c in parts.columns])
    match = F.lit(True)
    for c in on:
        match = match & rows[c].eqNullSafe(named[f"_on_{c}"])
    return rows.join(F.broadcast(named), match, how).drop(*[f"_on_{c}" for c in on])


def _local(agg: Running) -> Column:
    return {
        "count": F.count(agg.expr),
        "sum": F.sum(agg.expr),
        "min": F.min(agg.expr),
        "max": F.max(agg.expr),
        "last": F.last(agg.expr, ignorenulls=True),
    }[agg.kind]


def _total(agg: Running, order: list[Column]) -> Column:
    if agg.kind == "last":
        return F.max_by(agg.expr, F.when(agg.expr.isNotNull(), F.struct(*order)))
    return _local(agg)


def _carry(agg: Running, total: Column) -> Column:
    return {
        "count": F.sum(total),
        "sum": F.sum(total),
        "min": F.min(total),
        "max": F.max(total),
        "last": F.last(total, ignorenulls=True),
    }[agg.kind]


def _combine(agg: Running, local: Column, carry: Column) -> Column:
    if agg.kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    if agg.kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if agg.kind == "max":
        return F.greatest(local, carry)
    if agg.kind == "min":
        return F.least(local, carry)
    return F.coalesce(local, carry)


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running], *,
            inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` to every row of ``df``.

    ``order`` must be unique within a key.  With ``inclusive`` the frame ends
    at the current row, otherwise just before it.
    """
    order_cols = [F.col(c) for c in order]
    rows = ordered_parts(df, keys, order, partitions)
    frame = (Window.partitionBy(PART, *keys).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = rows.select("*", *[_local(a).over(frame).alias(f"_l_{a.name}") for a in aggs])

    by_part = Window.partitionBy(*keys).orderBy(PART)
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, PART).agg(*[_total(a, order_cols).alias(f"_t_{a.name}") for a in aggs])
    carry = (totals.select(*keys, PART, F.row_number().over(by_part).alias("_nth"),
                           *[_carry(a, F.col(f"_t_{a.name}")).over(before).alias(f"_c_{a.name}") for a in aggs])
             .filter("_nth > 1").drop("_nth"))
    return join_parts(local, carry, keys).select(
        *[F.col(c) for c in df.columns],
        *[_combine(a, F.col(f"_l_{a.name}"), F.col(f"_c_{a.name}")).alias(a.name) for a in aggs])
