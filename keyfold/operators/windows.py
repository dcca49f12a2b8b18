"""Tumbling-window aggregates: sum, seeded sum and the ordered value list.

Windows are epoch-aligned and half-open, and an empty window gives no row.
The three aggregates of a (key, window) group come from one grouped
aggregate: the sum has a map-side partial step, the seed is added once after
the final sum (adding it per partial would count it once per task), and the
ordered list is an ordered ``listagg`` -- all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import window_start

SEED = 10
SEPARATOR = ", "


def ordered_concat(value: str, order: list[str], separator: str = SEPARATOR) -> Column:
    """Values as decimal text in ``order``, joined by ``separator`` (an aggregate)."""
    return F.expr(f"listagg(CAST({value} AS STRING), '{separator}') WITHIN GROUP "
                  f"(ORDER BY {', '.join(order)})")


def ordered_list(value: str, order: list[str]) -> Column:
    """Values in ``order``, duplicates kept, as an array (an aggregate)."""
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    return F.transform(ordered, lambda s: s["_v"])


def window_aggregates(rows: DataFrame, keys: list[str], time_col: str, size_us: int, value: str,
                      order: list[str], seed: int = SEED) -> DataFrame:
    """Per ``keys`` and window: ``count, sum, seeded_sum, values``."""
    v = F.col(value).cast("long")
    return (rows.groupBy(*keys, window_start(time_col, size_us).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum(v).alias("sum"),
                 ordered_concat(value, order).alias("values"))
            .withColumn("seeded_sum", F.col("sum") + F.lit(seed)))
