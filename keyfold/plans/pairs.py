"""Countdown loops over the integer-pair table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import parity
from keyfold.operators.iterate import countdown, iterate_until
from keyfold.sources.tables import read_int_pairs

COUNTDOWN_SQL = """
SELECT pair_id, source_id, x, CASE WHEN y >= 1 THEN 0 ELSE y - 1 END AS y,
       CAST(CASE WHEN y >= 1 THEN y ELSE 1 END AS BIGINT) AS passes
FROM int_pairs WHERE y IS NOT NULL
"""

# The loop itself, pass by pass, for the pairs the closed form is checked on.
COUNTDOWN_ITERATE_SQL = COUNTDOWN_SQL

KEYED_COUNTDOWN_ITERATE_SQL = """
SELECT pair_id, CAST(x % 2 AS INTEGER) AS key, x, CASE WHEN y >= 1 THEN 0 ELSE y - 1 END AS y,
       CAST(CASE WHEN y >= 1 THEN y ELSE 1 END AS BIGINT) AS passes
FROM int_pairs WHERE y IS NOT NULL AND x IS NOT NULL
"""

COUNTDOWN_PASSES_BY_SOURCE_SQL = """
SELECT source_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(CASE WHEN y >= 1 THEN y ELSE 1 END) AS BIGINT) AS total_passes,
       CAST(max(CASE WHEN y >= 1 THEN y ELSE 1 END) AS BIGINT) AS max_passes
FROM int_pairs WHERE y IS NOT NULL GROUP BY source_id
"""


def countdown_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair with a counter, as it leaves the countdown loop, with its pass count."""
    pairs = read_int_pairs(spark, data_dir).filter(F.col("y").isNotNull())
    y_out, passes = countdown("y")
    return pairs.select("pair_id", "source_id", "x", y_out.alias("y"), passes.alias("passes"))


def keyed_countdown_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countdown entered from a stream keyed by parity of x; the key rides along.

    The loop body uses no keyed state, so keying adds a column, not a shuffle.
    """
    pairs = read_int_pairs(spark, data_dir).filter(F.col("y").isNotNull() & F.col("x").isNotNull())
    y_out, passes = countdown("y")
    return pairs.select("pair_id", parity("x").alias("key"), "x", y_out.alias("y"), passes.alias("passes"))


def countdown_passes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: pairs that ran the loop, total and largest pass counts."""
    loop = countdown_iterate(spark, data_dir)
    return loop.groupBy("source_id").agg(F.count(F.lit(1)).alias("pairs"),
                                         F.sum("passes").alias("total_passes"),
                                         F.max("passes").alias("max_passes"))


def halve(state: pd.DataFrame) -> pd.DataFrame:
    """Step: halve the counter, rounding toward zero (as integer division in Java)."""
    y = state["y"]
    half = y.abs() // 2
    return state.assign(y=half.where((y >= 0).fillna(True), -half))


def spent(state: pd.DataFrame) -> pd.Series:
    """Exit test: the counter is no longer positive."""
    return state["y"] <= 0


def general_iterate_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs looped through a caller-supplied step: halve y until it is not positive.

    A counter ``y >= 1`` leaves as 0 after ``bit_length(y)`` passes; ``y <= 0``
    leaves after one pass; a null counter never decides and gives no row.
    """
    pairs = read_int_pairs(spark, data_dir).select("pair_id", "source_id", "x", "y")
    return iterate_until(pairs, halve, spent, ["y"], max_passes=64)
