"""Distributed generators: constant and seeded uniform streams.

Rows come from ``spark.range`` so generation is split over all tasks, and
every value is a pure function of its sequence number -- the same rows on any
partitioning, after any retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_SECOND, seeded_hash

EPOCH_START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _start_us(start: dt.datetime) -> int:
    return int((start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * MICROS_PER_SECOND


def sequence(spark: SparkSession, n: int, start: dt.datetime = EPOCH_START,
             period_us: int = MICROS_PER_SECOND) -> DataFrame:
    """``seq`` in ``0 .. n-1`` with ``ts = start + seq * period``."""
    return spark.range(0, n).select(
        F.col("id").alias("seq"),
        F.timestamp_micros(F.lit(_start_us(start)) + F.col("id") * F.lit(period_us)).alias("ts"))


def constant_source(spark: SparkSession, n: int, value: int = 1, **seq_opts) -> DataFrame:
    """``n`` rows repeating ``value``: ``seq, ts, x``."""
    return sequence(spark, n, **seq_opts).withColumn("x", F.lit(value).cast("int"))


def random_source(spark: SparkSession, n: int, seed: int = 42, bound: int = 100, **seq_opts) -> DataFrame:
    """``n`` uniform integers in ``[0, bound)`` from the seeded hash of each ``seq``."""
    x = (seeded_hash(seed, F.col("seq")) % F.lit(bound)).cast("int")
    return sequence(spark, n, **seq_opts).withColumn("x", x)


def collection_source(spark: SparkSession, values: list, schema: str = "x int") -> DataFrame:
    """A small bounded dataset from literal values (tests and examples)."""
    rows = [v if isinstance(v, tuple) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)
