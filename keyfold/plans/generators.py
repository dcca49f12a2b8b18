"""Generated stand-in streams sized to the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources import generators as G
from keyfold.sources.tables import read_readings

RANDOM_SOURCE_SQL = """
SELECT range AS seq, make_timestamp(1709251200000000 + range * 1000000) AS ts,
       CAST(('0x' || substr(md5('42:' || range), 1, 8))::BIGINT % 100 AS INTEGER) AS x
FROM range((SELECT count(DISTINCT reading_id) FROM readings))
"""

CONSTANT_SOURCE_SQL = """
SELECT range AS seq, make_timestamp(1709251200000000 + range * 1000000) AS ts, 1 AS x
FROM range((SELECT count(DISTINCT reading_id) FROM readings))
"""


def distinct_readings(spark: SparkSession, data_dir: str) -> int:
    """Number of distinct readings: the size of the generated streams."""
    return read_readings(spark, data_dir).select("reading_id").distinct().count()


def random_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform integers in [0, 100), one per second from 2024-03-01."""
    return G.random_source(spark, distinct_readings(spark, data_dir), seed=42, bound=100)


def constant_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant 1, one per second from 2024-03-01."""
    return G.constant_source(spark, distinct_readings(spark, data_dir), value=1)
