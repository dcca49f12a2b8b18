"""Declared schemas of the keyed-event tables and their readers.

Every reader applies the declared schema instead of inferring one, so a
landing file with a drifted type fails loudly rather than silently changing
the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCES_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("period_ms", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("x", T.IntegerType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

PARAM_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("val", T.IntegerType()),
    T.StructField("draw", T.DoubleType()),
])

INT_PAIRS_SCHEMA = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sources": SOURCES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "param_updates": PARAM_UPDATES_SCHEMA,
    "int_pairs": INT_PAIRS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, name: str) -> str:
    """A path pattern for streaming table ``name``; it matches a single file and a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sources")


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def read_param_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "param_updates")


def read_int_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "int_pairs")
