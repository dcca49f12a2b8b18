"""Streaming ingestion of readings and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.text import split_lines
from keyfold.operators import quality as Q
from keyfold.sources.tables import READINGS_SCHEMA, TEXT_LINES_SCHEMA
from keyfold.streaming.common import file_stream, start_file_sink

CURATED = "curated"
QUARANTINE = "quarantine"


def start_readings_ingest(spark: SparkSession, landing: str, sources: DataFrame, out_dir: str,
                          checkpoint: str, *, glob: str | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream landing reading files into ``out_dir/outcome={curated,quarantine}``.

    ``dropDuplicates`` keeps every written ``reading_id`` in checkpointed
    state, so a replayed copy is dropped in any later micro-batch and after a
    restart; the file sink commits each micro-batch exactly once.
    """
    stream = file_stream(spark, landing, READINGS_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    validated = Q.validate_readings(stream, sources).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CURATED)).otherwise(F.lit(QUARANTINE)))
    return start_file_sink(validated, out_dir, checkpoint, partition_by=["outcome", "arrival_date"],
                           available_now=available_now)


def read_outcome(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    """One side of the streamed ingestion, read through the sink's commit log."""
    schema = (f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in READINGS_SCHEMA.fields)}, "
              "reason string, outcome string, arrival_date date")
    return spark.read.schema(schema).parquet(out_dir).filter(F.col("outcome") == outcome)


def lines_of(texts: DataFrame) -> DataFrame:
    """Text rows split at line breaks: ``line_id, line_no, source_id, received_at, text``."""
    return texts.select("line_id", "source_id", "received_at",
                        F.posexplode(split_lines("text")).alias("line_no", "line")).select(
        "line_id", "line_no", "source_id", "received_at", F.col("line").alias("text"))


def start_line_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, *,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stream landing text-line files into a line table, one row per line."""
    stream = file_stream(spark, landing, TEXT_LINES_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_file_sink(lines_of(stream), out_dir, checkpoint, available_now=available_now)
