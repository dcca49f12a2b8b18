"""Curated ingestion of readings, the source registry and text-line quality.

Reading ingestion makes one pass: keep each reading once, check it against
the registry and the value range, and write the curated rows and the rejected
ones (with the first broken rule) side by side, partitioned by arrival date.
Each run writes a new version of the output and readers take the newest, so
a rerun replaces the tables, never duplicates them, and deletes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import utc_date
from pyspark.sql import types as T

from keyfold.operators import quality as Q
from keyfold.session import new_run_dir
from keyfold.sinks import VersionedTable, write_table
from keyfold.sources.tables import READINGS_SCHEMA, read_readings, read_sources, read_text_lines

CURATED = "curated"
QUARANTINE = "quarantine"

_VALIDATED_SQL = """
SELECT r.*, CASE WHEN s.source_id IS NULL THEN 'unknown_source'
                 WHEN r.x IS NULL THEN 'null_value'
                 WHEN r.x < 0 OR r.x > 99 THEN 'out_of_range' END AS reason
FROM (SELECT DISTINCT * FROM readings) r LEFT JOIN sources s USING (source_id)
"""

READINGS_INGEST_SQL = f"""
SELECT reading_id, source_id, event_time AT TIME ZONE 'UTC' AS event_time,
       arrival_time AT TIME ZONE 'UTC' AS arrival_time, x,
       CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM ({_VALIDATED_SQL}) WHERE reason IS NULL
"""

READING_QUARANTINE_SQL = f"""
SELECT reading_id, source_id, event_time AT TIME ZONE 'UTC' AS event_time,
       arrival_time AT TIME ZONE 'UTC' AS arrival_time, x, reason
FROM ({_VALIDATED_SQL}) WHERE reason IS NOT NULL
"""

VALUE_EXPORT_SQL = """
SELECT reading_id, source_id, event_time AT TIME ZONE 'UTC' AS event_time,
       arrival_time AT TIME ZONE 'UTC' AS arrival_time, x FROM readings
"""

SOURCE_REGISTRY_CLEAN_SQL = r"""
SELECT source_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
       lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
       model_id, period_ms, created_at AT TIME ZONE 'UTC' AS created_at
FROM sources
"""

KIND_RANGE_VIOLATIONS_SQL = r"""
WITH s AS (
  SELECT source_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind FROM sources
),
r AS (
  SELECT DISTINCT reading_id, source_id, x FROM readings WHERE x IS NOT NULL
)
SELECT reading_id, source_id, kind, x,
       CASE WHEN kind = 'text' THEN 'text_source' ELSE 'outside_kind_range' END AS reason
FROM r JOIN s USING (source_id)
WHERE kind = 'text'
   OR (kind IN ('random', 'timestamped') AND (x < 0 OR x > 99))
   OR (kind = 'slow_random' AND (x < 0 OR x > 9))
   OR (kind = 'constant' AND (x < 1 OR x > 2))
"""

TEXT_LINE_QUALITY_REPORT_SQL = r"""
SELECT source_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_text,
       CAST(count(*) FILTER (WHERE regexp_full_match(text, '\s*')) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE suffix(text, chr(13))) AS BIGINT) AS cr_ended,
       CAST(count(*) FILTER (WHERE length(text) > 10000) AS BIGINT) AS over_10k,
       CAST(count(*) FILTER (WHERE text IS NULL OR NOT regexp_matches(
              lower(replace(text, 'İ', 'i' || chr(775))), '[A-Za-z0-9_]')) AS BIGINT) AS no_tokens
FROM text_lines GROUP BY 1, 2
"""


def ingest_readings(readings: DataFrame, sources: DataFrame, out_dir: str) -> str:
    """Validate distinct readings and write the next version of ``out_dir``.

    The version folder holds ``outcome={curated,quarantine}/arrival_date=...``.

    One write partitioned by outcome and arrival date: the curated table and
    the quarantine table are sibling folders produced by the same job from one
    read, and every distinct reading lands in exactly one of them.
    """
    validated = Q.validate_readings(readings, sources).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CURATED)).otherwise(F.lit(QUARANTINE)))
    # Rebalance (not repartition): adaptive execution splits a busy date into
    # several tasks of the advisory size, so files stay large but no date is
    # written by a single task.
    table = VersionedTable(readings.sparkSession, out_dir)
    table.write(validated.hint("rebalance", "outcome", "arrival_date"), ["outcome", "arrival_date"])
    return out_dir


_STAGED_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("reason", T.StringType()),
                               T.StructField("arrival_date", T.DateType())])


def _latest(spark: SparkSession, out_dir: str) -> str:
    latest = VersionedTable(spark, out_dir).latest_path()
    if latest is None:
        raise FileNotFoundError(f"no complete ingestion output under {out_dir}")
    return latest


def read_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated table of the newest ingestion run."""
    path = f"{_latest(spark, out_dir)}/outcome={CURATED}"
    schema = _STAGED_SCHEMA
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*READINGS_SCHEMA.fieldNames(), "arrival_date"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table of the newest ingestion run."""
    path = f"{_latest(spark, out_dir)}/outcome={QUARANTINE}"
    schema = _STAGED_SCHEMA
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*READINGS_SCHEMA.fieldNames(), "reason"))


def _run_ingest(spark: SparkSession, data_dir: str) -> str:
    out_dir = f"{new_run_dir(spark, 'readings_ingest')}/readings"
    return ingest_readings(read_readings(spark, data_dir), read_sources(spark, data_dir), out_dir)


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion and return the curated table."""
    return read_curated(spark, _run_ingest(spark, data_dir))


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion and return the quarantine table."""
    return read_quarantine(spark, _run_ingest(spark, data_dir))


def export_values(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Copy raw reading files, read with the declared schema, to a new Parquet folder.

    An existing ``output_path`` is an error: the export never replaces data.
    """
    write_table(spark.read.schema(READINGS_SCHEMA).parquet(input_path), output_path)
    return output_path


def value_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every reading row unchanged and return the written copy."""
    out = f"{new_run_dir(spark, 'value_export')}/readings"
    export_values(spark, f"{data_dir.rstrip('/')}/readings.parquet", out)
    return spark.read.schema(READINGS_SCHEMA).parquet(out)


def source_registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with trimmed names and normalized kinds."""
    return Q.clean_registry(read_sources(spark, data_dir))


def text_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line source and UTC day: lines and counts of each text defect."""
    lines = read_text_lines(spark, data_dir)
    defects = Q.line_defects(F.col("text"))
    return (lines.groupBy("source_id", utc_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[F.count(F.when(flag, 1)).alias(name) for name, flag in defects.items()]))


def kind_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valued readings outside their source kind's documented range.

    Kinds come from the cleaned registry (trimmed, lower-cased); text sources
    never send readings, so any reading from one is reported.  Unknown sources
    and null values are the quarantine's business and give no row here.
    """
    readings = read_readings(spark, data_dir).filter(F.col("x").isNotNull()).dropDuplicates(["reading_id"])
    kinds = Q.clean_registry(read_sources(spark, data_dir)).select("source_id", "kind")
    checked = readings.join(kinds, "source_id").withColumn("reason", Q.kind_reason(F.col("kind"), F.col("x")))
    return checked.filter(F.col("reason").isNotNull()).select("reading_id", "source_id", "kind", "x", "reason")
