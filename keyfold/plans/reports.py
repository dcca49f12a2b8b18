"""Window reports over the readings: hourly per source, and the 4-second fan-out."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_HOUR, parity
from keyfold.operators.windows import SEED, window_aggregates
from keyfold.plans.running import valued_readings
from keyfold.session import new_run_dir
from keyfold.sinks import write_table

ORDER = ["arrival_time", "reading_id"]
FANOUT_WINDOW_US = 4_000_000

SOURCE_HOURLY_WINDOW_REPORT_SQL = """
SELECT source_id, time_bucket(INTERVAL 1 hour, arrival_time AT TIME ZONE 'UTC') AS window_start,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(x) AS BIGINT) AS sum,
       CAST(sum(x) + 10 AS BIGINT) AS seeded_sum,
       string_agg(CAST(x AS VARCHAR), ', ' ORDER BY arrival_time, reading_id) AS values
FROM (SELECT DISTINCT * FROM readings WHERE x IS NOT NULL)
GROUP BY 1, 2
"""

WINDOW_REPORT_FANOUT_SQL = """
WITH r AS (
  SELECT reading_id, arrival_time, x, CAST(x % 2 AS INTEGER) AS key,
         make_timestamp(epoch_us(arrival_time) - epoch_us(arrival_time) % 4000000) AS ws
  FROM (SELECT DISTINCT * FROM readings WHERE x IS NOT NULL)
),
g AS (
  SELECT ws, key, CAST(sum(x) AS BIGINT) AS s,
         string_agg(CAST(x AS VARCHAR), ', ' ORDER BY arrival_time, reading_id) AS v
  FROM r GROUP BY ws, key
)
SELECT 'src' AS branch, reading_id, CAST(NULL AS TIMESTAMP) AS window_start, key,
       CAST(x AS BIGINT) AS value, CAST(NULL AS VARCHAR) AS values FROM r
UNION ALL SELECT 'sum', NULL, ws, key, s, NULL FROM g
UNION ALL SELECT 'sum2', NULL, ws, key, s + 10, NULL FROM g
UNION ALL SELECT 'all', NULL, ws, key, NULL, v FROM g
"""

FANOUT_COLUMNS = ["branch", "reading_id", "window_start", "key", "value", "values"]


def source_hourly_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and arrival hour: count, sum, seeded sum and the ordered values."""
    rows = valued_readings(spark, data_dir).select("source_id", "reading_id", "arrival_time", "x")
    out = window_aggregates(rows, ["source_id"], "arrival_time", MICROS_PER_HOUR, "x", ORDER)
    return out.select("source_id", "window_start", "count", "sum", "seeded_sum", "values")


def fanout_branches(rows: DataFrame, window_us: int = FANOUT_WINDOW_US, seed: int = SEED) -> DataFrame:
    """The four branches of one input as one frame with a ``branch`` column.

    ``src`` projects the rows; ``sum``, ``sum2`` and ``all`` are three views of
    a single grouped aggregate, unpivoted with ``stack`` -- so the input and its
    one shuffle feed all four branches.
    """
    keyed = rows.select("reading_id", "arrival_time", "x", parity("x").alias("key"))
    src = keyed.select(F.lit("src").alias("branch"), "reading_id",
                       F.lit(None).cast("timestamp").alias("window_start"), "key",
                       F.col("x").cast("long").alias("value"), F.lit(None).cast("string").alias("values"))
    agg = window_aggregates(keyed, ["key"], "arrival_time", window_us, "x", ORDER, seed)
    branches = agg.select(
        "window_start", "key",
        F.expr("stack(3, 'sum', sum, CAST(NULL AS STRING), 'sum2', seeded_sum, CAST(NULL AS STRING), "
               "'all', CAST(NULL AS BIGINT), values) AS (branch, value, values)"))
    windows = branches.select("branch", F.lit(None).cast("long").alias("reading_id"), "window_start",
                              "key", "value", "values")
    return src.unionByName(windows).select(*FANOUT_COLUMNS)


def write_fanout(rows: DataFrame, out_dir: str) -> str:
    """Write each branch to its own folder ``out_dir/branch=<name>`` in one job.

    The narrow projection of the input is persisted first: column pruning
    would otherwise give the raw branch and the aggregate branches different
    scans, i.e. two reads of the input.  Persisted blocks are recomputed from
    lineage if an executor is lost.
    """
    base = rows.select("reading_id", "arrival_time", "x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_table(fanout_branches(base), out_dir, ["branch"])
    finally:
        base.unpersist()


def window_report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four branches from one read of the readings and return them together."""
    out = f"{new_run_dir(spark, 'window_fanout')}/branches"
    write_fanout(valued_readings(spark, data_dir), out)
    schema = "reading_id long, window_start timestamp, key int, value long, values string, branch string"
    return spark.read.schema(schema).parquet(out).select(*FANOUT_COLUMNS)
