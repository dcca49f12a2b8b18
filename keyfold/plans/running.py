"""Running sums and threshold-fired histories over the readings table.

All jobs first keep each reading once (replayed copies share ``reading_id``)
and drop null values; order within a key is ``arrival_time, reading_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import parity
from keyfold.operators import threshold
from keyfold.operators.dedup import keep_once
from keyfold.operators.scan import Running, running
from keyfold.operators.sessions import sessions
from keyfold.sources.tables import read_readings

ORDER = ["arrival_time", "reading_id"]

# Distinct readings with a value, as DuckDB sees them (copies are exact rows).
VALUED_READINGS_SQL = "SELECT DISTINCT * FROM readings WHERE x IS NOT NULL"

SOURCE_RUNNING_SUM_SQL = f"""
WITH r AS ({VALUED_READINGS_SQL})
SELECT reading_id, source_id,
       CAST(count(*) OVER w AS BIGINT) AS running_count,
       CAST(sum(x) OVER w AS BIGINT) AS running_sum
FROM r
WINDOW w AS (PARTITION BY source_id ORDER BY arrival_time, reading_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PARITY_RUNNING_SUM_SQL = f"""
WITH r AS ({VALUED_READINGS_SQL})
SELECT reading_id, CAST(x % 2 AS INTEGER) AS key,
       CAST(sum(x) OVER (PARTITION BY x % 2 ORDER BY arrival_time, reading_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM r
"""

THRESHOLD_FIRING_SUMMARY_SQL = f"""
WITH r AS ({VALUED_READINGS_SQL}),
h AS (
  SELECT source_id, CAST(x % 2 AS INTEGER) AS parity, reading_id, x,
         CAST(count(*) OVER w AS BIGINT) AS history_count,
         CAST(sum(x) OVER w AS BIGINT) AS history_sum,
         CAST(max(x) OVER w AS INTEGER) AS history_max
  FROM r
  WINDOW w AS (PARTITION BY source_id, x % 2 ORDER BY arrival_time, reading_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT source_id, parity, reading_id, history_count, history_sum, history_max FROM h WHERE x > 50
"""

THRESHOLD_HISTORY_SQL = f"""
WITH r AS ({VALUED_READINGS_SQL}),
h AS (
  SELECT source_id, CAST(x % 2 AS INTEGER) AS parity, reading_id, x,
         list(x) OVER (PARTITION BY source_id, x % 2 ORDER BY arrival_time, reading_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS history
  FROM r
)
SELECT source_id, parity, reading_id, history FROM h WHERE x > 50
"""


SOURCE_ACTIVITY_SESSIONS_SQL = """
WITH r AS (
  SELECT *, arrival_time - lag(arrival_time) OVER w >= INTERVAL 1 hour AS apart, lag(arrival_time) OVER w IS NULL AS first
  FROM (SELECT DISTINCT * FROM readings) WINDOW w AS (PARTITION BY source_id ORDER BY arrival_time, reading_id)
),
n AS (SELECT *, sum(CAST(first OR apart AS INTEGER)) OVER (PARTITION BY source_id ORDER BY arrival_time, reading_id) AS no FROM r),
s AS (
  SELECT source_id, no, min(arrival_time) AS a, max(arrival_time) AS b, count(*) AS readings, coalesce(sum(x), 0) AS sum
  FROM n GROUP BY source_id, no
)
SELECT source_id, a AT TIME ZONE 'UTC' AS session_start, b AT TIME ZONE 'UTC' AS session_end,
       CAST(readings AS BIGINT) AS readings, CAST(sum AS BIGINT) AS sum,
       (epoch_us(a) - epoch_us(lag(b) OVER (PARTITION BY source_id ORDER BY no))) // 1000 AS silence_ms
FROM s
"""

#: Silence that ends a session.
SESSION_GAP_MS = 3_600_000


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading once."""
    return keep_once(read_readings(spark, data_dir), "reading_id")


def valued_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with a non-null value."""
    return distinct_readings(spark, data_dir).filter(F.col("x").isNotNull())


def source_running_sum(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per source, running count and 64-bit running sum in arrival order."""
    rows = valued_readings(spark, data_dir).select("reading_id", "source_id", "arrival_time", "x")
    out = running(rows, ["source_id"], ORDER, [
        Running("running_count", "count", F.lit(1)),
        Running("running_sum", "sum", F.col("x").cast("long")),
    ], **scan_opts)
    return out.select("reading_id", "source_id", "running_count", "running_sum")


def parity_running_sum(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per parity key (0, 1 or -1), running 64-bit sum in arrival order.

    Three keys hold all rows; the scan spreads each over many partitions.
    """
    rows = (valued_readings(spark, data_dir)
            .select("reading_id", "arrival_time", "x", parity("x").alias("key")))
    out = running(rows, ["key"], ORDER, [Running("running_sum", "sum", F.col("x").cast("long"))],
                  **scan_opts)
    return out.select("reading_id", "key", "running_sum")


def _grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return (valued_readings(spark, data_dir)
            .select("source_id", parity("x").alias("parity"), "reading_id", "arrival_time", "x"))


def threshold_firing_summary(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per (source, parity) firing row: count, sum and max of the history so far."""
    out = threshold.firing_summary(_grouped(spark, data_dir), ["source_id", "parity"], ORDER,
                                   **scan_opts)
    return out.select("source_id", "parity", "reading_id", "history_count", "history_sum",
                      "history_max")


def threshold_history(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per (source, parity) firing row (x > 50): the group's values through it."""
    out = threshold.history(_grouped(spark, data_dir), ["source_id", "parity"], ORDER, **scan_opts)
    return out.select("source_id", "parity", "reading_id", "history")


def source_activity_sessions(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """When each source was active, and how long it had been silent before."""
    out = sessions(distinct_readings(spark, data_dir), "source_id", "arrival_time", "x", SESSION_GAP_MS, order=("reading_id",), **scan_opts)
    return out.withColumnRenamed("rows", "readings")
