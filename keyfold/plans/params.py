"""Parameter-update jobs: history, acceptance, validity, current values, scoring.

Updates are kept once per ``update_id`` (repeats are copies).  Scored events
are distinct readings with a value whose source is registered and has a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_HOUR, window_start
from keyfold.operators import params as P
from keyfold.operators.dedup import keep_once
from keyfold.session import new_run_dir
from keyfold.sinks import VersionedTable, write_and_read
from keyfold.sources.tables import read_param_updates, read_readings, read_sources

HISTORY_SQL = """
SELECT update_id, model_id, issued_at AT TIME ZONE 'UTC' AS issued_at,
       received_at AT TIME ZONE 'UTC' AS received_at, val, draw,
       coalesce(draw > 0.5, false) AND val IS NOT NULL AS accepted
FROM (SELECT DISTINCT * FROM param_updates)
"""

PARAM_UPDATES_INGEST_SQL = HISTORY_SQL

PARAM_ACCEPTANCE_SUMMARY_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT model_id, CAST(count(*) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS rejected
FROM h GROUP BY model_id
"""

PARAM_VALIDITY_INTERVALS_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT model_id, update_id, val, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY model_id ORDER BY received_at, update_id) AS valid_to
FROM h WHERE accepted
"""

PARAM_CURRENT_UPSERT_SQL = f"""
WITH h AS ({HISTORY_SQL}),
ranked AS (
  SELECT model_id, val, update_id, received_at,
         row_number() OVER (PARTITION BY model_id ORDER BY received_at DESC, update_id DESC) AS rn
  FROM h WHERE accepted
)
SELECT model_id, val, update_id, received_at FROM ranked WHERE rn = 1
"""

# Brute-force as-of: every accepted update at or before the event, best first.
SCORED_EVENTS_SQL = f"""
WITH h AS ({HISTORY_SQL}),
ev AS (
  SELECT r.reading_id, s.model_id, r.arrival_time AT TIME ZONE 'UTC' AS arrival_time, r.x
  FROM (SELECT DISTINCT * FROM readings) r JOIN sources s USING (source_id)
  WHERE r.x IS NOT NULL AND s.model_id IS NOT NULL
),
cand AS (
  SELECT ev.reading_id, h.val,
         row_number() OVER (PARTITION BY ev.reading_id ORDER BY h.received_at DESC, h.update_id DESC) AS rn
  FROM ev JOIN h ON h.model_id = ev.model_id AND h.accepted AND h.received_at <= ev.arrival_time
)
SELECT ev.reading_id, ev.model_id, ev.arrival_time, ev.x, coalesce(c.val, 2) AS multiplier,
       c.val IS NULL AS defaulted
FROM ev LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (reading_id)
"""

PARAM_SCORING_SQL = f"""
WITH s AS ({SCORED_EVENTS_SQL}), h AS ({HISTORY_SQL})
SELECT 'event' AS kind, reading_id AS id, model_id, arrival_time AS at,
       CAST(x AS BIGINT) * multiplier AS output FROM s
UNION ALL
SELECT 'ack', update_id, model_id, received_at, CAST(999 AS BIGINT) FROM h
"""

SCORED_HOURLY_TOTALS_SQL = f"""
WITH s AS ({SCORED_EVENTS_SQL})
SELECT model_id, time_bucket(INTERVAL 1 hour, arrival_time) AS window_start,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(CAST(x AS BIGINT) * multiplier) AS BIGINT) AS score_sum,
       CAST(count(*) FILTER (WHERE defaulted) AS BIGINT) AS defaulted
FROM s GROUP BY 1, 2
"""

GATES = (0, 25, 50, 75, 100)
GATE_IN_USE = 50

PARAM_GATE_BACKTEST_SQL = f"""
WITH g AS (SELECT unnest({list(GATES)}) AS gate),
a AS (
  SELECT gate, model_id, received_at AT TIME ZONE 'UTC' AS received_at, update_id, val
  FROM (SELECT DISTINCT * FROM param_updates) JOIN g ON draw > gate / 100.0 WHERE val IS NOT NULL
),
n AS (SELECT gate, model_id, count(*) AS accepted FROM a GROUP BY ALL),
l AS (SELECT gate, model_id, received_at, arg_max(val, update_id) AS val FROM a GROUP BY ALL),
ev AS (
  SELECT gate, reading_id, model_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time, x
  FROM (SELECT DISTINCT * FROM readings) JOIN sources USING (source_id), g WHERE x IS NOT NULL AND model_id IS NOT NULL
),
s AS (
  SELECT ev.*, coalesce(val, 2) AS m
  FROM ev ASOF LEFT JOIN l ON ev.gate = l.gate AND ev.model_id = l.model_id AND ev.arrival_time >= l.received_at
)
SELECT CAST(s.gate AS INTEGER) AS gate, s.model_id, CAST(coalesce(any_value(accepted), 0) AS BIGINT) AS accepted,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(CAST(s.x AS BIGINT) * s.m) AS BIGINT) AS score_sum,
       CAST(count(*) FILTER (s.m <> u.m) AS BIGINT) AS changed
FROM s JOIN s u ON u.reading_id = s.reading_id AND u.gate = {GATE_IN_USE}
LEFT JOIN n ON n.gate = s.gate AND n.model_id = s.model_id GROUP BY 1, 2
"""


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct updates with their acceptance decision."""
    return P.param_history(read_param_updates(spark, data_dir))


def param_updates_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parameter history (one row per update, with ``accepted``) and return it."""
    return write_and_read(spark, history(spark, data_dir), "param_history")


def param_acceptance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: distinct updates, accepted and rejected counts."""
    return (history(spark, data_dir).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                 F.count(F.when(~F.col("accepted"), 1)).alias("rejected")))


def param_validity_intervals(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Accepted updates as half-open validity intervals per model."""
    return P.validity_intervals(history(spark, data_dir), **scan_opts)


def merge_current(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` (raw update rows) into the current-value table at ``table_path``."""
    table = VersionedTable(spark, table_path)
    schema = "model_id long, val int, update_id long, received_at timestamp"
    merged = P.current_values(P.param_history(updates), table.read(schema))
    table.write(merged)
    return table.read(schema)


def param_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's current multiplier after merging all updates into an empty table."""
    path = f"{new_run_dir(spark, 'param_current')}/current"
    return merge_current(spark, path, read_param_updates(spark, data_dir))


def modelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valued readings of registered sources with a model."""
    readings = keep_once(read_readings(spark, data_dir), "reading_id").filter(F.col("x").isNotNull())
    sources = read_sources(spark, data_dir).filter(F.col("model_id").isNotNull()).select("source_id", "model_id")
    return readings.join(sources, "source_id").select("reading_id", "model_id", "arrival_time", "x")


def scored_events(spark: SparkSession, data_dir: str, **score_opts) -> DataFrame:
    """Distinct valued readings of registered, modelled sources with their multiplier."""
    return P.score(modelled_events(spark, data_dir), history(spark, data_dir), **score_opts)


def param_scoring(spark: SparkSession, data_dir: str, **score_opts) -> DataFrame:
    """Scored events (``x * multiplier``) and an acknowledgement row per update."""
    scored = scored_events(spark, data_dir, **score_opts).select(
        F.lit("event").alias("kind"), F.col("reading_id").alias("id"), "model_id",
        F.col("arrival_time").alias("at"), (F.col("x").cast("long") * F.col("multiplier")).alias("output"))
    return scored.unionByName(P.acknowledgements(history(spark, data_dir)))


def scored_hourly_totals(spark: SparkSession, data_dir: str, **score_opts) -> DataFrame:
    """Per model and arrival hour: scored readings, score sum, readings on the default."""
    scored = scored_events(spark, data_dir, **score_opts)
    return (scored.groupBy("model_id", window_start("arrival_time", MICROS_PER_HOUR).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("x").cast("long") * F.col("multiplier")).alias("score_sum"),
                 F.count(F.when(F.col("defaulted"), 1)).alias("defaulted")))


def param_gate_backtest(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """All scoring replayed with stricter and looser acceptance of updates, per gate and model."""
    updates = keep_once(read_param_updates(spark, data_dir), "update_id")
    return P.gate_effects(modelled_events(spark, data_dir), updates, GATES, GATE_IN_USE, **scan_opts)
