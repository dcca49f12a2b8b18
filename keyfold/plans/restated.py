"""Results that late arrivals change: restated daily totals, and scores with outdated parameters."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import utc_date
from keyfold.operators import params as P
from keyfold.operators.dedup import keep_once
from keyfold.plans.params import HISTORY_SQL, history, modelled_events
from keyfold.session import new_run_dir
from keyfold.sinks import VersionedTable, subfolders, write_table
from keyfold.sources.tables import read_readings

DAILY_TOTALS_RESTATED_SQL = """
WITH r AS (
  SELECT source_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS as_of, x
  FROM (SELECT DISTINCT * FROM readings) WHERE x IS NOT NULL AND event_time IS NOT NULL
),
n AS (SELECT source_id, day, as_of, count(*) AS new_readings, sum(x) AS s FROM r GROUP BY ALL)
SELECT source_id, day, as_of, CAST(new_readings AS BIGINT) AS new_readings,
       CAST(sum(new_readings) OVER w AS BIGINT) AS readings, CAST(sum(s) OVER w AS BIGINT) AS sum
FROM n WINDOW w AS (PARTITION BY source_id, day ORDER BY as_of)
"""

STALE_SCORE_CORRECTIONS_SQL = f"""
WITH h AS ({HISTORY_SQL}),
ev AS (
  SELECT r.reading_id, s.model_id, r.arrival_time AT TIME ZONE 'UTC' AS arrived, r.x
  FROM (SELECT DISTINCT * FROM readings) r JOIN sources s USING (source_id) WHERE r.x IS NOT NULL AND s.model_id IS NOT NULL
),
v AS (
  SELECT ev.*,
    coalesce((SELECT arg_max(val, (received_at, update_id)) FROM h WHERE accepted AND h.model_id = ev.model_id AND received_at <= arrived), 2) AS used,
    coalesce((SELECT arg_max(val, (issued_at, update_id)) FROM h WHERE accepted AND h.model_id = ev.model_id AND issued_at <= arrived), 2) AS due
  FROM ev
)
SELECT reading_id, model_id, CAST(used AS INTEGER) AS used, CAST(due AS INTEGER) AS due,
       CAST(x AS BIGINT) * used AS score, CAST(x AS BIGINT) * due AS corrected_score
FROM v WHERE used <> due
"""

TOTALS_SCHEMA = "source_id long, day date, as_of date, new_readings long, readings long, sum long"


class RestatedTotals:
    """Daily totals per source, stated anew on each arrival date that brings readings for a day.

    Each arrival date has a part of its own, which a rerun replaces by a newer
    version; statements of other dates stay as they are.  Dates are loaded in
    order; after a date is loaded again with other readings, so are later ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _part(self, as_of: datetime.date) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/as_of={as_of.isoformat()}")

    def dates(self) -> list[datetime.date]:
        return sorted(datetime.date.fromisoformat(name.removeprefix("as_of=")) for name in subfolders(self.spark, self.path))

    def read(self, before: datetime.date | None = None) -> DataFrame:
        """The newest version of every date's statements, or of those before a date."""
        dates = [d for d in self.dates() if before is None or d < before]
        paths = [p for p in (self._part(d).latest_path() for d in dates) if p]
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], TOTALS_SCHEMA)

    def load(self, readings: DataFrame, as_of: datetime.date) -> None:
        """State the days anew for which ``readings``, those that arrived on ``as_of``, bring values."""
        new = (keep_once(readings, "reading_id").filter(F.col("x").isNotNull() & F.col("event_time").isNotNull())
               .groupBy("source_id", utc_date("event_time").alias("day"))
               .agg(F.count("*").alias("new_readings"), F.sum(F.col("x").cast("long")).alias("new_sum")))
        days = new.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        earlier = (self.read(before=as_of).filter(F.col("day").between(F.lit(days["first"]), F.lit(days["last"])))
                   .groupBy("source_id", "day").agg(F.max_by(F.struct("readings", "sum"), "as_of").alias("total")))
        stated = new.join(earlier, ["source_id", "day"], "left").select(
            "source_id", "day", F.lit(as_of).alias("as_of"), "new_readings",
            (F.col("new_readings") + F.coalesce("total.readings", F.lit(0))).alias("readings"),
            (F.col("new_sum") + F.coalesce("total.sum", F.lit(0))).alias("sum"))
        self._part(as_of).write(stated)


def daily_totals_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every arrival date on its own, in order, and return all statements."""
    root = new_run_dir(spark, "daily_totals")
    dated = read_readings(spark, data_dir).withColumn("arrival_date", utc_date("arrival_time"))
    landed = write_table(dated.repartition("arrival_date"), f"{root}/landed", ["arrival_date"])
    days = spark.read.parquet(landed)
    totals = RestatedTotals(spark, f"{root}/totals")
    for as_of in sorted(r[0] for r in days.select("arrival_date").distinct().collect()):
        totals.load(days.filter(F.col("arrival_date") == F.lit(as_of)), as_of)
    return totals.read()


def stale_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose score would differ had every update arrived when it was issued."""
    updates = history(spark, data_dir)
    used = P.score(modelled_events(spark, data_dir), updates).drop("defaulted").withColumnRenamed("multiplier", "used")
    due = P.score(used, updates.withColumn("received_at", F.col("issued_at"))).withColumnRenamed("multiplier", "due")
    x = F.col("x").cast("long")
    return due.filter("used <> due").select("reading_id", "model_id", "used", "due", (x * F.col("used")).alias("score"),
                                            (x * F.col("due")).alias("corrected_score"))
