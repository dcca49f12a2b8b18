"""Tables that streams keep up to date in place: a status board, and aggregates that the caller supplies.

Each micro-batch rewrites only the buckets that its rows touch
(:meth:`keyfold.streaming.carried.Step.change`), so its cost follows its own rows
and not the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.folds import Fold, fold_parts, merge_parts, results, states_schema
from keyfold.functions.keys import utc_date
from keyfold.operators import params as P
from keyfold.operators.marks import punctuate
from keyfold.sources.tables import PARAM_UPDATES_SCHEMA, READINGS_SCHEMA
from keyfold.streaming.carried import ORDER, Step, read_kept_table, start_steps
from keyfold.streaming.common import file_stream

STATUS_SCHEMA = ("source_id long, readings long, total long, last struct<arrival_time: timestamp, reading_id: long, x: int>, "
                 "watermark timestamp")
MODELS_SCHEMA = "model_id long, last struct<received_at: timestamp, update_id: long, val: int>"
BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets))


def _newer_status(before: DataFrame, readings: DataFrame) -> DataFrame:
    """Status rows with further readings: a source's last mark goes before them as if it were its first event time."""
    entries = before.filter("watermark IS NOT NULL").select(
        "source_id", F.col("watermark").alias("event_time"), F.lit("0001-01-01").cast("timestamp").alias("arrival_time"), F.lit(-1).cast("long").alias("reading_id"))
    marks = punctuate(readings.select("source_id", "event_time", *ORDER).unionByName(entries)).filter("is_mark")
    none = F.lit(0).cast("long")
    added = readings.select("source_id", F.lit(1).cast("long").alias("readings"), F.coalesce(F.col("x").cast("long"), none).alias("total"),
                            F.struct("arrival_time", "reading_id", "x").alias("last"))
    marked = marks.select("source_id", none.alias("readings"), none.alias("total"), F.col("event_time").alias("watermark"))
    return (before.unionByName(added, allowMissingColumns=True).unionByName(marked, allowMissingColumns=True)
            .groupBy("source_id").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"),
                                      F.max("last").alias("last"), F.max("watermark").alias("watermark")))


def start_status_board(spark: SparkSession, readings: str, updates: str, out_dir: str, checkpoint: str, *, buckets: int = BUCKETS,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest status of every source while readings and parameter updates stream in.

    ``status`` has a row for each source that sent readings and ``models`` one for
    each model with an accepted update; :func:`read_status_board` joins them, so an
    update changes one row however many sources use its model.  Repeated readings and
    updates count once, also across restarts.  Readings must land in order of
    arrival.  Choose ``buckets`` so that one bucket of sources suits one task.
    """
    events = (file_stream(spark, readings, READINGS_SCHEMA, max_files_per_trigger=max_files_per_trigger).dropDuplicates(["reading_id"])
              .select("reading_id", "source_id", "event_time", "arrival_time", "x"))
    changes = (P.param_history(file_stream(spark, updates, PARAM_UPDATES_SCHEMA, max_files_per_trigger=max_files_per_trigger))
               .filter("accepted").select("model_id", "update_id", "received_at", "val"))

    def outputs(step: Step) -> dict[str, DataFrame]:
        read = step.rows.filter("reading_id IS NOT NULL").select("reading_id", "source_id", "event_time", "arrival_time", "x")
        params = step.rows.filter("update_id IS NOT NULL").groupBy("model_id").agg(F.max(F.struct("received_at", "update_id", "val")).alias("last"))
        return {
            **step.change("status", STATUS_SCHEMA, read, _bucket("source_id", buckets), _newer_status),
            **step.change("models", MODELS_SCHEMA, params, _bucket("model_id", buckets),
                          lambda before, new: before.unionByName(new).groupBy("model_id").agg(F.max("last").alias("last"))),
        }

    return start_steps(events.unionByName(changes, allowMissingColumns=True), out_dir, checkpoint, outputs, available_now=available_now)


def read_status_board(spark: SparkSession, sources: DataFrame, out_dir: str) -> DataFrame:
    """One row for each source in ``sources``, with its readings so far, its watermark and its model's multiplier.

    A source without readings has 0 readings, a total of 0 and no last reading.  A
    model without an accepted update has the default multiplier.
    """
    status = read_kept_table(spark, out_dir, "status", STATUS_SCHEMA)
    models = read_kept_table(spark, out_dir, "models", MODELS_SCHEMA).select("model_id", F.col("last.val").alias("val"))
    board = sources.select("source_id", "model_id").join(status, "source_id", "left").join(models, "model_id", "left")
    return board.select(
        "source_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("readings", "total")],
        F.col("last.reading_id").alias("last_reading_id"), F.col("last.arrival_time").alias("last_arrival"), F.col("last.x").alias("last_x"),
        "watermark", F.when(F.col("model_id").isNotNull(), F.coalesce("val", F.lit(P.DEFAULT_MULTIPLIER))).alias("multiplier"))


DAILY = ["source_id", "day"]


def start_daily_folds(spark: SparkSession, landing: str, folds: dict[str, Fold], out_dir: str, checkpoint: str, *, spread: int = 4,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Run the caller's ``folds`` over the values of a reading stream, for each source and UTC day of arrival.

    The states are kept in ``states``, in ``spread`` buckets a day, so a micro-batch
    rewrites the days that it has readings of.  Readings must land in order of
    arrival; repeated readings count once and those without a value do not count.
    """
    stream = (file_stream(spark, landing, READINGS_SCHEMA, max_files_per_trigger=max_files_per_trigger).dropDuplicates(["reading_id"])
              .filter(F.col("x").isNotNull()).select("source_id", utc_date("arrival_time").alias("day"), *ORDER, "x"))
    schema = states_schema([stream.schema[k] for k in DAILY], folds)
    bucket = F.unix_date("day").cast("long") * spread + F.pmod(F.hash("source_id"), F.lit(spread))

    def merge(before: DataFrame, parts: DataFrame) -> DataFrame:
        return merge_parts(before.withColumn("part", F.lit(-1)).unionByName(parts), DAILY, folds)

    def outputs(step: Step) -> dict[str, DataFrame]:
        return step.change("states", schema, fold_parts(step.rows, DAILY, ORDER, "x", folds), bucket, merge)

    return start_steps(stream, out_dir, checkpoint, outputs, available_now=available_now)


def read_daily_folds(spark: SparkSession, folds: dict[str, Fold], out_dir: str) -> DataFrame:
    """``source_id``, ``day``, the number of ``readings``, and the result of each fold so far."""
    day = READINGS_SCHEMA["source_id"], spark.createDataFrame([], "day date").schema["day"]
    states = read_kept_table(spark, out_dir, "states", states_schema(list(day), folds))
    return results(states, DAILY, folds).withColumnRenamed("n", "readings")
