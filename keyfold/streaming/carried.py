"""Streams with several outputs that also hand tables on from one micro-batch to the next.

A micro-batch writes all its tables together: what it gives out and what the next
one needs, such as rows that still wait.  One record commits them, so a repeated
micro-batch changes nothing and a restart goes on from the last committed tables.
The tables handed on hold open rows only, so a micro-batch costs as much as its
own rows and those still waiting, however long the stream has run.

A table that must be kept whole, such as one row for each source, is cut into
buckets.  A micro-batch rewrites the buckets that it touches and hands on a list
that says which micro-batch wrote each bucket last.

Late copies are found in the same way (:meth:`Step.leave_out_copies`): each
micro-batch writes the ids it read, and a list says which time they cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.keys import micros, parity, window_end
from keyfold.operators import params as P
from keyfold.operators.windows import SEED, window_aggregates
from keyfold.sinks import committed_outputs, write_together
from keyfold.sources.tables import PARAM_UPDATES_SCHEMA, READINGS_SCHEMA
from keyfold.streaming.common import batch_folder, file_stream, start_batches

ORDER = ["arrival_time", "reading_id"]
FANOUT_WINDOW_US = 4_000_000


def _committed(spark: SparkSession, root: str, batches: Iterable[int]) -> dict[str, str]:
    """Data folders of these micro-batches, by folder name."""
    folders = sorted({batch_folder("", b).removeprefix("/") for b in batches})
    return committed_outputs(spark, f"{root.rstrip('/')}/{{{','.join(folders)}}}") if folders else {}


def read_output(spark: SparkSession, root: str, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Output ``name`` of all committed micro-batches below ``root``, or of one of them."""
    folder = batch_folder(root, batch_id) if batch_id is not None else f"{root.rstrip('/')}/batch=*"
    return _read_all(spark, committed_outputs(spark, folder), name, schema)


def _read_all(spark: SparkSession, committed: dict[str, str], name: str, schema: str) -> DataFrame:
    paths = [f"{data}/{name}" for data in committed.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def last_batch(spark: SparkSession, root: str) -> int:
    """Number of the newest committed micro-batch, -1 before the first."""
    return max((int(n.removeprefix("batch=")) for n in committed_outputs(spark, f"{root.rstrip('/')}/batch=*")), default=-1)


BUCKET = "_bucket"
PARTS_SCHEMA = "bucket long, batch long"


def _read_buckets(spark: SparkSession, root: str, name: str, schema: str, parts: DataFrame) -> DataFrame:
    """The buckets of table ``name`` that ``parts`` lists, each as its micro-batch left it."""
    held = parts.collect()
    data = _committed(spark, root, (r.batch for r in held))
    paths = [f"{data[batch_folder('', r.batch).removeprefix('/')]}/{name}/{BUCKET}={r.bucket}" for r in held]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_kept_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Table ``name``, kept by :meth:`Step.change`, as the newest micro-batch left it."""
    parts = read_output(spark, root, f"{name}_parts", PARTS_SCHEMA, last_batch(spark, root))
    return _read_buckets(spark, root, name, schema, parts)


IDS_SCHEMA = "kind string, id long, at timestamp"
SPANS_SCHEMA = "kind string, batch long, first timestamp, last timestamp"


class Step:
    """One micro-batch: its rows, what the one before handed on, and frames kept until all is written."""

    def __init__(self, batch: DataFrame, root: str, batch_id: int):
        self.spark, self.root, self.batch_id = batch.sparkSession, root, batch_id
        self.kept: list[DataFrame] = []
        self.rows = self.keep(batch)

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, although several outputs use it."""
        self.kept.append(df.persist())
        return df

    def handed_on(self, name: str, schema: str) -> DataFrame:
        return read_output(self.spark, self.root, name, schema, self.batch_id - 1)

    def leave_out_copies(self) -> dict[str, DataFrame]:
        """Take rows out of ``rows`` that an earlier micro-batch has read; return outputs by which later ones know these.

        Rows equal in ``kind`` and ``id`` are copies, so their time ``at`` is equal too,
        and only micro-batches that cover the same time are looked up.  While rows land
        in order there are none.  The ids are in files, so memory does not grow with
        the stream; the list handed on has a line for each kind and micro-batch.
        """
        spans = self.handed_on("spans", SPANS_SCHEMA)
        own = self.rows.groupBy("kind").agg(F.lit(self.batch_id).cast("long").alias("batch"), F.min("at").alias("first"), F.max("at").alias("last"))
        own = self.spark.createDataFrame(own.collect(), SPANS_SCHEMA)
        same_time = (F.col("a.kind") == F.col("b.kind")) & (F.col("a.first") <= F.col("b.last")) & (F.col("b.first") <= F.col("a.last"))
        batches = [r[0] for r in spans.alias("a").join(own.alias("b"), same_time).select("a.batch").distinct().collect()]
        if batches:
            read = _read_all(self.spark, _committed(self.spark, self.root, batches), "ids", IDS_SCHEMA)
            self.rows = self.keep(self.rows.join(read, ["kind", "id"], "left_anti").select(*self.rows.columns))
        return {"ids": self.rows.select("kind", "id", "at"), "spans": spans.unionByName(own).coalesce(1)}

    def change(self, name: str, schema: str, changes: DataFrame, bucket: Column,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """Outputs that bring table ``name`` up to date.

        ``merge`` gets the rows so far of the buckets that ``changes`` touch, and
        the changes, and returns all rows of these buckets.  ``bucket`` gives a
        row's bucket, a whole number, from columns that both have.  The driver
        sees bucket numbers only.
        """
        changes = self.keep(changes)
        touched = [r[0] for r in changes.select(bucket.cast("long")).distinct().collect()]
        parts = self.handed_on(f"{name}_parts", PARTS_SCHEMA)
        is_touched = F.col("bucket").isin(touched)
        merged = merge(_read_buckets(self.spark, self.root, name, schema, parts.filter(is_touched)), changes)
        written = self.spark.createDataFrame([(b, self.batch_id) for b in touched], PARTS_SCHEMA)
        return {name: merged.withColumn(BUCKET, bucket.cast("long")).repartition(BUCKET),
                f"{name}_parts": parts.filter(~is_touched).unionByName(written).coalesce(1)}


def start_steps(stream: DataFrame, root: str, checkpoint: str, outputs: Callable[[Step], dict[str, DataFrame]], *,
                each_once: bool = False, available_now: bool = True) -> StreamingQuery:
    """Run ``outputs`` on every micro-batch of ``stream`` and commit the tables that it names together.

    With ``each_once``, rows equal in ``kind`` and ``id`` are copies, and the step has the first of them only.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(root, batch_id)
        if committed_outputs(batch.sparkSession, folder):
            return
        step = Step(batch.dropDuplicates(["kind", "id"]) if each_once else batch, root, batch_id)
        try:
            ids = step.leave_out_copies() if each_once else {}
            tables = {**outputs(step), **ids}
            write_together(tables, folder, {name: [BUCKET] for name, df in tables.items() if BUCKET in df.columns})
        finally:
            for df in step.kept:
                df.unpersist()

    return start_batches(stream, run, checkpoint, available_now=available_now)


def _clock(step: Step, schema: str, **latest) -> tuple[DataFrame, dict[str, datetime | None], dict[str, datetime | None]]:
    """The latest times so far as a table of one row, and as values before and after this micro-batch."""
    before = step.handed_on("clock", schema).groupBy().agg(*[F.max(c).alias(c) for c in latest])
    now = step.rows.groupBy().agg(*[F.max(t).alias(c) for c, t in latest.items()])
    old, new = before.first().asDict(), now.first().asDict()
    after = {c: max((t for t in (old[c], new[c]) if t is not None), default=None) for c in latest}
    return step.spark.createDataFrame([tuple(after[c] for c in latest)], schema), old, after


def start_window_fanout(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, *, seed: int = SEED,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """One reading stream into raw values, and the sums, seeded sums and value lists of 4-second windows.

    Outputs are ``src`` (a row for each valued reading) and ``sum``, ``sum2`` and
    ``all`` (a row for each closed window and parity).  A window closes when any
    reading, also one without a value, arrives at or after its end; until then its
    readings are handed on in ``open``.  Readings must land in order of arrival.
    One that comes after its window was written is in ``src`` and in ``late`` and
    changes no window.
    """
    stream = file_stream(spark, landing, READINGS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    schema = "reading_id long, arrival_time timestamp, x int"

    def outputs(step: Step) -> dict[str, DataFrame]:
        clock, before, after = _clock(step, "latest timestamp", latest="arrival_time")
        valued = step.rows.filter(F.col("x").isNotNull()).select("reading_id", "arrival_time", "x")
        end = window_end("arrival_time", FANOUT_WINDOW_US)
        written = F.coalesce(end <= F.lit(before["latest"]).cast("timestamp"), F.lit(False))
        due = F.coalesce(end <= F.lit(after["latest"]).cast("timestamp"), F.lit(False))
        waiting = step.handed_on("open", schema).unionByName(valued.filter(~written))
        windows = step.keep(window_aggregates(waiting.filter(due).withColumn("key", parity("x")), ["key"], "arrival_time",
                                              FANOUT_WINDOW_US, "x", ORDER, seed))
        return {
            "src": valued.select("reading_id", parity("x").alias("key"), F.col("x").cast("long").alias("value")),
            "sum": windows.select("window_start", "key", F.col("sum").alias("value")),
            "sum2": windows.select("window_start", "key", F.col("seeded_sum").alias("value")),
            "all": windows.select("window_start", "key", "values"),
            "open": waiting.filter(~due), "late": valued.filter(written), "clock": clock,
        }

    return start_steps(stream.dropDuplicates(["reading_id"]), out_dir, checkpoint, outputs, available_now=available_now)


BRANCH_SCHEMA = "reading_id long, window_start timestamp, key int, value long, values string"


def read_window_fanout(spark: SparkSession, out_dir: str) -> DataFrame:
    """The four outputs as one table; columns that a branch lacks are null."""
    branches = [read_output(spark, out_dir, name, BRANCH_SCHEMA).select(F.lit(name).alias("branch"), "*") for name in ("src", "sum", "sum2", "all")]
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out


SCORED_SCHEMA = "kind string, id long, model_id long, at timestamp, output long, multiplier int"
WAITING_SCHEMA = "reading_id long, model_id long, arrival_time timestamp, x int"
PARAMS_SCHEMA = "model_id long, update_id long, val int, received_at timestamp"


def _scored(readings: DataFrame, params: DataFrame) -> DataFrame:
    """Readings with the parameter that held when they arrived."""
    scored = P.score(readings, params.withColumn("accepted", F.lit(True)))
    return scored.select(F.lit("event").alias("kind"), F.col("reading_id").alias("id"), "model_id", F.col("arrival_time").alias("at"),
                         (F.col("x").cast("long") * F.col("multiplier")).alias("output"), "multiplier")


def start_live_scoring(spark: SparkSession, readings: str, updates: str, sources: DataFrame, out_dir: str, checkpoint: str, *,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score a stream of readings with parameters that a second stream changes, in one query.

    Both streams may be ahead of the other.  A reading waits until an update has
    been received after it, as only then all updates before it are known; its
    score is written once and never revised.  Each update is acknowledged in the
    same output, ``scored``.  Of the parameters, those that a waiting or later
    reading can need are handed on: the latest of each model and any newer ones.
    Each stream must land in order of its own times.  Copies count once, also those
    that land again later.
    """
    models = sources.filter(F.col("model_id").isNotNull()).select("source_id", "model_id")
    events = (file_stream(spark, readings, READINGS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
              .filter(F.col("x").isNotNull()).join(models, "source_id")
              .select(F.lit("event").alias("kind"), F.col("reading_id").alias("id"), "model_id", F.col("arrival_time").alias("at"), "x", F.lit(False).alias("accepted")))
    changes = file_stream(spark, updates, PARAM_UPDATES_SCHEMA, max_files_per_trigger=max_files_per_trigger).select(
        F.lit("ack").alias("kind"), F.col("update_id").alias("id"), "model_id", F.col("received_at").alias("at"), F.col("val").alias("x"),
        P.accepted().alias("accepted"))

    def outputs(step: Step) -> dict[str, DataFrame]:
        is_event = F.col("kind") == "event"
        clock, _, latest = _clock(step, "read timestamp, heard timestamp", read=F.when(is_event, F.col("at")), heard=F.when(~is_event, F.col("at")))
        arrived = step.rows.filter(is_event).select(F.col("id").alias("reading_id"), "model_id", F.col("at").alias("arrival_time"), "x")
        known = step.rows.filter("accepted").select("model_id", F.col("id").alias("update_id"), F.col("x").alias("val"), F.col("at").alias("received_at"))
        all_read = step.keep(step.handed_on("waiting", WAITING_SCHEMA).unionByName(arrived))
        params = step.keep(step.handed_on("params", PARAMS_SCHEMA).unionByName(known))
        ready = F.coalesce(F.col("arrival_time") < F.lit(latest["heard"]).cast("timestamp"), F.lit(False))
        waiting = all_read.filter(~ready)
        needed_from = waiting.agg(F.min("arrival_time")).first()[0] or latest["read"]
        newer = F.coalesce(F.col("received_at") > F.lit(needed_from).cast("timestamp"), F.lit(True))
        last = (params.filter(~newer).groupBy("model_id").agg(F.max_by(F.struct("update_id", "val", "received_at"), F.struct("received_at", "update_id")).alias("p"))
                .select("model_id", "p.*"))
        acks = P.acknowledgements(step.rows.filter(~is_event).select(F.col("id").alias("update_id"), "model_id", F.col("at").alias("received_at")))
        return {
            "scored": _scored(all_read.filter(ready), params).unionByName(acks, allowMissingColumns=True),
            "waiting": waiting, "params": params.filter(newer).unionByName(last), "clock": clock,
        }

    return start_steps(events.unionByName(changes), out_dir, checkpoint, outputs, each_once=True, available_now=available_now)


def read_live_scoring(spark: SparkSession, out_dir: str, settled_only: bool = False) -> DataFrame:
    """Scores and acknowledgements: ``kind, id, model_id, at, output, multiplier``.

    Readings that still wait for updates have the score of the parameters known
    now; ``settled_only`` leaves them out.
    """
    settled = read_output(spark, out_dir, "scored", SCORED_SCHEMA)
    if settled_only:
        return settled
    last = last_batch(spark, out_dir)
    return settled.unionByName(_scored(read_output(spark, out_dir, "waiting", WAITING_SCHEMA, last), read_output(spark, out_dir, "params", PARAMS_SCHEMA, last)))
