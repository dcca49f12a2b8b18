"""Scoring events against a changing, broadcast parameter.

A model's parameter is a multiplier that changes when an *accepted* update
arrives (``draw > 0.5`` -- exactly 0.5 is rejected -- and a non-null value).
An event is multiplied by the value of its model's latest accepted update
received at or before the event (on equal receive times the larger update id
wins), or by a default of 2 before any.  Every update, accepted or not, is
acknowledged with 999 in the same output.

The as-of lookup cuts the validity intervals ``[valid_from, valid_to)`` at fixed
time buckets and joins events on ``(model_id, bucket)`` with a range condition,
so each event meets only the few intervals of its bucket and a model with most
of the events is spread over its buckets.  Spark picks the join by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_SECOND, micros
from keyfold.operators.dedup import keep_once
from keyfold.operators.scan import Running, running
from keyfold.sinks import write_and_read

DEFAULT_MULTIPLIER = 2
ACK = 999


def accepted(draw: Column | str = "draw", val: Column | str = "val", threshold: float = 0.5) -> Column:
    """True when the coin is strictly above ``threshold`` and the value is present."""
    d = F.col(draw) if isinstance(draw, str) else draw
    v = F.col(val) if isinstance(val, str) else val
    return F.coalesce(d > F.lit(threshold), F.lit(False)) & v.isNotNull()


def param_history(updates: DataFrame) -> DataFrame:
    """Each update once, with its ``accepted`` decision."""
    return keep_once(updates, "update_id").withColumn("accepted", accepted())


def validity_intervals(history: DataFrame, **scan_opts) -> DataFrame:
    """Accepted updates as ``model_id, update_id, val, valid_from, valid_to``.

    ``valid_to`` is the receive time of the model's next accepted update in
    ``received_at, update_id`` order (null for the last).  It is a backward
    scan, run as a forward one over negated time so hot models are split.
    """
    acc = (history.filter("accepted")
           .select("model_id", "update_id", "val", "received_at",
                   (-micros("received_at")).alias("_neg_t"), (-F.col("update_id")).alias("_neg_id")))
    acc = acc.withColumn("_rev_time", F.timestamp_micros("_neg_t"))
    nxt = running(acc, ["model_id"], ["_rev_time", "_neg_id"],
                  [Running("valid_to", "last", F.col("received_at"))], inclusive=False, **scan_opts)
    return nxt.select("model_id", "update_id", "val", F.col("received_at").alias("valid_from"), "valid_to")


def score(events: DataFrame, history: DataFrame, *, default: int = DEFAULT_MULTIPLIER, **scan_opts) -> DataFrame:
    """Add ``multiplier`` and ``defaulted`` to events (``model_id``, ``arrival_time``).

    A model's last interval ends after the latest event, so one join serves all
    intervals.  Buckets are as wide as an average interval.
    """
    intervals = write_and_read(events.sparkSession, validity_intervals(history, **scan_opts), "param_intervals")
    stats = intervals.agg(F.count("*").alias("n"), F.countDistinct("model_id").alias("models"),
                          F.min(micros("valid_from")).alias("first"), F.max(micros("valid_from")).alias("last")).first()
    latest = events.agg(F.max(micros("arrival_time"))).first()[0] or 0
    end = max(latest, stats["last"] or 0) + 1
    width = max((end - (stats["first"] or 0)) * max(stats["models"], 1) // max(stats["n"], 1), MICROS_PER_SECOND)

    start, stop = micros("valid_from"), F.coalesce(micros("valid_to"), F.lit(end))
    cut = (intervals.select(F.col("model_id").alias("_model"), F.col("val").alias("_val"), start.alias("_start"), stop.alias("_stop"))
           .filter("_stop > _start")
           .withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor((F.col("_stop") - 1) / width)))))
    timed = events.withColumn("_at", micros("arrival_time"))
    hit = timed.join(cut, (F.col("model_id") == F.col("_model")) & (F.floor(F.col("_at") / width) == F.col("_bucket"))
                     & (F.col("_at") >= F.col("_start")) & (F.col("_at") < F.col("_stop")), "left")
    return hit.select(*events.columns, F.coalesce("_val", F.lit(default)).alias("multiplier"),
                      F.col("_val").isNull().alias("defaulted"))


def acknowledgements(history: DataFrame, ack: int = ACK) -> DataFrame:
    """One ``ack`` row per update: ``kind, id, model_id, at, output``."""
    return history.select(F.lit("ack").alias("kind"), F.col("update_id").alias("id"), "model_id",
                          F.col("received_at").alias("at"), F.lit(ack).cast("long").alias("output"))


def current_values(history: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Each model's latest accepted update, merged into an ``existing`` current table.

    ``max_by`` over ``(received_at, update_id)`` is a partial aggregate, so a
    model with most of the updates costs one row per task before the shuffle.
    Re-applying the same updates changes nothing.
    """
    new = history.filter("accepted").select("model_id", "val", "update_id", "received_at")
    merged = new if existing is None else existing.select(*new.columns).unionByName(new)
    latest = F.max_by(F.struct("val", "update_id", "received_at"), F.struct("received_at", "update_id"))
    return merged.groupBy("model_id").agg(latest.alias("_c")).select("model_id", "_c.*")


def gate_effects(events: DataFrame, updates: DataFrame, gates: tuple[int, ...], in_use: int, **scan_opts) -> DataFrame:
    """What each acceptance gate, in percent, does to each model's scores.

    Updates (each once) and events are put in one order of time, in which one running
    pass gives every event its multiplier at all gates.  Per gate and model with
    events: ``accepted`` updates, ``readings``, their ``score_sum``, and how many have
    ``changed``, that is, have another multiplier than at the gate ``in_use``.
    """
    none = F.lit(None)
    points = (updates.select("model_id", F.col("received_at").alias("at"), F.lit(False).alias("is_event"), F.col("update_id").alias("id"),
                             "val", "draw", none.cast("long").alias("x"))
              .unionByName(events.select("model_id", F.col("arrival_time").alias("at"), F.lit(True).alias("is_event"), F.col("reading_id").alias("id"),
                                         none.cast("int").alias("val"), none.cast("double").alias("draw"), F.col("x").cast("long").alias("x"))))
    latest = running(points, ["model_id"], ["at", "is_event", "id"],
                     [Running(f"at_{g}", "last", F.when(accepted(threshold=g / 100), F.col("val"))) for g in gates], **scan_opts)

    def effect(gate: int) -> Column:
        multiplier, usual = (F.coalesce(f"at_{g}", F.lit(DEFAULT_MULTIPLIER)) for g in (gate, in_use))
        return F.struct(F.lit(gate).alias("gate"), F.count(F.when(accepted(threshold=gate / 100), 1)).alias("accepted"),
                        F.count("x").alias("readings"), F.sum(F.col("x") * multiplier).alias("score_sum"),
                        F.count(F.when(F.col("is_event") & (multiplier != usual), 1)).alias("changed"))

    return (latest.groupBy("model_id").agg(F.array(*[effect(g) for g in gates]).alias("effects"))
            .select("model_id", F.inline("effects")).filter("readings > 0")
            .select("gate", "model_id", "accepted", "readings", "score_sum", "changed"))
