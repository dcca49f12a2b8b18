"""Jobs built from caller-supplied functions, and the exceedance model."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.folds import Fold
from keyfold.functions.keys import MICROS_PER_HOUR, window_start
from keyfold.functions.user import user_aggregate, user_filter, user_key, user_map, welford
from keyfold.operators.dedup import keep_once
from keyfold.operators.scan import Running, running
from keyfold.plans.running import ORDER, valued_readings
from keyfold.sources.tables import read_readings

THRESHOLD = 50


def _count_one(counts: Counter, x: int) -> Counter:
    counts[x] += 1
    return counts


def _fall(earlier: tuple | None, later: tuple | None) -> tuple | None:
    """Highest and lowest value and largest fall of two stretches of values that follow each other."""
    if earlier is None or later is None:
        return earlier or later
    return max(earlier[0], later[0]), min(earlier[1], later[1]), max(earlier[2], later[2], earlier[0] - later[1])


# The value that occurs most often, the smallest of equally frequent ones.
COMMONEST = Fold(Counter, _count_one, lambda a, b: a + b, lambda counts: min(counts, key=lambda x: (-counts[x], x)), T.IntegerType())
# The largest fall from a value to a later one, 0 if no later value is smaller.
LARGEST_DROP = Fold(lambda: None, lambda state, x: _fall(state, (x, x, 0)), _fall, lambda state: state[2], T.LongType())


def in_range(pdf: pd.DataFrame) -> pd.Series:
    """Caller filter: the value is present and within 0..99."""
    return pdf["x"].between(0, 99)


def parity_key(pdf: pd.DataFrame) -> pd.Series:
    """Caller key selector: x modulo 2 with the sign of x (``fmod`` keeps the dividend's sign)."""
    return pd.Series(np.fmod(pdf["x"].to_numpy(dtype="int64"), 2), index=pdf.index)


def scale(pdf: pd.DataFrame) -> pd.DataFrame:
    """Caller map: the value as a fraction of the range."""
    return pd.DataFrame({"reading_id": pdf["reading_id"], "key": pdf["key"],
                         "value": pdf["x"].astype("float64") / 99.0})


def user_defined_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings through a caller filter, key selector and map (all pandas).

    Output: ``reading_id, key, value`` for readings with x in 0..99.
    """
    rows = keep_once(read_readings(spark, data_dir), "reading_id").select("reading_id", "x")
    kept = user_filter(rows, in_range)
    keyed = user_key(kept, parity_key, "key", T.IntegerType())
    return user_map(keyed, scale, "reading_id long, key int, value double")


def user_defined_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and arrival hour: count, mean and standard deviation of x.

    The aggregate keeps ``(n, mean, M2)`` accumulators merged with Chan's
    update; input int, accumulator tuple, result struct.
    """
    rows = valued_readings(spark, data_dir).select(
        "source_id", window_start("arrival_time", MICROS_PER_HOUR).alias("window_start"), "x")
    out = user_aggregate(rows, ["source_id", "window_start"], "x", welford(), "stats")
    return out.select("source_id", "window_start", "stats.n", "stats.mean", "stats.stddev")


def transitions(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Each valued reading with its source's previous value (arrival order)."""
    rows = valued_readings(spark, data_dir).select("reading_id", "source_id", "arrival_time", "x")
    prev = running(rows, ["source_id"], ORDER, [Running("prev_x", "last", F.col("x"))],
                   inclusive=False, **scan_opts)
    return prev.filter(F.col("prev_x").isNotNull())


def fit_exceedance(pairs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per source and current state (above ``threshold`` or not): the chance the
    next reading exceeds ``threshold``, with add-one smoothing, and the
    source's overall rate."""
    state = (F.col("prev_x") > threshold).alias("prev_above")
    exceed = F.when(F.col("x") > threshold, 1).otherwise(0)
    counts = pairs.groupBy("source_id", state).agg(F.count(F.lit(1)).alias("transitions"),
                                                   F.sum(exceed).cast("long").alias("exceed"))
    totals = counts.groupBy("source_id").agg(
        ((F.sum("exceed") + 1) / (F.sum("transitions") + 2)).alias("p_source"))
    return (counts.join(totals, "source_id")
            .withColumn("p_exceed", (F.col("exceed") + 1) / (F.col("transitions") + 2))
            .select("source_id", "prev_above", "transitions", "exceed", "p_exceed", "p_source"))


def value_exceedance_model(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per source: P(next reading > 50 | current reading > 50 or not)."""
    return fit_exceedance(transitions(spark, data_dir, **scan_opts))
