"""Caller-supplied functions and the exceedance model against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import duck_query, scale_dirs
from keyfold.functions.user import user_flat_map, user_map
from keyfold.operators.iterate import iterate_until
from keyfold.plans import user


def test_user_map_matches_pandas(spark):
    directory = scale_dirs()[-1]
    got = user.user_defined_map(spark, directory).toPandas().set_index("reading_id").sort_index()
    raw = duck_query("SELECT DISTINCT reading_id, x FROM readings", directory)
    raw = raw[raw["x"].between(0, 99)].set_index("reading_id").sort_index()
    assert list(got.index) == list(raw.index)
    assert (got["key"].to_numpy() == (raw["x"] % 2).to_numpy()).all()
    assert np.allclose(got["value"].to_numpy(), raw["x"].to_numpy() / 99.0)


def test_column_and_flat_map_paths(spark):
    # Made-up lines for the flat-map path.
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id int, text string")
    cols = user_map(df, {"n": F.length("text")}).orderBy("id").collect()
    assert [r.n for r in cols] == [3, 0, 1]

    def chars(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, ch) for i, t in zip(pdf["id"], pdf["text"]) for ch in t if ch != " "]
        return pd.DataFrame(rows, columns=["id", "ch"])

    out = user_flat_map(df, chars, "id int, ch string").orderBy("id", "ch").collect()
    assert [(r.id, r.ch) for r in out] == [(1, "a"), (1, "b"), (3, "c")]
    exploded = user_flat_map(df, F.split("text", " "), name="w").filter("w != ''").count()
    assert exploded == 3


def test_user_aggregate_equals_builtin(spark):
    directory = scale_dirs()[-1]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    got = user.user_defined_aggregate(spark, directory)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = user.valued_readings(spark, directory).repartition(7)
    from keyfold.functions.keys import MICROS_PER_HOUR, window_start
    ref = rows.groupBy("source_id", window_start("arrival_time", MICROS_PER_HOUR).alias("window_start")).agg(
        F.count("x").alias("n0"), F.avg("x").alias("m0"), F.stddev_samp("x").alias("s0"))
    j = got.join(ref, ["source_id", "window_start"], "full").toPandas()
    assert len(j) == got.count() == ref.count()
    assert (j["n"] == j["n0"]).all()
    assert np.allclose(j["mean"], j["m0"])
    assert np.allclose(j["stddev"].fillna(-1), j["s0"].fillna(-1))


def test_exceedance_model_counts_and_held_out(spark):
    directory = scale_dirs()[-1]
    model = user.value_exceedance_model(spark, directory, partitions=7).toPandas()
    rows = duck_query("""SELECT source_id, x,
                            lag(x) OVER (PARTITION BY source_id ORDER BY arrival_time, reading_id) AS prev_x,
                            CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS day
                         FROM (SELECT DISTINCT * FROM readings WHERE x IS NOT NULL)""", directory)
    rows = rows[rows["prev_x"].notna()]
    rows["prev_above"] = rows["prev_x"] > 50
    exact = rows.groupby(["source_id", "prev_above"]).agg(transitions=("x", "size"),
                                                         exceed=("x", lambda s: int((s > 50).sum())))
    m = model.set_index(["source_id", "prev_above"]).sort_index()
    exact = exact.reindex(m.index)
    assert len(m) == len(exact)
    assert (m["transitions"].to_numpy() == exact["transitions"].to_numpy()).all()
    assert (m["exceed"].to_numpy() == exact["exceed"].to_numpy()).all()
    # Held out: fit on the first 24 days, score the last 6 against one global rate.
    days = sorted(rows["day"].unique())
    train, test = rows[rows["day"] < days[24]], rows[rows["day"] >= days[24]]
    fit = train.groupby(["source_id", "prev_above"])["x"].agg(lambda s: ((s > 50).sum() + 1) / (len(s) + 2))
    p = test.set_index(["source_id", "prev_above"]).index.map(lambda k: fit.get(k, 0.5))
    y = (test["x"] > 50).to_numpy()
    brier_model = float(np.mean((np.asarray(p) - y) ** 2))
    brier_const = float(np.mean(((train["x"] > 50).mean() - y) ** 2))
    assert brier_model < brier_const


def test_user_aggregate_generic_path_equals_vectorised(spark):
    import dataclasses

    from keyfold.functions.user import user_aggregate, welford
    directory = scale_dirs()[0]
    rows = user.valued_readings(spark, directory).select("source_id", "x")
    fast = user_aggregate(rows, ["source_id"], "x", welford(), "s").select("source_id", "s.*")
    slow = user_aggregate(rows, ["source_id"], "x", dataclasses.replace(welford(), add_grouped=None), "s") \
        .select("source_id", "s.*")
    a = fast.toPandas().sort_values("source_id").reset_index(drop=True)
    b = slow.toPandas().sort_values("source_id").reset_index(drop=True)
    assert (a["n"] == b["n"]).all()
    assert np.allclose(a["mean"], b["mean"]) and np.allclose(a["stddev"].fillna(0), b["stddev"].fillna(0))


def test_loop_keeps_fractional_states(spark):
    """Whole numbers in a double column may become fractions on the way."""
    df = spark.createDataFrame([(5.0,), (8.0,), (None,)], "y double")
    out = iterate_until(df, lambda f: f / 2, lambda f: f["y"] < 1, ["y"])
    assert sorted(r.y for r in out.collect()) == [0.5, 0.625]


def test_user_aggregate_passes_accumulators_on(spark):
    """More keys in one task than it holds, each in several batches, and one frequent key."""
    from keyfold.functions.user import HELD_KEYS, user_aggregate, welford
    keys = HELD_KEYS + 50_000
    rows = spark.range(0, 2 * keys, 1, 1).selectExpr(f"IF(id % 4 = 0, -1, id % {keys}) AS k", "CAST(id % 10 AS int) AS x")
    got = user_aggregate(rows, ["k"], "x", welford(), "s").select("k", F.col("s.n").alias("n"), F.round("s.mean", 6).alias("mean"))
    exact = rows.groupBy("k").agg(F.count("x").alias("n"), F.round(F.avg("x"), 6).alias("mean"))
    assert got.exceptAll(exact).isEmpty() and exact.exceptAll(got).isEmpty()
