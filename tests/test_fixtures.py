"""Small worked examples that pin each rule: running sums, firing windows, marks,
loops, 4-second windows and parameter scoring.

All rows here are made up for the test: a ten-reading integer stream with
times in milliseconds after 2024-01-01T00:00:00Z, and a short parameter
timeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyfold.functions.keys import parity
from keyfold.functions.records import assign_event_time, decrement, pair_map, predicate_split, tag_map
from keyfold.operators import params as P
from keyfold.operators.iterate import countdown
from keyfold.operators.scan import Running, running
from keyfold.operators.windows import ordered_list, window_aggregates

START_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z
STREAM = [(0, 0, 10), (1, 1000, 51), (2, 2000, 50), (3, 3000, 7), (4, 4000, 52), (5, 5000, 0),
          (6, 6000, 99), (7, 7000, 3), (8, 12000, 60), (9, 13000, 1)]


def stream(spark):
    df = spark.createDataFrame([(s, START_MS + ms, x) for s, ms, x in STREAM], "seq long, ms long, x int")
    df = assign_event_time(df, "ms", "ts")
    return df.select("seq", "ts", F.col("ts").alias("arrival"), "x", parity("x").alias("key"),
                     F.lit(1).cast("long").alias("source"))


def test_running_sum_per_parity(spark):
    out = running(stream(spark), ["key"], ["ts", "seq"], [Running("s", "sum", F.col("x").cast("long"))],
                  partitions=5)
    got = [r.s for r in out.orderBy("seq").collect()]
    assert got == [10, 51, 60, 58, 112, 112, 157, 160, 172, 161]


def test_countdown_and_pair_maps(spark):
    df = pair_map(stream(spark).select("seq", "x"))
    y_out, passes = countdown("y")
    got = {r.seq: (r.y, r.p) for r in df.select("seq", y_out.alias("y"), passes.alias("p")).collect()}
    assert got[5] == (-1, 1) and got[0] == (0, 10) and got[6] == (0, 99)
    again, leave = predicate_split(decrement(df), F.col("y") > 0)
    assert again.count() == 8 and leave.count() == 2  # x = 1 and x = 0 leave after one pass
    tagged = tag_map(df, "src", "x").select("name", "i").first()
    assert tagged.name == "src" and tagged.i == 10


def test_four_second_windows(spark):
    agg = window_aggregates(stream(spark), ["key"], "ts", 4_000_000, "x", ["ts", "seq"])
    got = {(int(r.window_start.timestamp() * 1000) - START_MS, r.key): (r.sum, r.seeded_sum, r.values)
           for r in agg.collect()}
    assert got == {(0, 0): (60, 70, "10, 50"), (0, 1): (58, 68, "51, 7"), (4000, 0): (52, 62, "52, 0"),
                   (4000, 1): (102, 112, "99, 3"), (12000, 0): (60, 70, "60"), (12000, 1): (1, 11, "1")}
    lists = stream(spark).groupBy("key").agg(ordered_list("x", ["ts", "seq"]).alias("l"))
    assert {r.key: r.l for r in lists.collect()} == {0: [10, 50, 52, 0, 60], 1: [51, 7, 99, 3, 1]}


def test_parameter_scoring_timeline(spark):
    t0 = dt.datetime(2024, 1, 1)
    at = [t0 + dt.timedelta(seconds=s) for s in range(7)]
    events = spark.createDataFrame([(0, 1, at[0], 2), (2, 1, at[2], 2), (4, 1, at[4], 2), (6, 1, at[6], 2)],
                                   "reading_id long, model_id long, arrival_time timestamp, x int")
    updates = spark.createDataFrame(
        [(1, 1, at[1], at[1], 7, 0.9), (3, 1, at[3], at[3], 5, 0.5), (5, 1, at[5], at[5], 0, 0.75)],
        "update_id long, model_id long, issued_at timestamp, received_at timestamp, val int, draw double")
    history = P.param_history(updates)
    got = {r.reading_id: r.x * r.multiplier for r in P.score(events, history).collect()}
    assert got == {0: 4, 2: 14, 4: 14, 6: 0}
    before_any = P.score(events, history.limit(0)).collect()
    assert {r.multiplier for r in before_any} == {2} and all(r.defaulted for r in before_any)
    acks = P.acknowledgements(history).collect()
    assert sorted(r.id for r in acks) == [1, 3, 5] and {r.output for r in acks} == {999}
