"""Streams that hand rows on between micro-batches, sessions and restated totals: any split gives the same result."""

from __future__ import annotations

import datetime
import functools
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_equal, scale_dirs
from keyfold.functions.keys import utc_date
from keyfold.operators.sessions import sessions
from keyfold.plans import restated, running, words
from keyfold.sources.tables import read_readings


def test_sessions_across_partition_borders(spark):
    minute = datetime.timedelta(minutes=1)
    start = datetime.datetime(2024, 3, 1)
    times = [start + minute * (i + 70 * (i // 100)) for i in range(1000)]  # a pause after every 100 rows
    rows = [(1, t, i, None if i % 7 == 0 else 1) for i, t in enumerate(times)] + [(2, start, 0, None), (3, start, 0, 5), (3, start + 60 * minute, 1, 6)]
    frame = spark.createDataFrame(rows, "source_id long, at timestamp, n int, x int")
    whole = {tuple(r) for r in sessions(frame, "source_id", "at", "x", 3_600_000, order=("n",), partitions=1).collect()}
    split = {tuple(r) for r in sessions(frame, "source_id", "at", "x", 3_600_000, order=("n",), partitions=23).collect()}
    assert whole == split and len(whole) == 13
    assert {r[3] for r in whole if r[0] == 1} == {100} and sum(r[4] for r in whole if r[0] == 1) == sum(i % 7 > 0 for i in range(1000))
    assert (2, start, start, 1, 0, None) in whole and (3, start + 60 * minute, start + 60 * minute, 1, 6, 3_600_000) in whole


def test_loading_a_date_again_replaces_its_part(spark, tmp_path):
    directory = scale_dirs()[-1]
    readings = read_readings(spark, directory).withColumn("d", utc_date("arrival_time")).cache()
    dates = sorted(r[0] for r in readings.select("d").distinct().collect())[:4]
    totals = restated.RestatedTotals(spark, str(tmp_path / "totals"))
    for date in dates:
        totals.load(readings.filter(F.col("d") == F.lit(date)).drop("d"), date)
    before = totals.read().toPandas()
    totals.load(readings.filter(F.col("d") == F.lit(dates[1])).drop("d"), dates[1])
    assert_frames_equal(totals.read().toPandas(), before)
    assert totals.dates() == dates and before.groupby(["source_id", "day"]).size().max() > 1
    readings.unpersist()
