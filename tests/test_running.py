"""Running sums and threshold histories against DuckDB, split and unsplit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_equal, duck_query, scale_dirs
from keyfold.operators import scan
from keyfold.plans import running

CASES = [
    (running.source_running_sum, running.SOURCE_RUNNING_SUM_SQL),
    (running.parity_running_sum, running.PARITY_RUNNING_SUM_SQL),
    (running.threshold_firing_summary, running.THRESHOLD_FIRING_SUMMARY_SQL),
    (running.threshold_history, running.THRESHOLD_HISTORY_SQL),
]
SPLIT = {"partitions": 13}


@pytest.mark.parametrize("directory", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_running_jobs_match_sql(spark, directory, job, sql):
    expected = duck_query(sql, directory)
    assert_frames_equal(job(spark, directory).toPandas(), expected)
    # Keys cut at many borders give the same rows.
    assert_frames_equal(job(spark, directory, **SPLIT).toPandas(), expected)


def test_history_laws(spark):
    directory = scale_dirs()[0]
    hist = running.threshold_history(spark, directory, **SPLIT)
    summary = running.threshold_firing_summary(spark, directory)
    joined = hist.join(summary, ["source_id", "parity", "reading_id"])
    bad = joined.filter(
        (F.size("history") != F.col("history_count"))
        | (F.aggregate("history", F.lit(0).cast("long"), lambda a, v: a + v) != F.col("history_sum"))
        | (F.array_max("history") != F.col("history_max")))
    assert bad.count() == 0
    assert joined.count() == hist.count() == summary.count()


def test_many_large_keys_and_a_burst(spark):
    """600 keys cross partition borders or share partitions; one key's rows arrive at one instant."""
    rows = spark.range(60_000).select(
        F.when(F.col("id") < 20_000, -1).otherwise(F.col("id") % 600).alias("key"),
        F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("at"), "id")
    rows = rows.withColumn("key", F.when(F.col("key") >= 0, F.col("key")))  # the burst's key is null
    out = scan.running(rows, ["key"], ["at", "id"], [scan.Running("n", "count", F.lit(1)), scan.Running("total", "sum", F.col("id"))],
                       partitions=900).toPandas().sort_values(["at", "id"])
    by_key = out.groupby("key", dropna=False)["id"]
    assert len(out) == 60_000
    assert (out["n"] == by_key.cumcount() + 1).all()
    assert (out["total"] == by_key.cumsum()).all()


def test_no_partition_holds_a_burst(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("key"), F.lit(0).alias("at"), "id")
    parts = scan.ordered_parts(rows, ["key"], ["at", "id"], partitions=20).groupBy(scan.PART).count()
    assert parts.agg(F.max("count")).first()[0] < 2_500
