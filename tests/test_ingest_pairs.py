"""Ingestion, registry, quality, generators and countdown loops against DuckDB."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import assert_frames_equal, duck_query, scale_dirs
from keyfold.operators.iterate import LoopLimitExceeded, countdown, iterate_until
from keyfold.plans import generators, ingest, pairs

CASES = [
    (ingest.readings_ingest, ingest.READINGS_INGEST_SQL),
    (ingest.reading_quarantine, ingest.READING_QUARANTINE_SQL),
    (ingest.value_export, ingest.VALUE_EXPORT_SQL),
    (ingest.source_registry_clean, ingest.SOURCE_REGISTRY_CLEAN_SQL),
    (ingest.text_line_quality_report, ingest.TEXT_LINE_QUALITY_REPORT_SQL),
    (ingest.kind_range_violations, ingest.KIND_RANGE_VIOLATIONS_SQL),
    (generators.random_source, generators.RANDOM_SOURCE_SQL),
    (generators.constant_source, generators.CONSTANT_SOURCE_SQL),
    (pairs.countdown_iterate, pairs.COUNTDOWN_ITERATE_SQL),
    (pairs.keyed_countdown_iterate, pairs.KEYED_COUNTDOWN_ITERATE_SQL),
    (pairs.countdown_passes_by_source, pairs.COUNTDOWN_PASSES_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("directory", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, directory, job, sql):
    assert_frames_equal(job(spark, directory).toPandas(), duck_query(sql, directory))


def test_ingest_partitions_every_reading_once(spark):
    directory = scale_dirs()[-1]
    cur = ingest.readings_ingest(spark, directory).select("reading_id")
    bad = ingest.reading_quarantine(spark, directory).select("reading_id")
    total = duck_query("SELECT count(DISTINCT reading_id) AS n FROM readings", directory)["n"][0]
    assert cur.count() + bad.count() == total
    assert cur.intersect(bad).count() == 0


def brute_force_loop(y, step, exit_test, max_passes=10_000):
    """Plain loop, one record at a time."""
    passes = 0
    while True:
        y = step(y)
        passes += 1
        if exit_test(y):
            return y, passes
        assert passes < max_passes


def test_countdown_closed_form_equals_loop(spark):
    # Made-up pairs, including zero, negatives and a large counter.
    ys = [5, 1, 0, -3, None, 17, 2]
    df = spark.createDataFrame([(i, y) for i, y in enumerate(ys)], "id int, y int")
    y_out, passes = countdown("y")
    closed = {r.id: (r.y, r.passes) for r in df.select("id", y_out.alias("y"), passes.alias("passes")).collect()}
    looped = iterate_until(df, lambda s: s.assign(y=s["y"] - 1), lambda s: s["y"] <= 0, ["y"])
    got = {r.id: (r.y, r.passes) for r in looped.collect()}
    for i, y in enumerate(ys):
        if y is None:
            assert i not in got
            continue
        assert got[i] == closed[i] == brute_force_loop(y, lambda v: v - 1, lambda v: v <= 0)


def test_general_loop_halving_matches_brute_force(spark):
    directory = scale_dirs()[-1]
    out = pairs.general_iterate_until(spark, directory).toPandas()
    src = duck_query("SELECT pair_id, y FROM int_pairs", directory)
    expected = {}
    for pid, y in zip(src["pair_id"], src["y"]):
        if pd.isna(y):
            continue
        expected[int(pid)] = brute_force_loop(int(y), lambda v: int(v / 2), lambda v: v <= 0)
    got = {int(p): (int(y), int(n)) for p, y, n in zip(out["pair_id"], out["y"], out["passes"])}
    assert got == expected


def test_loop_limit_raises(spark):
    df = spark.createDataFrame([(1, 1000)], "id int, y int")
    with pytest.raises(Exception, match="still looping"):
        iterate_until(df, lambda s: s.assign(y=s["y"] - 1), lambda s: s["y"] <= 0, ["y"],
                      max_passes=10).collect()
    assert LoopLimitExceeded


def test_ingest_rerun_replaces_and_export_refuses_existing(spark):
    import tempfile

    from keyfold.sources.tables import read_readings, read_sources
    directory = scale_dirs()[0]
    out = f"{tempfile.mkdtemp(prefix='ingest-rerun-')}/readings"
    readings, sources = read_readings(spark, directory), read_sources(spark, directory)
    ingest.ingest_readings(readings, sources, out)
    first = ingest.read_curated(spark, out).toPandas()
    ingest.ingest_readings(readings, sources, out)
    again = ingest.read_curated(spark, out).toPandas()
    assert len(first) == len(again) == duck_query(ingest.READINGS_INGEST_SQL, directory).shape[0]
    export = f"{tempfile.mkdtemp(prefix='export-')}/readings"
    ingest.export_values(spark, f"{directory}/readings.parquet", export)
    with pytest.raises(Exception):
        ingest.export_values(spark, f"{directory}/readings.parquet", export)
