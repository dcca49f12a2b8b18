"""Parameter jobs against DuckDB, both scoring plans, and the upsert's laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_equal, duck_query, scale_dirs
from keyfold.plans import params
from keyfold.session import new_run_dir
from keyfold.sources.tables import read_param_updates

CASES = [
    (params.param_updates_ingest, params.PARAM_UPDATES_INGEST_SQL, {}),
    (params.param_acceptance_summary, params.PARAM_ACCEPTANCE_SUMMARY_SQL, {}),
    (params.param_validity_intervals, params.PARAM_VALIDITY_INTERVALS_SQL, {}),
    (params.param_validity_intervals, params.PARAM_VALIDITY_INTERVALS_SQL, {"partitions": 7}),
    (params.param_current_upsert, params.PARAM_CURRENT_UPSERT_SQL, {}),
    (params.param_scoring, params.PARAM_SCORING_SQL, {}),
    (params.param_scoring, params.PARAM_SCORING_SQL, {"partitions": 7}),
    (params.scored_hourly_totals, params.SCORED_HOURLY_TOTALS_SQL, {}),
    (params.scored_hourly_totals, params.SCORED_HOURLY_TOTALS_SQL, {"partitions": 7}),
    (params.param_gate_backtest, params.PARAM_GATE_BACKTEST_SQL, {}),
    (params.param_gate_backtest, params.PARAM_GATE_BACKTEST_SQL, {"partitions": 7}),
]


@pytest.mark.parametrize("directory", scale_dirs())
@pytest.mark.parametrize("job,sql,opts", CASES,
                         ids=[f"{c[0].__name__}-{i}" for i, c in enumerate(CASES)])
def test_param_jobs_match_sql(spark, directory, job, sql, opts):
    assert_frames_equal(job(spark, directory, **opts).toPandas(), duck_query(sql, directory))


def test_upsert_batches_and_replay(spark):
    """Any split into batches in receive order gives the same table; replays change nothing."""
    directory = scale_dirs()[-1]
    updates = read_param_updates(spark, directory)
    cut = updates.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    path = f"{new_run_dir(spark, 'upsert-test')}/current"
    early = updates.filter(F.unix_micros("received_at") <= cut)
    late = updates.filter(F.unix_micros("received_at") > cut)
    params.merge_current(spark, path, early)
    params.merge_current(spark, path, late)
    twice = params.merge_current(spark, path, late)
    expected = duck_query(params.PARAM_CURRENT_UPSERT_SQL, directory)
    assert_frames_equal(twice.toPandas(), expected)
