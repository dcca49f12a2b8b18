"""Window reports against DuckDB and the fan-out's seed law."""

from __future__ import annotations

import pytest

from conftest import assert_frames_equal, duck_query, scale_dirs
from keyfold.plans import reports

CASES = [
    (reports.source_hourly_window_report, reports.SOURCE_HOURLY_WINDOW_REPORT_SQL),
    (reports.window_report_fanout, reports.WINDOW_REPORT_FANOUT_SQL),
]


@pytest.mark.parametrize("directory", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, directory, job, sql):
    assert_frames_equal(job(spark, directory).toPandas(), duck_query(sql, directory))


def test_fanout_seed_law_and_single_read(spark):
    directory = scale_dirs()[0]
    out = reports.window_report_fanout(spark, directory)
    s = out.filter("branch = 'sum'").select("window_start", "key", "value")
    s2 = out.filter("branch = 'sum2'").selectExpr("window_start", "key", "value AS v2")
    assert s.join(s2, ["window_start", "key"]).filter("v2 - value != 10").count() == 0
    base = reports.valued_readings(spark, directory).select("reading_id", "arrival_time", "x").persist()
    plan = reports.fanout_branches(base)._jdf.queryExecution().executedPlan().toString()
    base.unpersist()
    assert plan.count("InMemoryTableScan") == 2
