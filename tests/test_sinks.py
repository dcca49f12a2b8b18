"""Writes that happen once, whatever earlier attempts left behind."""

from __future__ import annotations

import pytest

from conftest import assert_frames_equal, data_dir, duck_query
from keyfold import cli
from keyfold.plans.ingest import VALUE_EXPORT_SQL
from keyfold.sinks import VersionedTable

MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@pytest.fixture(params=["true", "false"], ids=["with_marker", "without_marker"])
def marker(spark, request):
    """Clusters differ in whether finished folders get a ``_SUCCESS`` file."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(MARKER, request.param)
    yield
    conf.unset(MARKER)


def test_versions_replace_each_other(spark, marker, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    assert table.read("id long") is None
    table.write(spark.range(3))
    spark.range(9).write.parquet(f"{tmp_path}/table/v=000002/attempt-stopped")
    assert table.read("id long").count() == 3
    assert table.write(spark.range(5)) == 2
    assert table.read("id long").count() == 5


def test_value_export_from_the_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args, **kwargs: spark)
    source = data_dir("sf0.001")
    assert cli.main(["value-export", "--input", f"{source}/readings.parquet", "--output", f"{tmp_path}/out"]) == 0
    assert_frames_equal(spark.read.parquet(f"{tmp_path}/out").toPandas(), duck_query(VALUE_EXPORT_SQL, source))
