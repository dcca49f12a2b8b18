"""Approximate summaries checked against exact DuckDB answers within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import duck_query, scale_dirs
from keyfold.operators import sketches as S
from keyfold.plans import approx
from keyfold.plans.words import TOKENS_SQL


@pytest.mark.parametrize("directory", scale_dirs())
def test_distinct_words_within_bound(spark, directory):
    got = approx.approx_distinct_words_per_hour(spark, directory).toPandas()
    exact = duck_query(f"""WITH t AS ({TOKENS_SQL})
        SELECT time_bucket(INTERVAL 1 hour, received_at AT TIME ZONE 'UTC') AS window_start,
               count(*) AS tokens, count(DISTINCT word) AS d FROM t GROUP BY 1""", directory)
    m = got.merge(exact, on="window_start")
    assert len(m) == len(exact) == len(got)
    assert (m["tokens_x"] == m["tokens_y"]).all()
    assert (abs(m["approx_distinct_words"] - m["d"]) <= 0.05 * m["d"]).all()


@pytest.mark.parametrize("directory", scale_dirs())
def test_top_words_bounds(spark, directory):
    got = approx.approx_top_words(spark, directory).toPandas()
    exact = duck_query(f"WITH t AS ({TOKENS_SQL}) SELECT word, count(*) AS c FROM t GROUP BY word",
                       directory).sort_values("c", ascending=False)
    c100 = exact["c"].iloc[99]
    counts = dict(zip(exact["word"], exact["c"]))
    assert len(got) <= 100
    assert set(exact[exact["c"] > 1.01 * c100]["word"]) <= set(got["word"])
    assert all(counts[w] >= 0.99 * c100 for w in got["word"])
    assert all(abs(e - counts[w]) <= 0.01 * counts[w] for w, e in zip(got["word"], got["est_count"]))


@pytest.mark.parametrize("directory", scale_dirs())
def test_value_quantiles_rank_error(spark, directory):
    got = approx.approx_value_quantiles(spark, directory).toPandas()
    vals = duck_query("""SELECT source_id, CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS day, x
                         FROM (SELECT DISTINCT * FROM readings WHERE x IS NOT NULL)""", directory)
    groups = {(int(k[0]), str(k[1])[:10]): np.sort(g["x"].to_numpy())
              for k, g in vals.groupby(["source_id", "day"])}
    assert len(groups) == len(got)
    for row in got.itertuples():
        xs = groups[(int(row.source_id), str(row.day)[:10])]
        n = len(xs)
        assert row.n == n
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            lo, hi = np.searchsorted(xs, value, "left"), np.searchsorted(xs, value, "right")
            assert lo < hi  # an actual value of the group
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("directory", scale_dirs())
def test_distinct_sources_within_bound(spark, directory):
    got = approx.approx_distinct_sources_per_hour(spark, directory).toPandas()
    exact = duck_query("""SELECT time_bucket(INTERVAL 1 hour, arrival_time AT TIME ZONE 'UTC') AS window_start,
                                 count(DISTINCT reading_id) AS r, count(DISTINCT source_id) AS s
                          FROM readings GROUP BY 1""", directory)
    m = got.merge(exact, on="window_start")
    assert len(m) == len(exact) == len(got)
    assert (m["readings"] == m["r"]).all()
    assert (abs(m["approx_sources"] - m["s"]) <= 0.05 * m["s"]).all()


def check_frequent(got, lines, size_error=0.0001):
    """``lines``: a frame with ``day``, ``word`` and the word's count ``c`` on that day."""
    for day in lines["day"].unique():
        week = lines[(lines["day"] <= day) & (lines["day"] > day - np.timedelta64(7, "D"))]
        total, counts = week["c"].sum(), week.groupby("word")["c"].sum()
        rows = got[got["day"] == day]
        assert (rows["tokens"] == total).all()
        assert set(counts[counts >= 0.001 * total].index) <= set(rows["word"])
        true = rows["word"].map(counts).to_numpy()
        assert (true >= 0.0009 * total).all() and (abs(rows["est_count"] - true) <= size_error * total).all()
    assert set(got["day"]) <= set(lines["day"]) and not got.duplicated(["day", "word"]).any()


@pytest.mark.parametrize("directory", scale_dirs())
def test_frequent_words_of_the_trailing_week(spark, directory):
    got = approx.frequent_words_trailing_week(spark, directory).toPandas()
    exact = duck_query(f"""SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS c
                           FROM ({TOKENS_SQL}) GROUP BY ALL""", directory)
    got["day"] = pd.to_datetime(got["day"])
    assert len(got)
    check_frequent(got, exact)


def test_frequent_words_with_a_flat_and_a_skewed_vocabulary(spark, tmp_path):
    """Made-up lines: a day of 60,000 different words, then days on which a few words return."""
    flat = [(i, f"2024-03-01 {i % 24:02d}:30:00", " ".join(f"w{i * 100 + j}" for j in range(100))) for i in range(600)]
    skewed = [(i, f"2024-03-0{3 + i % 2} {i % 20:02d}:10:00", " ".join(f"v{(i * j) % (1 + i % 700)}" for j in range(100))) for i in range(900)]
    lines = spark.createDataFrame(flat + skewed, "line_id long, at string, text string").selectExpr(
        "line_id", "CAST(at AS timestamp) AS received_at", "text")
    store = approx.HourlyWordSummaries(spark, str(tmp_path / "hours"))
    assert store.add(lines.filter("received_at < '2024-03-02'"), "first")
    before = {tuple(r) for r in store.read().select("window_start", "total").collect()}
    assert store.add(lines.filter("received_at >= '2024-03-02'"), "second") and not store.add(lines, "second")
    assert before < {tuple(r) for r in store.read().select("window_start", "total").collect()}
    words = pd.DataFrame([(pd.Timestamp(at[:10]), w) for _, at, text in flat + skewed for w in text.split()], columns=["day", "word"])
    got = store.frequent(0.001, 7).toPandas()
    got["day"] = pd.to_datetime(got["day"])
    check_frequent(got, words.groupby(["day", "word"]).size().reset_index(name="c"))


def test_summaries_are_bounded(spark):
    items = spark.range(50_000).selectExpr("1 AS k", "CASE WHEN id % 3 = 0 THEN 'often' ELSE CAST(id AS string) END AS item")
    row = S.frequency_summaries(items, "k", "item", 100).first()
    assert row.total == 50_000 and [tuple(f) for f in row.frequent] == [("often", 16_667)]
