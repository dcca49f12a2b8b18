"""Laws that hold for any input: tokenizer rule, partitioning invariance, mark spacing, interval tiling."""

from __future__ import annotations

import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_frames_equal, scale_dirs
from keyfold.functions.text import tokens
from keyfold.plans import params, running

# Characters chosen to hit the rule's edges: ASCII word characters,
# separators, accented and non-Latin letters, a dotted capital I, the Kelvin
# sign (lower-cases to ASCII k), a ligature and an emoji.
ALPHABET = "aZ09_ -',.\t\r\néçΣσДİKßﬁ😀３"


def expected_tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if t]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_tokens_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_tokens(text), text


def test_running_sum_does_not_depend_on_partitioning(spark):
    directory = scale_dirs()[-1]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = running.source_running_sum(spark, directory).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    b = running.source_running_sum(spark, directory, partitions=11).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_frames_equal(a, b)


def test_validity_intervals_tile_each_model(spark):
    directory = scale_dirs()[-1]
    iv = params.param_validity_intervals(spark, directory, partitions=11).toPandas()
    for _, g in iv.groupby("model_id"):
        g = g.sort_values(["valid_from", "update_id"])
        assert g["valid_to"].isna().sum() == 1
        assert (g["valid_to"].iloc[:-1].to_numpy() == g["valid_from"].iloc[1:].to_numpy()).all()
        assert pd.isna(g["valid_to"].iloc[-1])


def test_days_are_utc_whatever_the_session_zone(spark):
    from keyfold.plans import ingest
    directory = scale_dirs()[0]
    utc = ingest.text_line_quality_report(spark, directory).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = ingest.text_line_quality_report(spark, directory).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_frames_equal(other, utc)


def test_each_firing_is_a_prefix_of_the_next(spark):
    directory = scale_dirs()[-1]
    hist = running.threshold_history(spark, directory, partitions=11).toPandas()
    hist["n"] = hist["history"].map(len)
    for _, g in hist.groupby(["source_id", "parity"]):
        lists = [list(h) for h in g.sort_values("n")["history"]]
        for a, b in zip(lists, lists[1:]):
            assert len(a) < len(b) and b[: len(a)] == a
