"""Word jobs against their DuckDB statements, plus the tokenizer's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_equal, duck_query, scale_dirs
from keyfold.functions.text import tokens
from keyfold.plans import words

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_count_per_source, words.WORD_COUNT_PER_SOURCE_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.running_word_count_per_source, words.RUNNING_WORD_COUNT_PER_SOURCE_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    (words.top_words_per_day, words.TOP_WORDS_PER_DAY_SQL),
    (words.distinct_words_per_hour, words.DISTINCT_WORDS_PER_HOUR_SQL),
    (words.word_phrases, words.WORD_PHRASES_SQL),
]


@pytest.mark.parametrize("directory", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_word_jobs_match_sql(spark, directory, job, sql):
    assert_frames_equal(job(spark, directory).toPandas(), duck_query(sql, directory))


def test_tokenizer_rules(spark):
    df = spark.createDataFrame(
        [(1, "Café naïve foo_bar 3.14 don't"), (2, "İzel"), (3, ""), (4, "  ,;-- "), (5, None),
         (6, "One line, then--one more LINE;: 2nd--")],
        "id int, text string")
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    assert got[1] == ["caf", "na", "ve", "foo_bar", "3", "14", "don", "t"]
    assert got[2] == ["i", "zel"]
    assert got[3] == [] and got[4] == [] and got[5] is None
    assert got[6] == ["one", "line", "then", "one", "more", "line", "2nd"]


def test_running_word_count_split_equals_whole(spark):
    """Cutting hot words into segments gives the same counts as one window."""
    directory = scale_dirs()[0]
    whole = words.running_word_count(spark, directory)
    split = words.running_word_count(spark, directory, partitions=11)
    diff = whole.exceptAll(split).count() + split.exceptAll(whole).count()
    assert diff == 0
    laws = split.groupBy("word").agg(F.max("count").alias("m"), F.count("*").alias("n"))
    assert laws.filter("m != n").count() == 0
