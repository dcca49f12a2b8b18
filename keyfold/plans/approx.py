"""Approximate and heavy-hitter summaries of words and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_HOUR, utc_date, window_start
from keyfold.operators import sketches as S
from keyfold.operators import words as W
from keyfold.plans.running import valued_readings
from keyfold.session import new_run_dir
from keyfold.sinks import committed_outputs, write_once
from keyfold.sources.tables import read_readings, read_text_lines

TOP_WORDS = 100
SUMMARY_WORDS = 20_000
SUMMARY_SCHEMA = "window_start timestamp, total long, frequent array<struct<item: string, count: long>>"


def word_sketches_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: exact token count and an HLL sketch of the words.

    Sketches of several hours (or of several batches of one hour) merge with
    :func:`keyfold.operators.sketches.merge_sketches`.
    """
    toks = W.tokenize(read_text_lines(spark, data_dir), keep=["received_at"], token_col="word")
    return (toks.groupBy(window_start("received_at", MICROS_PER_HOUR).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("tokens"), S.distinct_sketch("word").alias("sketch")))


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour with tokens: exact tokens and estimated distinct words."""
    sketches = word_sketches_per_hour(spark, data_dir)
    return sketches.select("window_start", "tokens", S.estimate("sketch").alias("approx_distinct_words"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words over all lines with their counts.

    Counts come from a partial aggregate (spilling, so memory per task stays
    bounded) and are exact; the top-k step keeps ``k`` rows per task.  Ties at
    rank ``k`` are broken by word.
    """
    toks = W.tokenize(read_text_lines(spark, data_dir), keep=[], token_col="word")
    counts = W.histogram(toks)
    return (counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)
            .select("word", F.col("count").cast("double").alias("est_count")))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and UTC arrival day: exact count, approximate median and 90th percentile."""
    rows = valued_readings(spark, data_dir)
    q = S.quantiles("x", [0.5, 0.9])
    return (rows.groupBy("source_id", utc_date("arrival_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("source_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_sources_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: distinct readings (exact) and estimated active sources."""
    readings = read_readings(spark, data_dir)
    return (readings.groupBy(window_start("arrival_time", MICROS_PER_HOUR).alias("window_start"))
            .agg(F.count_distinct("reading_id").alias("readings"),
                 S.approx_distinct("source_id").alias("approx_sources")))


class HourlyWordSummaries:
    """A store of small summaries of the words of each hour, from which any span of time is answered.

    A summary holds fewer than ``size`` words.  Lines are read once, when they are
    added; later additions leave earlier summaries as they are.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = SUMMARY_WORDS):
        self.spark, self.path, self.size = spark, path.rstrip("/"), size

    def add(self, lines: DataFrame, load: str) -> bool:
        """Summarise ``lines`` under the name ``load``, unless that load is already there.  Returns whether it wrote."""
        words = W.tokenize(lines, keep=["received_at"], token_col="word").select(
            window_start("received_at", MICROS_PER_HOUR).alias("window_start"), "word")
        return write_once(S.frequency_summaries(words, "window_start", "word", self.size), f"{self.path}/load={load}")

    def read(self) -> DataFrame:
        loads = committed_outputs(self.spark, f"{self.path}/load=*").values()
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(*loads) if loads else self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def frequent(self, share: float, days: int) -> DataFrame:
        """For each day with words: those that fill ``share`` of it and the days before, ``days`` in all.

        Columns are ``day``, ``word``, ``tokens`` (exact) and ``est_count``.
        """
        hours = self.read().withColumn("on", utc_date("window_start"))
        span = F.explode(F.sequence("on", F.date_add("on", days - 1))).alias("day")
        spans = hours.select(span, "total", "frequent").join(hours.select(F.col("on").alias("day")).distinct(), "day", "left_semi")
        return S.merged_frequencies(spans, "day", self.size, share).select(
            "day", F.col("item").alias("word"), F.col("total").alias("tokens"), F.col("estimate").alias("est_count"))


def frequent_words_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the words that make up a thousandth of the past week's words, from hourly summaries."""
    summaries = HourlyWordSummaries(spark, f"{new_run_dir(spark, 'word_summaries')}/hours")
    summaries.add(read_text_lines(spark, data_dir), "all")
    return summaries.frequent(0.001, 7)
