"""Word jobs over the text-line table.

Every job tokenizes with :func:`keyfold.functions.text.tokens` (lower-case,
split outside ASCII ``[A-Za-z0-9_]``, drop empties), so all of them agree on
what a word is.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.keys import MICROS_PER_HOUR, utc_date, window_start
from keyfold.functions.text import tokens
from keyfold.operators import words as W
from keyfold.sinks import write_and_read
from keyfold.sources.tables import read_text_lines

# DuckDB tokens of text_lines.  DuckDB maps a dotted capital I to a plain
# 'i'; Unicode case mapping gives 'i' plus a combining dot, which then splits
# off -- the replace() makes DuckDB follow the Unicode rule.
TOKENS_SQL = """
WITH arr AS (
  SELECT line_id, source_id, received_at,
         list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i' || chr(775))),
                                           '[^A-Za-z0-9_]+'), lambda w: w <> '') AS words
  FROM text_lines
)
SELECT line_id, source_id, received_at, unnest(words) AS word,
       CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos
FROM arr
"""

WORD_COUNT_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT line_id, pos, word AS token FROM toks
"""

WORD_COUNT_PER_SOURCE_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT source_id, word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY source_id, word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT line_id, pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS BIGINT) AS count
FROM toks
"""

RUNNING_WORD_COUNT_PER_SOURCE_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT line_id, pos, source_id, word,
       CAST(row_number() OVER (PARTITION BY source_id, word
                               ORDER BY received_at, line_id, pos) AS BIGINT) AS count
FROM toks
"""

SOURCE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_SOURCE_SQL}),
w AS (
  SELECT source_id, word, count, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS sources,
         (SELECT count(DISTINCT source_id) FROM c) AS total FROM c
),
s AS (SELECT *, round(count * ln(total / sources), 6) AS score FROM w)
SELECT source_id, CAST(row_number() OVER (PARTITION BY source_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, sources, score
FROM s WHERE score > 0
QUALIFY rank <= 10
"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH toks AS ({TOKENS_SQL})
SELECT time_bucket(INTERVAL 1 hour, received_at AT TIME ZONE 'UTC') AS window_start, word,
       CAST(count(*) AS BIGINT) AS count
FROM toks GROUP BY 1, 2
"""

TOP_WORDS_PER_DAY_SQL = f"""
WITH toks AS ({TOKENS_SQL}),
counts AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, word, CAST(count(*) AS BIGINT) AS count
  FROM toks GROUP BY 1, 2
),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

DISTINCT_WORDS_PER_HOUR_SQL = f"""
WITH toks AS ({TOKENS_SQL}),
lines AS (
  SELECT time_bucket(INTERVAL 1 hour, received_at AT TIME ZONE 'UTC') AS window_start,
         CAST(count(*) AS BIGINT) AS lines
  FROM text_lines GROUP BY 1
),
words AS (
  SELECT time_bucket(INTERVAL 1 hour, received_at AT TIME ZONE 'UTC') AS window_start,
         CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
  FROM toks GROUP BY 1
)
SELECT l.window_start, l.lines, coalesce(w.tokens, 0) AS tokens,
       coalesce(w.distinct_words, 0) AS distinct_words
FROM lines l LEFT JOIN words w USING (window_start)
"""


def _token_rows(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    lines = read_text_lines(spark, data_dir)
    return W.tokenize(lines, keep=keep, token_col="word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word histogram over every text line: ``word, count``."""
    return W.histogram(_token_rows(spark, data_dir, keep=[]))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position: ``line_id, pos, token``."""
    lines = read_text_lines(spark, data_dir)
    return W.tokenize(lines, keep=["line_id"], token_col="token")


def word_count_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word histogram per line source: ``source_id, word, count``."""
    return W.histogram(_token_rows(spark, data_dir, keep=["source_id"]), by=["source_id"])


def source_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each source apart: frequent there and used by few other sources.

    A word's weight is its count times the logarithm of how many times more
    sources there are than use it.  Ranking drops all but the first ``k`` rows of a
    source in every task before it moves any.
    """
    counts = W.histogram(_token_rows(spark, data_dir, keep=["source_id"]), by=["source_id"])
    used = counts.groupBy("word").agg(F.count("*").alias("sources"))
    total = counts.agg(F.countDistinct("source_id").alias("total"))
    score = F.round(F.col("count") * F.log(F.col("total") / F.col("sources")), 6)
    weighted = counts.join(used, "word").join(F.broadcast(total)).withColumn("score", score).filter("score > 0")
    rank = F.row_number().over(Window.partitionBy("source_id").orderBy(F.desc("score"), "word"))
    return weighted.withColumn("rank", rank).filter(F.col("rank") <= k).select("source_id", "rank", "word", "count", "sources", "score")


def running_word_count(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Every token with its word's count so far in line arrival order.

    Order is ``received_at, line_id, pos``.  A frequent word is
    split over many partitions, so no word lands in one task.
    """
    toks = _token_rows(spark, data_dir, keep=["line_id", "received_at"])
    out = W.running_count(toks, ["word"], ["received_at", "line_id", "pos"], **scan_opts)
    return out.select("line_id", "pos", "word", "count")


def running_word_count_per_source(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Running word counts where every line source is its own stream."""
    toks = _token_rows(spark, data_dir, keep=["line_id", "source_id", "received_at"])
    out = W.running_count(toks, ["source_id", "word"], ["received_at", "line_id", "pos"], **scan_opts)
    return out.select("line_id", "pos", "source_id", "word", "count")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per one-hour tumbling window of line arrival time."""
    toks = _token_rows(spark, data_dir, keep=["received_at"])
    toks = toks.withColumn("window_start", window_start("received_at", MICROS_PER_HOUR))
    return W.histogram(toks, by=["window_start"])


def top_words_per_day(spark: SparkSession, data_dir: str, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent words of each UTC day (ties by word).

    Counts per (day, word) come from a partial aggregate.  Ranking is two-
    stage so no task ranks a whole day's vocabulary: the top ``k`` of each
    (day, word-hash bucket), then the top ``k`` of those at most
    ``k * buckets`` candidates per day -- the day's top ``k`` are always among
    them.
    """
    toks = _token_rows(spark, data_dir, keep=["received_at"])
    counts = W.histogram(toks.withColumn("day", utc_date("received_at")).drop("received_at"),
                         by=["day"])
    by_count = [F.col("count").desc(), F.col("word")]
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets))
    local = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_b").orderBy(*by_count)))
             .filter(F.col("_r") <= k))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*by_count))
    return (local.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("day", "rank", "word", "count"))


def distinct_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens and exact distinct words per one-hour window of arrivals.

    Distinct words are counted as (window, word) groups first -- a partial
    aggregate -- and then counted per window, so no window's vocabulary is
    ever gathered into one set.
    """
    # explode_outer keeps lines without tokens as one row with a null word;
    # pos 0 (or null) marks the first row of each line, which counts lines.
    rows = read_text_lines(spark, data_dir).select(
        window_start("received_at", MICROS_PER_HOUR).alias("window_start"),
        F.posexplode_outer(tokens("text")).alias("pos", "word"))
    per_word = rows.groupBy("window_start", "word").agg(
        F.count("pos").alias("n"),
        F.sum(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1).otherwise(0)).alias("line_starts"))
    return per_word.groupBy("window_start").agg(
        F.sum("line_starts").cast("long").alias("lines"),
        F.sum("n").cast("long").alias("tokens"),
        F.count("word").alias("distinct_words"),
    )


# Pairs seen this often by chance alone are left out, and so are those below the score.
CHANCE_COUNT = 5
PHRASE_SCORE = 100

WORD_PHRASES_SQL = f"""
WITH t AS ({TOKENS_SQL}),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word),
p AS (
  SELECT a.word, b.word AS next_word, count(*) AS count
  FROM t a JOIN t b ON a.line_id = b.line_id AND b.pos = a.pos + 1 GROUP BY ALL
),
s AS (
  SELECT p.word, next_word, CAST(p.count AS BIGINT) AS count, CAST(a.n AS BIGINT) AS word_count, CAST(b.n AS BIGINT) AS next_count,
         (p.count - {CHANCE_COUNT}) * CAST((SELECT count(*) FROM t) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS score
  FROM p JOIN c a ON a.word = p.word JOIN c b ON b.word = next_word
)
SELECT * FROM s WHERE score > {PHRASE_SCORE}
"""


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of words that follow each other far more often than their own frequencies explain."""
    words = read_text_lines(spark, data_dir).select(tokens("text").alias("words"))
    counts = write_and_read(spark, W.histogram(words.select(F.explode("words").alias("word"))), "word_counts")
    total = counts.agg(F.sum("count").cast("double")).first()[0] or 0.0
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    following = F.arrays_zip(F.slice("words", F.lit(1), pairs).alias("word"), F.slice("words", F.lit(2), pairs).alias("next_word"))
    often = (words.select(F.inline(following)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
             .filter(F.col("count") > CHANCE_COUNT))
    score = (F.col("count") - CHANCE_COUNT) * F.lit(total) / (F.col("word_count").cast("double") * F.col("next_count"))
    return (often.join(counts.select("word", F.col("count").alias("word_count")), "word")
            .join(counts.select(F.col("word").alias("next_word"), F.col("count").alias("next_count")), "next_word")
            .select("word", "next_word", "count", "word_count", "next_count", score.alias("score")).filter(F.col("score") > PHRASE_SCORE))
