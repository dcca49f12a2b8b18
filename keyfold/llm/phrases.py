"""Fixed phrases: words that occur together far more often than apart.

Documents are indexed in shards.  A shard's words become numbers, and their
order of suffixes gives a Burrows-Wheeler transform.  All occurrences of a phrase
are one interval of that order, and the transform names the word before each, so
one step extends all phrases of a shard by every word that precedes them, with
counts.  A phrase that extends another to the left is also the extension of its
own beginning to the right, so these steps find the extensions of both sides.
Counts are summed across shards.

A phrase is never more frequent than its parts.  So a first pass counts words, a
second pairs of frequent words, and a third goes on from frequent pairs only.
Bitmaps of fixed size tell the frequent ones; what they let through by chance is
dropped when counts are summed.  Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.hashing import mix, text_slices
from keyfold.llm.terms import Runs, id_filter, in_filter, pooled, text_runs
from keyfold.sinks import write_and_read

LONGEST_PHRASE = 4
LEAST_COUNT = 30
#: Per cent of a phrase's occurrences within one longer phrase at which the longer one replaces it.
COVERED_PERCENT = 80
TOP_PHRASES = 2000
#: A shard is indexed once it has this many words.
SHARD_WORDS = 1 << 18
SCORE_UNIT = 2_000_000
UNDETERMINED = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False


_WORDS = ["w1", "w2", "w3", "w4"]


def _word_ids(batch: pa.RecordBatch) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The words of texts, an id for each word of a language, and whether a word begins a piece."""
    runs = text_runs(batch.column(1), _WORD_BYTES)
    langs = batch.column(0).dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()]
    by_row = np.array(names, np.uint64)[langs.indices.to_numpy()]
    ids = mix(runs.hashes ^ by_row[runs.rows])
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[runs.letters])])[runs.starts]
    first = np.ones(len(ids), bool)
    first[1:] = (runs.rows[1:] != runs.rows[:-1]) | (breaks[1:] != breaks[:-1])
    return runs, ids, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by language, and those of all words in a row without a word."""
    def tables() -> Iterator[pa.Table]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                runs, ids, _ = _word_ids(part)
                found, first, times = np.unique(ids, return_index=True, return_counts=True)
                names = ["lang", "id", "word", "n"]
                yield pa.table([part.column(0).take(runs.rows[first]), pa.array(found.view(np.int64)), runs.strings(first),
                                pa.array(times, pa.int64())], names=names)
                yield pa.table([part.column(0), pa.array(np.zeros(len(part), np.int64)), pa.nulls(len(part), pa.large_string()),
                                pa.array(np.bincount(runs.rows, minlength=len(part)))], names=names)

    return pooled(tables(), ["lang", "id", "word"])


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + mix(right))


class ShardIndex:
    """The transform of a text of word numbers, in which 0 parts the pieces and comes last.

    Suffixes are ordered by their first three words, which finds phrases of up to four.
    """

    def __init__(self, text: np.ndarray):
        n, padded, width = len(text), np.concatenate([text, [0, 0]]), int(text.max()).bit_length()
        key, used = text, width
        for ahead in (1, 2):
            if used + width > 63:
                key, used = np.unique(key, return_inverse=True)[1], n.bit_length()
            key, used = key << width | padded[ahead:n + ahead], used + width
        order = np.argsort(key, kind="stable")
        self.first = text[order]
        self.before = text[order - 1]
        #: where the suffix that begins one word earlier lies
        self.earlier = np.empty(n, np.int64)
        self.earlier[np.argsort(self.before, kind="stable")] = np.arange(n)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All single words: ``(phrases, first row, rows)``."""
        words, low, size = np.unique(self.first, return_index=True, return_counts=True)
        return words[words > 0, None], low[words > 0], size[words > 0]

    def extended(self, phrases: np.ndarray, low: np.ndarray, size: np.ndarray, follows=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases that are one word longer to the left; ``follows(left, right)`` limits the words that may meet."""
        owner = np.repeat(np.arange(len(low)), size)
        rows = np.arange(len(owner)) + np.repeat(low - np.cumsum(size) + size, size)
        keep = np.flatnonzero(self.before[rows])
        if follows is not None:
            keep = keep[follows(self.before[rows[keep]], phrases[owner[keep], 0])]
        owner, rows = owner[keep], rows[keep]
        words = self.before[rows]
        _, at, times = np.unique(owner * (self.first[-1] + 1) + words, return_index=True, return_counts=True)
        return np.column_stack([words[at], phrases[owner[at]]]), self.earlier[rows[at]], times


def shard_phrases(ids: np.ndarray, first: np.ndarray, frequent: np.ndarray, pairs: np.ndarray | None) -> Iterator[pa.Table]:
    """Counts of all pairs of frequent words or, given the frequent ``pairs``, of all phrases of three and four made of them."""
    known = in_filter(frequent, ids)
    names, numbers = np.unique(ids[known], return_inverse=True)
    numbered = np.zeros(len(ids), np.int64)
    numbered[known] = numbers + 1
    text = np.zeros(len(ids) + int(first.sum()) + 1, np.int64)
    text[np.arange(len(ids)) + np.cumsum(first)] = numbered
    text = text[np.concatenate([[True], (text[1:] > 0) | (text[:-1] > 0)])]  # one 0 parts as well as many
    index = ShardIndex(text)

    def follows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return in_filter(pairs, pair_ids(names[left - 1], names[right - 1]))

    found = index.words()
    for length in range(2, 3 if pairs is None else LONGEST_PHRASE + 1):
        found = index.extended(*found, None if pairs is None else follows)
        phrases, _, times = found
        if pairs is None or length > 2:
            columns = [names[phrases[:, i] - 1] if i < length else np.zeros(len(phrases), np.uint64) for i in range(LONGEST_PHRASE)]
            yield pa.table([pa.array(c.view(np.int64)) for c in (*columns, times)], names=[*_WORDS, "n"])


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(pair_ids(left, right).view(np.int64))], names=["id"])


def _counted(rows: DataFrame, least: int, frequent: Broadcast, pairs: Broadcast | None = None) -> DataFrame:
    """Phrases with at least ``least`` occurrences in all shards together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def indexed() -> Iterator[pa.RecordBatch]:
            ids, first = map(np.concatenate, zip(*waiting))
            waiting.clear()
            for table in shard_phrases(ids, first, frequent.value, pairs and pairs.value):
                yield from table.to_batches(max_chunksize=1 << 16)

        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                waiting.append(_word_ids(batch.slice(start, end - start))[1:])
                if sum(len(ids) for ids, _ in waiting) >= SHARD_WORDS:
                    yield from indexed()
        if waiting:
            yield from indexed()

    counts = rows.mapInArrow(run, ", ".join(f"{c} long" for c in (*_WORDS, "n")))
    counts = counts.groupBy(*_WORDS).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return write_and_read(rows.sparkSession, counts, "phrases")


def fixed_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                  covered_percent: int = COVERED_PERCENT, top: int = TOP_PHRASES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score, before, after)``: the ``top`` phrases of each language.

    A phrase is two to four words of one piece of text with ``a >= least``
    occurrences.  Cut in two, its parts occur ``l`` and ``r`` times; the cut with
    the lowest ``score = floor(2000000 * a / (l + r))`` counts, the first of equal
    ones.  ``n`` is the number of words of the language.  ``before`` and ``after``
    are the occurrences of the most frequent longer phrase that adds a word on that
    side, 0 if none has ``least``.  A phrase goes if such a longer one has
    ``covered_percent`` of its occurrences.  Equal scores rank by ``a``, then phrase.

    Words are runs without spaces and tabs, with A-Z lower-cased; ``.,;:!?`` and
    line breaks end a piece.  A null text is empty, a null language ``und``.
    Repeated rows count each; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast  # bitmaps of fixed size only
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNDETERMINED)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = (rows.mapInArrow(_count_words, "lang string, id long, word string, n long").groupBy("lang", "id", "word")
             .agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.col("word").isNull()))
    words = write_and_read(spark, words, "words")
    langs = words.filter("word IS NULL").select("lang", F.col("n").alias("words"))
    words = words.filter((F.col("n") >= least) & F.col("word").isNotNull())

    frequent = share(id_filter(words))
    pairs = _counted(rows, least, frequent)
    longer = _counted(rows, least, frequent, share(id_filter(pairs.select("w1", "w2").mapInArrow(_identified, "id long"))))
    phrases = pairs.unionByName(longer).select(F.filter(F.array(*_WORDS), lambda w: w != 0).alias("w"), F.col("n").alias("a"))
    size = F.size("w")

    parts = words.select(F.array("id").alias("w"), F.col("n").alias("a")).unionByName(phrases)
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.call_function("div", wide("a") * F.lit(SCORE_UNIT).cast("decimal(10,0)"), wide("l") + wide("r")).alias("score")
    cuts = (phrases.select("w", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("w", "a", "k", F.slice("w", F.lit(1), F.col("k")).alias("left"), F.slice("w", F.col("k") + 1, size - F.col("k")).alias("right"))
            .join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right"))
    scored = cuts.groupBy("w", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("w", "a", "cut.score", "cut.l", "cut.r")

    inner = phrases.filter(size > 2).select("a", F.explode(F.array(
        F.struct(F.slice("w", F.lit(2), size - 1).alias("w"), F.lit("before").alias("side")),
        F.struct(F.slice("w", F.lit(1), size - 1).alias("w"), F.lit("after").alias("side")))).alias("of"))
    sides = inner.groupBy("of.w").agg(*[F.max(F.when(F.col("of.side") == s, F.col("a"))).alias(s) for s in ("before", "after")])
    left = (scored.join(sides, "w", "left").fillna(0, ["before", "after"])
            .filter(100 * F.greatest("before", "after") < covered_percent * F.col("a")))

    named = left.join(words.select(F.col("id").alias("first_id"), "lang"), left["w"][0] == F.col("first_id")).drop("first_id")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    reached = named.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top).drop("place")
    spelled = (reached.select("*", F.posexplode("w").alias("pos", "id")).join(words.select("id", "word"), "id")
               .groupBy(*reached.columns).agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("spelling"))
               .withColumn("phrase", F.array_join("spelling.word", " ")))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return (ranked.filter(F.col("rank") <= top).join(langs, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score", "before", "after"))
