"""Removal of byte passages that occur more than once in a corpus.

Every 200-byte window is filed under the smallest hash among the 50-byte grams
inside it, so equal windows have equal anchors wherever they stand.  Neighbouring
windows mostly share their anchor and are handled as one run.  An anchor that
occurs once settles all its windows; a run that occurs twice is repeated as a
whole.  Only runs that share an anchor but differ, at the edges of a repeated
passage, have their windows counted one by one.  These are counted by their own
hashes, so a phrase that many texts continue differently burdens no single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.groups import keep_wanted
from keyfold.llm.hashing import running_sums, text_bytes, text_slices, window_hash
from keyfold.sinks import write_and_read

WINDOW = 200
GRAM = 50


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(raw: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, anchor, content)`` of all runs in texts laid end to end.

    ``start`` is the run's first byte within all texts; ``content`` hashes its
    bytes, from the first window's start to the last one's end.
    """
    if len(raw) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = running_sums(raw)
    at = np.arange(len(raw) - gram + 1)
    grams = window_hash(sums, at, at + gram)
    anchor = sliding_minimum(grams, window - gram + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = at[:len(anchor)] + window <= offsets[row + 1]
    edge = np.ones(len(anchor) + 1, bool)
    # a window that starts with its anchor ends the run, so a text that repeats itself has many runs
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (grams[:len(anchor) - 1] == anchor[:-1]) | (inside[1:] != inside[:-1]) | (row[1:] != row[:-1])
    edges = np.flatnonzero(edge)
    keep = inside[edges[:-1]]
    starts, ends = edges[:-1][keep], edges[1:][keep]
    return row[starts], starts, ends - starts, anchor[starts], window_hash(sums, starts, ends - 1 + window)


def _runs(texts: DataFrame, window: int, gram: int, with_bytes: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for a, b in text_slices(batch.column(1)):
                raw, offsets = text_bytes(batch.column(1).slice(a, b - a))
                row, start, windows, anchor, content = anchored_runs(raw, offsets, window, gram)
                columns = [anchor.view(np.int64), content.view(np.int64), keys[a + row], start - offsets[row], windows]
                columns = [pa.array(c) for c in columns]
                if with_bytes:
                    data = raw.tobytes()
                    columns.append(pa.array([data[i:j] for i, j in zip(start.tolist(), (start + windows + window - 1).tolist())],
                                            pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "key", "start", "windows", "bytes"][:len(columns)])

    return texts.mapInArrow(run, "anchor long, content long, key long, start long, windows long" + ", bytes binary" * with_bytes)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _windows(runs: DataFrame, window: int) -> DataFrame:
    """``(hash, key, start)`` of every window of ``runs(key, start, bytes)``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts = batch.column("key").to_numpy(), batch.column("start").to_numpy()
            for a, b in text_slices(batch.column("bytes")):
                raw, offsets = text_bytes(batch.column("bytes").slice(a, b - a))
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                at = np.flatnonzero(np.arange(len(raw)) + window <= offsets[row + 1])
                hashes = window_hash(running_sums(raw), at, at + window)
                row = row[at]
                columns = [hashes.view(np.int64), keys[a + row], starts[a + row] + at - offsets[row]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "key", "start"])

    return runs.select("key", "start", "bytes").mapInArrow(hashed, "hash long, key long, start long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, gram: int = GRAM,
                   with_text: bool = False) -> DataFrame:
    """Remove every byte that lies in a ``window``-byte string occurring more than once.

    Texts are UTF-8 bytes, null being empty, and no string crosses texts.  An
    occurrence anywhere else counts, in the same text too and overlapping or
    not, and all occurrences are removed.  Returns ``(id, n_bytes, n_removed,
    n_spans, kept_sha256)``, with the maximal removed stretches as spans and the
    digest of the bytes that stay, joined; ``with_text`` adds these bytes as
    ``kept``.  Texts shorter than a window stay whole.  Repeated rows are copies
    of each other and lose their text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = rows.filter(F.octet_length("text") >= window).select("key", "text")
    runs = write_and_read(spark, _runs(texts, window, gram, False), "runs")
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    shared = write_and_read(spark, keep_wanted(runs, "anchor", shared), "shared_runs")

    contents = shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first"))
    contents = write_and_read(spark, contents, "run_contents")
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    edges = contents.join(mixed, "anchor", "left_semi").select("first.key", "first.start", "anchor")
    edges = write_and_read(spark, edges.withColumn("place", F.xxhash64("key", "start")), "edge_runs")
    candidates = _runs(texts, window, gram, True).withColumn("place", F.xxhash64("key", "start"))
    candidates = keep_wanted(candidates, "place", edges).select("key", "start", "bytes")
    windows = _windows(write_and_read(spark, candidates, "differing_runs"), window)
    again = windows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    again = write_and_read(spark, again, "repeated_windows")
    partly = keep_wanted(windows, "hash", again).select("key", "start", F.lit(1).cast("long").alias("windows"))
    whole = shared.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    spans = (whole.select("key", "start", "windows").unionByName(partly)
             .groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("repeated")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated")):
                raw = text.encode()
                first = end = np.zeros(0, np.int64)
                kept = raw
                if repeated.is_valid:
                    step = np.zeros(len(raw) + 1, np.int32)
                    starts = repeated.values.field("start").to_numpy()
                    np.add.at(step, starts, 1)
                    np.add.at(step, starts + repeated.values.field("windows").to_numpy() + window - 1, -1)
                    gone = np.cumsum(step[:-1]) > 0
                    first, end = _stretches(gone)
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                row = (len(raw), len(raw) - len(kept), len(first), hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            arrays = [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))][:5 + with_text]
            yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:len(arrays)])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (rows.join(spans, "key", "left").select("id", "text", "repeated").mapInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text))
