"""Runs of characters in whole columns of text, found and counted without a Python object for each."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.hashing import running_sums, text_bytes, window_hash

#: Rows that a task counts together before it hands them on.
POOLED_ROWS = 1 << 19
#: Bits of a filter made by :func:`id_filter`: 8 MB, whatever the number of ids.
FILTER_BITS = 1 << 26
_PAGE_BITS = 1 << 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Runs(NamedTuple):
    """Runs of bytes in order: where they lie in ``letters`` (A-Z lower-cased), their rows and their hashes."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen runs as text."""
        starts, sizes = self.starts[which], self.ends[which] - self.starts[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = self.letters[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def text_runs(column: pa.Array, inside: np.ndarray) -> Runs:
    """All longest runs of bytes for which ``inside`` is true; none crosses rows.  Null texts have none."""
    raw, offsets = text_bytes(column)
    letters = _LOWER[raw]
    within = np.zeros(len(raw) + 1, bool)
    within[:-1] = inside[letters]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets[:-1]] = True
    before = np.concatenate([[False], within[:-1]])
    starts = np.flatnonzero(within & (~before | fresh))
    ends = np.flatnonzero(before & (~within | fresh))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Runs(letters, starts, ends, rows, window_hash(running_sums(letters), starts, ends))


def pooled(tables: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows with equal ``keys`` added up over many tables; at most about :data:`POOLED_ROWS` are held."""
    waiting: list[pa.Table] = []
    rows = 0

    def added() -> pa.Table:
        table = pa.concat_tables(waiting)
        values = [c for c in table.column_names if c not in keys]
        out = table.group_by(keys, use_threads=False).aggregate([(v, "sum") for v in values])
        return out.select([*keys, *(f"{v}_sum" for v in values)]).rename_columns([*keys, *values])

    for table in tables:
        waiting.append(table)
        rows += table.num_rows
        if rows >= POOLED_ROWS:
            waiting = [added()]
            rows = waiting[0].num_rows
            if rows >= POOLED_ROWS // 2:  # mostly new keys: adding up helps no more
                yield from waiting[0].to_batches(max_chunksize=1 << 16)
                waiting, rows = [], 0
    if waiting:
        yield from added().to_batches(max_chunksize=1 << 16)


def filter_bit(ids: np.ndarray) -> np.ndarray:
    """The bit of each 64-bit id in a filter."""
    return (ids.view(np.uint64) >> np.uint64(20)) & np.uint64(FILTER_BITS - 1)


def id_filter(ids: DataFrame, column: str = "id") -> np.ndarray:
    """A bitmap of fixed size that holds the bit of every id; others are held by chance, the more the fuller it is."""
    bit: Column = F.shiftrightunsigned(column, 20).bitwiseAND(F.lit(FILTER_BITS - 1))
    pages = (ids.select(F.floor(bit / _PAGE_BITS).alias("page"), (bit % _PAGE_BITS).alias("bit")).groupBy("page")
             .agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in pages.toLocalIterator():
        at = r.page * _PAGE_BITS // 8
        out[at:at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def in_filter(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = filter_bit(ids)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
