"""Benchmark passages inside documents, found by shared character q-grams.

A passage of ``m`` characters that a document repeats with at most ``k`` edits
shares at least ``m - q + 1 - k q`` q-grams with it, and they lie within ``k``
neighbouring diagonals.  Shared q-grams are counted in overlapping bands of
diagonals; only bands that reach the bound are verified, by an alignment that
stays within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.hashing import text_bytes, text_slices

Q = 8
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.08
#: Passages are searched in blocks of about this many bytes, one pass over the documents each.
BLOCK_BYTES = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_KEPT = np.zeros(256, bool)
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_TABLE_BITS = 22


def _qgrams(letters: np.ndarray) -> np.ndarray:
    """Every run of :data:`Q` bytes as one 64-bit number."""
    if len(letters) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(letters) - Q + 1, "<u8", np.ascontiguousarray(letters), strides=(1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def aligned(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``passage`` into a stretch of ``text``: ``(edits, start, end)``, or None.

    The alignment may start and end anywhere in ``text``, which is hardly longer
    than the passage, so every diagonal of the table is within the band.
    """
    n = len(text)
    steps = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), steps.copy()
    for i, c in enumerate(passage, 1):
        both = np.empty(n + 1, np.int64)
        both[0] = i
        origin = start.copy()
        diagonal = cost[:-1] + (text != c)
        both[1:] = np.minimum(diagonal, cost[1:] + 1)
        origin[1:] = np.where(diagonal <= cost[1:] + 1, start[:-1], start[1:])
        lowest = np.minimum.accumulate(both - steps)
        source = np.maximum.accumulate(np.where(both - steps == lowest, steps, 0))
        cost, start = lowest + steps, origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, items: list[tuple[object, str]], edit_rate: float):
        self.ids, self.letters, self.budgets, self.bounds = [], [], [], []
        grams, owners, places = [], [], []
        for item, text in items:
            raw = np.frombuffer(text.encode(), np.uint8)
            letters = _FOLD[raw[_KEPT[raw]]]
            found = _qgrams(letters)
            if not len(found):
                continue
            budget = min(int(edit_rate * len(letters)), (len(found) - 1) // Q)
            grams.append(found)
            owners.append(np.full(len(found), len(self.ids)))
            places.append(np.arange(len(found)))
            self.ids.append(item)
            self.letters.append(letters)
            self.budgets.append(budget)
            self.bounds.append(len(found) - budget * Q)
        flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.owners = np.concatenate(owners)[order] if grams else np.zeros(0, np.int64)
        self.places = np.concatenate(places)[order] if grams else np.zeros(0, np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[_slot(self.grams)] = True
        self.budget_of, self.bound_of = np.array(self.budgets, np.int64), np.array(self.bounds, np.int64)

    def search(self, letters: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """``(row, passage, start, end, edits)`` in the letters of many texts laid end to end."""
        grams = _qgrams(letters)
        at = np.flatnonzero(self.table[_slot(grams)])
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        times = last - first
        at = np.repeat(at, times)
        if not len(at):
            return []
        entry = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(len(at))
        owner, diagonal = self.owners[entry], at - self.places[entry]
        width = self.budget_of[owner] + 1
        found: set[tuple[int, int]] = set()
        for shift in (0, 1):  # bands of twice the width, each half over its neighbour: one holds any run of diagonals
            band = (diagonal + shift * width + (1 << 30)) // (2 * width)
            key = (owner << 40) | band
            order = np.sort(key)
            starts = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1]]))
            counts = np.diff(np.append(starts, len(order)))
            owners = order[starts] >> 40
            for i in np.flatnonzero(counts >= self.bound_of[owners]).tolist():
                o = int(owners[i])
                wide = int(self.budget_of[o]) + 1
                found.add((o, (int(order[starts[i]]) & (1 << 40) - 1) * 2 * wide - shift * wide - (1 << 30)))
        out = []
        for o, low in sorted(found):
            size, budget = len(self.letters[o]), self.budgets[o]
            middle = min(max(low + budget + size // 2, 0), len(letters) - 1)
            row = int(np.searchsorted(offsets, middle, "right")) - 1
            for r in {row - 1, row, row + 1}:  # a passage at a text's edge may have its middle guess in the next one
                if 0 <= r < len(offsets) - 1:
                    a = max(low - budget, int(offsets[r]))
                    b = min(low + 3 * budget + 2 + size, int(offsets[r + 1]))
                    hit = aligned(self.letters[o], letters[a:b], budget) if b - a >= size - budget else None
                    if hit and hit[0] <= budget:
                        out.append((r, o, a + hit[1], a + hit[2], hit[0]))
        best: list[tuple[int, int, int, int, int]] = []
        for hit in sorted(set(out), key=lambda h: (h[0], h[1], h[2], h[4])):
            if best and best[-1][:2] == hit[:2] and hit[2] < best[-1][3]:
                best[-1] = min(best[-1], hit, key=lambda h: h[4])
            else:
                best.append(hit)
        return best


def find_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """``(id, item, start, end, edits)`` for every place where a document repeats a passage.

    Only letters and digits are compared, A-Z lower-cased, so spacing and
    punctuation do not hide a passage; ``start`` and ``end`` are character
    offsets in the document.  A passage may differ by ``edit_rate`` edits for
    each of its bytes, and short ones by fewer, down to none.  Passages under
    eight letters and null texts match nothing.  Repeated rows are reported
    each.  ``passages`` is read in blocks of bounded size, and each block is
    compared with all documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = passages.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, start long, end long, edits long"

    def searched(items: list[tuple[object, str]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(items, edit_rate))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = index.value
            for batch in batches:
                columns: list[list] = [[] for _ in range(5)]
                for a, b in text_slices(batch.column(1)):
                    raw, offsets = text_bytes(batch.column(1).slice(a, b - a))
                    kept = np.flatnonzero(_KEPT[raw])
                    edges = np.searchsorted(kept, offsets)
                    for r, o, start, end, edits in block.search(_FOLD[raw[kept]], edges):
                        text = raw[offsets[r]:offsets[r + 1]]
                        first, last = kept[start] - offsets[r], kept[end - 1] + 1 - offsets[r]
                        chars = [int(((text[:x] & 0xC0) != 0x80).sum()) for x in (first, last)]
                        for column, value in zip(columns, (batch.column(0)[a + r].as_py(), block.ids[o], *chars, edits)):
                            column.append(value)
                kinds = [batch.column(0).type, None, pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(c, k) if k else pa.array(c, item_kind) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=[id_col, item_col, "start", "end", "edits"])

        return rows.mapInArrow(run, schema)

    item_kind = passages.select(item_col).limit(0).toArrow().schema.field(0).type
    results, block, size = [], [], 0
    for r in passages.select(F.col(item_col).alias("i"), F.col(item_text_col).alias("t")).filter("t IS NOT NULL").distinct().toLocalIterator():
        block.append((r.i, r.t))
        size += len(r.t)
        if size >= BLOCK_BYTES:
            results.append(searched(block))
            block, size = [], 0
    if block or not results:
        results.append(searched(block))
    return reduce(DataFrame.unionByName, results)
