"""Vectorised hashing of the words of whole columns of text.

All words of an Arrow column are hashed together with running polynomial sums
over its bytes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers: multiply and shift until every bit depends on every other."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            with np.errstate(over="ignore"):
                for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                    powers = np.full(size, base, np.uint64)
                    powers[0] = 1
                    setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


_POWERS = _Powers()


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums ``s`` with which :func:`window_hash` tells the hash of any stretch of ``data``."""
    up, _ = _POWERS.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=out[1:])
    return out


def window_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches ``[start, end)``, equal for equal bytes."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about :data:`SLICE_BYTES` each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows (null: empty) end to end, and the offsets of the rows."""
    flat = pc.fill_null(column, "").cast(pa.large_binary())
    flat = pa.concat_arrays([flat])
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of the rows among them.

    Words are runs without ASCII white space, with A-Z lower-cased.
    """
    raw, offsets = text_bytes(column)
    letters = _LOWER[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = ~_BLANK[letters]
    fresh = np.zeros(len(raw) + 1, bool)  # first byte of a row: a word never crosses rows
    fresh[offsets[:-1]] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | fresh))
    ends = np.flatnonzero(before & (~inside | fresh))
    hashes = window_hash(running_sums(letters), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each row.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    words, offsets = word_hashes(column)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    weights = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(len(words), np.uint64)
    for i, weight in enumerate(weights):
        whole += padded[i:i + len(words)] * weight
    whole = mix(whole)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            x = np.sort(whole[a:b - size + 1])
            out.append(x[np.concatenate([[True], x[1:] != x[:-1]])])
        elif b > a:
            out.append(mix(np.array([(words[a:b] * weights[:b - a]).sum()], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
