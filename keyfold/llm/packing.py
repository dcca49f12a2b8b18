"""Packing of tokenized documents into training sequences of one length.

Documents are dealt at random into groups of bounded size, and each group is
packed by first-fit decreasing: the longest piece goes to the first sequence
that has room, found in a tournament tree of free capacities.  The gaps that
remain are then filled by cutting pieces of the emptiest sequences, so every
sequence is full, and what a task has left at its end becomes sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm.tokens import LONGEST_REMEMBERED, REMEMBERED_WORDS, read_vocabulary, split_words

# A task has one core; the library would start threads for every core of the machine.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SEQUENCE_TOKENS = 4096
#: A group is packed once its documents hold this many tokens.
GROUP_TOKENS = 1 << 21
#: Marks that form a token piece of their own after letters: ASCII ones that begin no contraction or special token.
MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids by the vocabulary's own library, remembered for each word."""

    def __init__(self, vocabulary_json: str):
        self.library = Tokenizer.from_str(vocabulary_json)
        vocab = self.library.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocab.values()) < 1 << 16 else "<u4")
        self.closing = np.zeros(max(vocab.values()) + 1, bool)
        self.closing[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def _single(self, words: list[str]) -> None:
        for w, e in zip(words, self.library.encode_batch_fast(words, add_special_tokens=False)):
            self.words[w] = np.array(e.ids, self.dtype).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember new words.

        A word of letters and then marks is the tokens of its lower-case stem and
        those of its marks.  Stems are encoded many at a time, and once for all
        their forms.  Other words are encoded as they are; so are those with a
        letter whose lower case is no letter alone, as its rest joins the marks.
        """
        known, forms, lows, marks, others = self.words, [], [], [], []
        for w in words:
            stem = w.rstrip(MARKS)
            low = stem.lower()
            if low.isalpha() and (low.isascii() or "Σ" not in stem):
                if low != w:
                    forms.append(w)
                    marks.append(w[len(stem):])
                lows.append(low)
            else:
                others.append(w)
        stems = [low for low in set(lows) if low not in known]
        for i in range(0, len(stems), 1000):
            part = stems[i:i + 1000]
            ids = np.array(self.library.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids)
            cuts = (np.flatnonzero(self.closing[ids]) + 1) * self.dtype.itemsize
            if len(cuts) == len(part):  # each stem is one piece, and only its last token closes a word
                raw = ids.astype(self.dtype).tobytes()
                known.update(zip(part, (raw[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist()))))
            else:
                self._single(part)
        known[""] = b""
        self._single([mark for mark in set(marks) if mark not in known] + others)
        for w, mark in zip(forms, marks):
            known[w] = known[w.rstrip(MARKS).lower()] + known[mark]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes of :attr:`dtype`; new words of all texts are encoded together."""
        split = [split_words(t) for t in texts]
        words = set().union(*split)
        missing = [w for w in words if w not in self.words]
        if len(self.words) + len(missing) > REMEMBERED_WORDS:
            self.words.clear()
            missing = [*words]
        long = {w for w in missing if len(w) > LONGEST_REMEMBERED}
        self._learn([w for w in missing if w not in long] if long else missing)
        once = {w: np.array(self.library.encode(w, add_special_tokens=False).ids, self.dtype).tobytes() for w in long}
        for found in split:
            yield b"".join([once[w] if w in once else self.words[w] for w in found] if once else map(self.words.__getitem__, found))


@lru_cache(maxsize=2)
def _encoder(vocabulary_json: str) -> WordEncoder:
    return WordEncoder(vocabulary_json)


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple["Piece", "Piece"]:
        return (self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:]))


class CapacityTree:
    """Free room of bins in a binary tournament: each node holds the larger of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it; return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bin_no = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_no


def pack_group(pieces: list[Piece], length: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``length`` ids, and the pieces (fewer ids than that) left over."""
    full, rest = [], []
    for p in pieces:
        while len(p.ids) >= length:
            head, p = p.cut(length)
            full.append([head])
        if len(p.ids):
            rest.append(p)
    rest.sort(key=lambda p: -len(p.ids))
    tree = CapacityTree(len(rest), length)
    bins: list[list[Piece]] = [[] for _ in rest]
    for p in rest:
        bins[tree.take(len(p.ids))].append(p)
    room = {i: length - sum(len(p.ids) for p in b) for i, b in enumerate(bins) if b}
    full += [bins[i] for i, free in room.items() if not free]
    open_bins = [bins[i] for i in sorted(room, key=lambda i: room[i]) if room[i]]
    while len(open_bins) > 1:
        target = open_bins.pop(0)
        free = length - sum(len(p.ids) for p in target)
        while free and open_bins:
            donor = open_bins[-1]
            p = donor.pop()
            if len(p.ids) > free:
                head, tail = p.cut(free)
                donor.append(tail)
                p = head
            target.append(p)
            free -= len(p.ids)
            if not donor:
                open_bins.pop()
        if free:
            return full, target
        full.append(target)
    return full, open_bins[0] if open_bins else []


def split_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces, cut into sequences whose lengths are the binary digits of their total."""
    out, pieces = [], pieces[::-1]
    total = sum(len(p.ids) for p in pieces)
    for bit in reversed(range(total.bit_length())):
        free, sequence = total & 1 << bit, []
        while free:
            p = pieces.pop()
            if len(p.ids) > free:
                p, tail = p.cut(free)
                pieces.append(tail)
            sequence.append(p)
            free -= len(p.ids)
        if sequence:
            out.append(sequence)
    return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS, partitions: int | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts, and its place in a sequence.

    Each document is its token ids and then ``end_id``; every id lies in exactly
    one piece, and the pieces of a sequence lie side by side from offset 0.
    ``partitions`` (default: the session's shuffle partitions) is the number of
    parts the documents are dealt into.  ``with_ids`` adds the piece's ids.
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit numbers.

    Null and empty texts are documents of the end id alone.  Repeated rows are
    packed each.  An empty table gives no rows; other columns are ignored.
    """
    spec = read_vocabulary(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    parts = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    longs = ", ".join(f"{n} long" for n in names[1:7])
    end = np.array([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        tail = end.astype(encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = pa.array([ids + tail for ids in encoder.encode(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = _encoder(spec).dtype
        number = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []
        tokens = 0

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in names]
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    wide = p.ids.astype("<u4")
                    row = (p.doc, p.start, len(wide), zlib.crc32(wide.tobytes()), p.doc_tokens, number, offset, wide)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += len(wide)
                number += 1
            kinds = [id_kind, *[pa.int64()] * 6, pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        id_kind = None
        for batch in batches:
            id_kind = batch.column(0).type
            for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(raw.as_buffer(), dtype)
                waiting.append(Piece(doc, 0, ids, len(ids)))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    sequences, waiting = pack_group(waiting, length)
                    tokens = sum(len(p.ids) for p in waiting)
                    yield rows(sequences)
        if waiting:
            sequences, waiting = pack_group(waiting, length)
            yield rows(sequences + split_powers(waiting))

    encoded = docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, ids binary")
    dealt = encoded.repartition(parts, F.xxhash64(id_col)).sortWithinPartitions(
        F.xxhash64(id_col, F.lit("order")), id_col, F.crc32("ids"))
    return dealt.mapInArrow(pack, f"`{id_col}` {id_type}, {longs}" + ", ids array<int>" * with_ids)
