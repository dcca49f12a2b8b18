"""Exact token counts at every prefix of a text.

A byte-pair tokenizer must normally encode a text again to tell how many tokens
a shorter prefix has.  :class:`PrefixCounter` instead runs a dynamic programme
over the prefixes of each word.  The encoding of a prefix ends in exactly one
token ``t`` that is compatible with the last token of the prefix before ``t``,
so one look-back per position gives the count of every prefix.  Words are
remembered, and a text's table is the running sum over its words.

:func:`count_tokens` returns the totals (and, on request, the whole table as a
binary column); :func:`tokens_before` and :func:`fit_budget` answer counting and
truncation questions from a stored table without encoding anything.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 600_000
#: Longer words are counted each time they occur.
LONGEST_REMEMBERED = 64

_SEPARATOR_CONTROLS = regex.compile("[\x1c-\x1f]")
_BLANKS = regex.compile(r"\p{White_Space}+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON text; it is read once on the driver and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def split_words(text: str) -> list[str]:
    """The runs between Unicode white space; tokens never cross white space."""
    if _SEPARATOR_CONTROLS.search(text):  # str.split also splits at these four, which are no white space
        return [w for w in _BLANKS.split(text) if w]
    return text.split()


def _byte_symbols() -> list[str]:
    """The printable symbol of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 upwards in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Counts of all prefixes under a lower-casing byte-pair vocabulary with word ends."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        #: every beginning of a token: 0, or 1 if it is a token inside a word, plus 2 if it is one at its end
        self.starts: dict[str, int] = {}
        for token in model["vocab"]:
            closes = token.endswith(self.end) and token != self.end
            body = token.removesuffix(self.end) if closes else token
            for i in range(1, len(body)):
                self.starts.setdefault(body[:i], 0)
            self.starts[body] = self.starts.get(body, 0) | 1 + closes
        self.ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i
                      for i, m in enumerate(model["merges"])}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.symbols = _byte_symbols()
        self.adjacent: dict[str, dict[str, int]] = {}  # at most one entry per pair of tokens that met
        self.words: dict[str, bytes | tuple[int, ...]] = {}

    def _merged(self, parts: list[str]) -> list[str]:
        """Byte-pair merging by rank, for strings of at most two tokens."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, token: str, end: str) -> bool:
        """Whether an encoding can hold ``before``, then ``token + end`` (no ``before``: starts a word)."""
        merged = self._merged([*before, *token[:-1], token[-1] + end])
        return merged == ([before, token + end] if before else [token + end])

    def _piece(self, symbols: str) -> list[int]:
        """Token counts of every prefix of one word piece, each taken as a finished word.

        ``last[i]`` is the last token of the unfinished prefix of length ``i``.
        Exactly one token that ends at ``i`` follows its own ``last`` validly,
        with or without the end-of-word mark.
        """
        n, starts = len(symbols), self.starts
        last, opened, closed = [""] * (n + 1), [0] * (n + 1), [0] * (n + 1)
        for j in range(n):
            before, count = last[j], opened[j] + 1
            valid = self.adjacent.get(before)
            if valid is None:
                valid = self.adjacent[before] = {}
            for i in range(j + 1, n + 1):
                token = symbols[j:i]
                kinds = starts.get(token)
                if kinds is None:
                    break
                if not kinds:
                    continue
                fits = valid.get(token)
                if fits is None:
                    fits = valid[token] = (1 * (kinds & 1 and self._fits(before, token, ""))
                                           | 2 * (kinds > 1 and self._fits(before, token, self.end)))
                if fits & 1:
                    last[i], opened[i] = token, count
                if fits & 2:
                    closed[i] = count
        return closed[1:]

    def _plain(self, text: str) -> list[int]:
        """Counts of every prefix of normalized text without white space or special tokens."""
        out, base = [], 0
        for match in self.pieces.finditer(text):
            piece = match[0]
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                # a contraction that is cut short falls apart into a quote and letters
                counts = [1, *(1 + c for c in self._plain(piece[1:-1])), self._piece(piece)[-1]]
            elif piece.isascii() and piece.isprintable():
                counts = self._piece(piece)
            else:
                raw = piece.encode()
                by_byte = self._piece("".join(self.symbols[b] for b in raw))
                counts = [c for i, c in enumerate(by_byte) if i + 1 == len(raw) or raw[i + 1] & 0xC0 != 0x80]
            out += [base + c for c in counts]
            base = out[-1]
        return out

    def _normalized(self, word: str) -> list[int]:
        """As :meth:`_plain`, for raw text: composed, then lower-cased character by character."""
        if word.isascii():
            return self._plain(word.lower())
        if unicodedata.is_normalized("NFC", word):
            parts = [c.lower() for c in word]
            clusters = word
        else:
            clusters = regex.findall(r"\X", word)
            parts = ["".join(c.lower() for c in unicodedata.normalize("NFC", x)) for x in clusters]
        counts = self._plain("".join(parts))
        out, at, before = [], 0, 0
        for cluster, part in zip(clusters, parts):
            at += len(part)
            out += [before] * (len(cluster) - 1)
            before = counts[at - 1] if at else 0
            out.append(before)
        return out

    def _counts(self, word: str) -> list[int]:
        out, base, start = [], 0, 0
        for match in self.special.finditer(word):
            cut = match.start() - start
            counts = self._normalized(word[start:match.end()])
            done = self._normalized(word[start:match.start()])[-1] if cut else 0
            out += [base + c for c in counts[:-1]] + [base + done + 1]
            base, start = out[-1], match.end()
        return out + [base + c for c in self._normalized(word[start:])] if start < len(word) else out

    def word(self, word: str) -> bytes | tuple[int, ...]:
        """Counts after each character of a word (a run without white space)."""
        known = self.words.get(word)
        if known is None:
            if word.isascii() and "<|" not in word and (lower := word.lower()) != word:
                known = self.word(lower)
            elif word[-1] in ".," and word[-2:-1].lower()[-1:].isalpha() and "<|" not in word:
                # a mark after a letter is one more token, unless that letter's lower case ends in a mark itself
                before = self.word(word[:-1])
                known = type(before)([*before, before[-1] + 1]) if before[-1] < 255 else (*before, before[-1] + 1)
            else:
                counts = self._counts(word)
                known = bytes(counts) if max(counts) < 256 else tuple(counts)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.words) >= REMEMBERED_WORDS:
                    self.words.clear()
                self.words[word] = known
        return known

    def total(self, text: str) -> int:
        """Tokens of the whole text."""
        get, count = self.words.get, self.word
        return sum([(get(w) or count(w))[-1] for w in split_words(text)])

    def table(self, text: str) -> np.ndarray:
        """Token count of ``text[:p]`` for every ``p`` from 0 to the text's length."""
        out, at, base = np.zeros(len(text) + 1, np.int32), 0, 0
        for w in split_words(text):
            start = text.index(w, at)
            out[at + 1:start + 1] = base
            at = start + len(w)
            out[start + 1:at + 1] = np.array([*self.word(w)], np.int32) + base
            base = int(out[at])
        out[at + 1:] = base
        return out


@lru_cache(maxsize=2)
def _counter(vocabulary_json: str) -> PrefixCounter:
    return PrefixCounter(vocabulary_json)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 with_table: bool = False) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every whole text, exactly as the tokenizer encodes it.

    ``vocabulary`` is the path of a lower-casing byte-pair vocabulary with word
    ends.  ``with_table`` adds ``prefix_tokens``: little-endian 32-bit counts of
    every prefix, by character, for :func:`tokens_before` and :func:`fit_budget`.
    A prefix that ends inside a combining sequence counts up to that sequence.
    Null and empty texts have no bytes and no tokens; repeated rows are counted
    each; other columns are ignored.
    """
    spec = read_vocabulary(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_bytes long, n_tokens long" + ", prefix_tokens binary" * with_table

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(t) if t.isascii() else len(t.encode()) for t in texts], pa.int64())]
            if with_table:
                tables = [counter.table(t) for t in texts]
                columns += [pa.array([int(t[-1]) for t in tables], pa.int64()),
                            pa.array([t.astype("<i4").tobytes() for t in tables], pa.binary())]
            else:
                columns.append(pa.array([counter.total(t) for t in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_bytes", "n_tokens", "prefix_tokens"][:len(columns)])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def tokens_before(prefix_tokens: bytes, position: int) -> int:
    """Tokens of the first ``position`` characters, from a stored table."""
    return int(np.frombuffer(prefix_tokens, "<i4")[position])


def fit_budget(prefix_tokens: bytes, budget: int) -> int:
    """Length of the longest prefix with at most ``budget`` tokens, from a stored table."""
    return int(np.flatnonzero(np.frombuffer(prefix_tokens, "<i4") <= budget)[-1])
