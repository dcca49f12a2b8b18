"""Secrets in text: fixed patterns, and formats learned from the secrets they find.

The fixed patterns are assignments to a password-like name, cloud access keys and
long hexadecimal runs.  Their values are labelled examples of credential formats.
For each kind a prefix tree of the examples is generalized into a probabilistic
automaton by merging states whose continuations are statistically compatible.
Every other run of credential characters that mixes letters and digits is then
scored by how much likelier an automaton makes it than ordinary text does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from keyfold.llm.hashing import text_bytes, text_slices

KINDS = ("assign", "access", "hex")
#: Examples of each kind that an automaton is learned from, and their greatest length.
EXAMPLES_PER_KIND = 600
LONGEST_EXAMPLE = 128
#: Chance of keeping two equal states apart in one comparison.
MERGE_ALPHA = 0.01
#: Least log-likelihood ratio of a whole run: short runs need clearer signs than long ones.
LEAST_EVIDENCE = float(np.log(1e6))
#: Standard deviations below the usual score at which a run no longer fits.
SPREADS = 2.5

REDACTION = "[secret]"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")  # characters and least length of an assigned value
_DIGIT = re.compile(r"[0-9]")
_MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the fixed patterns, by start and then by kind as in :data:`KINDS`."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))) if len(found) > 1 else found


class Automaton:
    """A probabilistic automaton learned from strings by merging prefix-tree states."""

    def __init__(self, examples: list[str], alpha: float = MERGE_ALPHA):
        self.total, self.ends = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.times: list[Counter] = [Counter()]
        for text in examples:
            state = 0
            for c in text:
                self.total[state] += 1
                self.times[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.total)
                    self.total.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.times.append(Counter())
                state = self.next[state][c]
            self.total[state] += 1
            self.ends[state] += 1
        self.bound = float(np.sqrt(0.5 * np.log(2 / alpha)))
        settled = [0]
        border = [(0, c) for c in sorted(self.next[0])]
        while border:
            parent, c = border.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            target = next((s for s in settled if self._compatible(s, state)), None)
            if target is None:
                settled.append(state)
                border += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][c] = target
                self._fold(target, state)
                known = {*border}
                border += [(s, x) for s in settled for x in sorted(self.next[s])
                           if self.next[s][x] not in settled and (s, x) not in known]

    def _compatible(self, a: int, b: int) -> bool:
        """Whether all continuations of two states have like frequencies (Hoeffding's bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.total[a], self.total[b]
            if not n or not m:
                continue
            far = self.bound * (n ** -0.5 + m ** -0.5)
            if far >= 1:  # too few examples to tell apart
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > far:
                return False
            for c in self.times[a].keys() | self.times[b].keys():
                if abs(self.times[a][c] / n - self.times[b][c] / m) > far:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that its strings reach from ``into``."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            self.times[a].update(self.times[b])
            for c, child in self.next[b].items():
                if c in self.next[a]:
                    todo.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def log_likelihood(self, text: str) -> float:
        """Mean log probability of each character."""
        state, out = 0, 0.0
        for c in text:
            out += float(np.log((self.times[state][c] + 0.01) / (self.total[state] + 1)))
            state = self.next[state].get(c, 0)
        return out / max(len(text), 1)


@dataclass
class Formats:
    """Automata by kind, the character frequencies of ordinary text, and each kind's usual score and its spread."""

    automata: dict[str, Automaton]
    plain: dict[str, float]
    usual: dict[str, tuple[float, float]]

    def least(self, kind: str, length: int) -> float:
        """The score that nearly all secrets of a length reach: the mean over few characters spreads more."""
        mean, spread = self.usual[kind]
        return max(0.0, mean - SPREADS * spread / length ** 0.5)

    def score(self, kind: str, text: str) -> float:
        """How much likelier, for each character, the format makes ``text`` than ordinary text does."""
        rare = min(self.plain.values(), default=0.0)
        usual = sum(self.plain.get(c, rare) for c in text) / max(len(text), 1)
        return self.automata[kind].log_likelihood(text) - usual

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Runs that fit a learned format and overlap no fixed pattern."""
        out = []
        if not _DIGIT.search(text):
            return out
        for m in _CANDIDATE.finditer(text):
            run = m[0].rstrip(".")  # the end of a sentence
            if len(run) < 6 or not _DIGIT.search(run) or not _MIXED.search(run):
                continue
            end = m.start() + len(run)
            if any(a < end and m.start() < b for a, b, _ in taken):
                continue
            scores = {k: self.score(k, run) for k in self.automata}
            fits = [k for k, s in scores.items() if s >= self.least(k, len(run)) and s * len(run) >= LEAST_EVIDENCE]
            if fits:
                out.append((m.start(), end, f"like_{max(fits, key=lambda k: scores[k] - self.usual[k][0])}"))
        return out


def learn_formats(credentials: list[tuple[str, str]], characters: dict[str, int]) -> Formats:
    """Learn one format from the ``(kind, value)`` examples of each kind.

    ``characters`` counts those of ordinary text.  A kind's usual score is that of the examples that its automaton did not see.  A kind with fewer than 20 examples is left out.
    """
    total = sum(characters.values()) + len(characters) + 1
    plain = {c: float(np.log((n + 1) / total)) for c, n in characters.items()}
    formats = Formats({}, plain, {})
    for kind in sorted({k for k, _ in credentials}):
        values = sorted({v for k, v in credentials if k == kind and len(v) <= LONGEST_EXAMPLE})
        values = sorted(values, key=lambda v: v[::-1])[:EXAMPLES_PER_KIND]  # an order that says nothing about the start
        if len(values) >= 20:
            formats.automata[kind] = Automaton(values[::2])
            unseen = np.array([formats.score(kind, v) for v in values[1::2]])
            lengths = np.array([len(v) for v in values[1::2]])
            mean = float(unseen.mean())
            formats.usual[kind] = mean, float(np.sqrt(np.mean((unseen - mean) ** 2 * lengths)))
    return formats


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each stretch of overlapping spans replaced by :data:`REDACTION`."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], REDACTION]
        at = max(at, end)
    return "".join(out) + text[at:]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The patterns' values in whole texts, and how often each ASCII character occurs outside them."""
    for batch in batches:
        kinds, values, inside = [], [], []
        for text in batch.column(0).to_pylist():
            at = 0
            for a, b, kind in pattern_spans(text or ""):
                kinds.append(kind)
                values.append(_ASSIGN.fullmatch(text[a:b])[2] if kind == "assign" else text[a:b])
                inside.append(text[max(a, at):b])
                at = max(at, b)
        counts = np.zeros(128, np.int64)
        for sign, column in ((1, batch.column(0)), (-1, pa.array(inside, pa.string()))):
            for start, end in text_slices(column):  # counting widens each byte eightfold
                counts += sign * np.bincount(text_bytes(column.slice(start, end - start))[0], minlength=256)[:128]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds + ["plain"] * 128, pa.string()), pa.array(values + [chr(i) for i in range(128)], pa.string()),
             pa.array([1] * len(kinds) + counts.tolist(), pa.int64())], names=["kind", "value", "n"])


def corpus_formats(docs: DataFrame, text_col: str = "text") -> Formats:
    """Formats of the secrets that the fixed patterns find in all texts.

    Characters are counted over all texts.  Each kind's examples are those of its
    distinct values with the smallest hashes, so a rare kind has all of its own
    and the choice does not depend on partitioning.
    """
    found = docs.select(text_col).mapInArrow(_examples, "kind string, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    found = found.filter((F.col("kind") == "plain") | (F.length("value") <= LONGEST_EXAMPLE))
    first = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    rows = found.withColumn("nth", first).filter(F.col("nth") <= EXAMPLES_PER_KIND).collect()  # at most that many a kind
    return learn_formats([(r.kind, r.value) for r in rows if r.kind != "plain"], {r.value: r.n for r in rows if r.kind == "plain"})


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: tuple[str, ...] = (), redact: bool = False) -> DataFrame:
    """``(id, spans)`` of every whole text: an array of ``(start, end, kind)`` in code points.

    The columns named in ``carry`` follow, and with ``redact`` the ``clean_text``
    without its secrets, null for null.

    Kinds ``assign``, ``access`` and ``hex`` are the fixed patterns; ``like_``
    and one of these names marks a run that fits the learned format only
    (:func:`corpus_formats`).  Null and empty texts have no spans and an empty
    table gives no rows; repeated rows are searched each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(corpus_formats(docs, text_col))  # its size is bounded by the examples
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            out, clean = [], []
            texts = batch.column(1).to_pylist()
            for text in texts:
                fixed = pattern_spans(text or "")
                spans = sorted(fixed + learned.spans(text or "", fixed), key=lambda s: s[0])
                out.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
                if redact:
                    clean.append(redacted(text, spans) if spans else text)
            columns = [batch.column(0), pa.array(out, pa.list_(span)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(clean, pa.string())] * redact, names=schema.names)

    carried = docs.select(id_col, text_col, *(F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)))
    kind = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])
    schema = StructType([carried.schema[0], StructField("spans", ArrayType(kind)), *carried.schema[2:]]
                        + [StructField("clean_text", StringType())] * redact)
    return carried.mapInArrow(search, schema).toDF(id_col, "spans", *carry, *["clean_text"] * redact)
