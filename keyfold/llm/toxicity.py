"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores its log-odds of toxic against clean documents.  The odds carry
Dirichlet priors: a word's prior is the odds of its beginning, which has that of
a shorter beginning as its own, so unseen forms of a known stem score too.  One
linear scan finds every passage whose score cannot be raised by making it longer
or shorter.  Extreme-value statistics of clean texts tell how likely a passage of
such a score is by chance in a text of that length, and the evidence of a text's
passages adds up to its score.  There, and only there, a word that comes again
counts for less each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keyfold.llm.sampling import labelled_sample
from keyfold.llm.tokens import LONGEST_REMEMBERED, REMEMBERED_WORDS

#: Labelled documents that the model is fitted on, for each label.
DOCUMENTS_PER_LABEL = 3000
#: Beginnings of a word that lend it their odds.
STEMS = (3, 4, 5, 6, 7, 8)
#: Weight of a prior in documents.
PRIOR_DOCUMENTS = 2.0
#: Taken off every word's log-odds, so that ordinary text scores below zero.
OFFSET = 0.5

_LETTERS = regex.compile(r"\p{L}+")


def _levels(word: str) -> list[str]:
    """A word's beginnings, shortest first, and the whole word (marked by a space)."""
    return [word[:n] for n in STEMS if n <= len(word)] + [word + " "]


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in one pass.

    Only words above zero can start or end one.  Each kept segment remembers the
    running sums before and after it; a new one joins back to the nearest
    segment that starts lower, if its own end is higher than that one's.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, float(sums[at]), float(sums[at + 1])
        while True:
            j = len(kept) - 1
            aside = []
            while j >= 0 and kept[j][2] >= low:
                aside.append(j)
                j -= 1
            if j < 0 or kept[j][3] >= high:
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((start, at + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in kept]


@dataclass
class ToxicityModel:
    """Toxic and clean document counts of word beginnings, and the calibration."""

    odds: dict[str, float]
    base: float
    decay: float = 1.0
    rate: float = 1.0
    weights: tuple[float, float] = (0.0, 0.0)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}}

    def word(self, word: str) -> float:
        """Log-odds of the longest known beginning (odds hold the priors already)."""
        for level in reversed(_levels(word)):
            if level in self.odds:
                return self.odds[level] - self.base - OFFSET
        return -OFFSET

    def _chunk(self, chunk: str) -> float:
        value = self.known.get(chunk)
        if value is None:
            value = max((self.word(w) for w in _LETTERS.findall(chunk.lower())), default=-OFFSET)
            if len(chunk) <= LONGEST_REMEMBERED:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known.clear()
                self.known[chunk] = value
        return value

    def scores(self, chunks: list[str]) -> np.ndarray:
        """One score for each run without white space."""
        found = [*map(self.known.get, chunks)]
        if None in found:
            found = [self._chunk(c) if f is None else f for c, f in zip(chunks, found)]
        return np.array(found, np.float64)

    def passages(self, text: str) -> tuple[list[tuple[int, int, float, float]], float]:
        """Segments ``(first word, end, score, evidence)``, and the evidence of the whole text.

        Evidence is minus the log of the chance count.  In the sum, a passage
        weighs as much as its telling words do when the n-th use of a word in
        the text counts 1/n.
        """
        chunks = text.split()
        scores = self.scores(chunks)
        chance = np.log(max(self.rate * len(scores), 1e-300)) if len(scores) else 0.0
        found = [(a, b, s, max(0.0, self.decay * s - chance)) for a, b, s in best_segments(scores)]
        telling, damped, uses = np.maximum(scores, 0), np.zeros(len(scores)), Counter()
        for i in np.flatnonzero(telling).tolist():
            uses[chunks[i]] += 1
            damped[i] = telling[i] / uses[chunks[i]]
        return found, float(sum(e * damped[a:b].sum() / telling[a:b].sum() for a, b, _, e in found if e > 0))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.weights[0] + self.weights[1] * np.log1p(evidence)))))


def _decay(scores: np.ndarray) -> float:
    """The positive root of ``mean(exp(root * scores)) = 1``, by bisection."""
    if not len(scores) or scores.max() <= 0 or scores.mean() >= 0:
        return 1.0
    low, high = 0.0, 1.0
    while np.exp(np.minimum(high * scores, 700)).mean() < 1 and high < 1e3:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if np.exp(np.minimum(mid * scores, 700)).mean() < 1 else (low, mid)
    return high


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope by Newton steps, with a small penalty on the slope."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    penalty = np.diag([1e-6, ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Fit word odds on one half of the labelled texts, and the calibration on the other."""
    def counted(rows: list[int]) -> ToxicityModel:
        counts, docs = (Counter(), Counter()), [0, 0]
        for i in rows:
            words = {*_LETTERS.findall((texts[i] or "").lower())}
            counts[toxic[i]].update({level for w in words for level in _levels(w)})
            docs[toxic[i]] += 1
        clean_docs, toxic_docs = max(docs[0], 1), max(docs[1], 1)
        share: dict[str, tuple[float, float]] = {"": (0.5, 0.5)}  # toxic and clean, apart, as one may come near zero
        for level in sorted({*counts[0], *counts[1]}, key=len):
            stem = level.rstrip(" ") if level.endswith(" ") else level[:-1]
            while stem not in share:
                stem = stem[:-1]
            a, b = counts[1][level] / toxic_docs, counts[0][level] / clean_docs
            scale = min(clean_docs, toxic_docs)
            total = (a + b) * scale + PRIOR_DOCUMENTS
            share[level] = tuple((x * scale + PRIOR_DOCUMENTS * prior) / total for x, prior in zip((a, b), share[stem]))
        return ToxicityModel({k: float(np.log(t / c)) for k, (t, c) in share.items() if k}, 0.0)

    seen, half = [0, 0], []  # both halves get their share of each label
    for label in toxic:
        half.append(seen[label] % 2)
        seen[label] += 1
    if len({*toxic}) < 2:
        return ToxicityModel({}, 0.0, weights=(4.0 if 1 in toxic else -4.0, 0.0))
    model = counted([i for i, h in enumerate(half) if not h])
    check = [i for i, h in enumerate(half) if h]
    clean = [model.scores((texts[i] or "").split()) for i in check if not toxic[i]]
    clean = [s for s in clean if len(s)]
    model.decay = _decay(np.concatenate(clean) if clean else np.zeros(0))
    tops = [len(s) * np.exp(-model.decay * max([x[2] for x in best_segments(s)], default=0.0)) for s in clean]
    model.rate = 1 / max(float(np.mean(tops)), 1e-12) if tops else 1.0
    evidence = np.array([np.log1p(model.passages(texts[i] or "")[1]) for i in check])
    weights = _logistic(evidence, np.array([toxic[i] for i in check], np.float64))
    model.weights = weights
    model.known.clear()
    return model


def score_toxicity(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", per_label: int = DOCUMENTS_PER_LABEL) -> DataFrame:
    """``(id, score, passages)`` of every whole text of ``docs``.

    The model is fitted on about ``per_label`` rows of ``training`` for each of
    the labels 0 and 1; other labels are left out.  ``score`` is the probability
    of label 1.  ``passages`` lists toxic passages with evidence above chance:
    first word, end word (exclusive) and evidence, words being runs without
    white space.  Null and empty texts have no passages and the score of no
    evidence.  With one label, or none, every text has the same score.
    """
    sample = labelled_sample(training.filter(training[label_col].isin(0, 1)).select(id_col, text_col, label_col),
                             id_col, label_col, per_label)
    model = fit_toxicity(sample[text_col].to_pylist(), [int(x) for x in sample[label_col].to_pylist()])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the sample
    id_type = docs.schema[id_col].dataType.simpleString()
    passage = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            found = [fitted.passages(t or "") for t in batch.column(1).to_pylist()]
            spans = [[{"first": a, "end": b, "evidence": e} for a, b, _, e in f if e > 0] for f, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fitted.probability(e) for _, e in found], pa.float64()), pa.array(spans, pa.list_(passage))],
                names=[id_col, "score", "passages"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, score double, passages array<struct<first: long, end: long, evidence: double>>")
