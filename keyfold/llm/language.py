"""Language identification by known words, with character n-grams for the others.

A word seen in training scores its log frequency in each language.  Any other
word backs off to its character n-grams: the longest length of which one is
known decides, then shorter ones.  A text's score is the sum over all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from keyfold.llm.sampling import held_out, labelled_sample
from keyfold.llm.tokens import LONGEST_REMEMBERED, REMEMBERED_WORDS

#: Labelled documents that the model is fitted on, for each language.
DOCUMENTS_PER_LANGUAGE = 800
LONGEST_NGRAM = 5
UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}+")


def _ngrams(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class Frequencies:
    """Log frequency of each key in each language, as rows of one matrix."""

    def __init__(self, counts: list[Counter], least: int = 1):
        total: Counter = sum(counts, Counter())
        self.at = {k: i for i, k in enumerate(k for k, n in total.items() if n >= least)}
        table = np.array([[c[k] for k in self.at] for c in counts], np.float64).reshape(len(counts), len(self.at)).T + 0.5
        self.logs = np.log(table / table.sum(axis=0)).astype(np.float32)


@dataclass
class LanguageModel:
    """Frequencies by language of words and of n-grams (``grams[n - 1]``)."""

    languages: list[str]
    words: Frequencies
    grams: list[Frequencies]
    index: dict[str, int] = field(default_factory=dict, repr=False)
    rows: np.ndarray = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "index": {}, "rows": None}

    def word_score(self, word: str) -> np.ndarray:
        known = self.words.at.get(word)
        if known is not None:
            return self.words.logs[known]
        for n in range(LONGEST_NGRAM, 0, -1):
            table = self.grams[n - 1]
            found = [i for i in map(table.at.get, _ngrams(word, n)) if i is not None]
            if found:
                return table.logs[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def _row(self, chunk: str) -> np.ndarray:
        """Scores of a run without white space, and last whether it has letters."""
        row = np.zeros(len(self.languages) + 1, np.float32)
        for word in _LETTERS.findall(chunk.lower()):
            row[:-1] += self.word_score(word)
            row[-1] = 1
        return row

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` without any letter."""
        if self.rows is None or len(self.index) > REMEMBERED_WORDS:
            self.index, self.rows = {}, np.zeros((1 << 12, len(self.languages) + 1), np.float32)
        chunks = text.split()
        at = [*map(self.index.get, chunks)]
        extra = np.zeros(len(self.languages) + 1, np.float64)
        if None in at:
            for i, chunk in enumerate(chunks):
                if at[i] is None:
                    at[i] = self.index.get(chunk)
                if at[i] is None:
                    stem = self.index.get(chunk.lower().rstrip(".,"))
                    row = self._row(chunk) if stem is None else self.rows[stem]
                    if len(chunk) > LONGEST_REMEMBERED:
                        extra += row
                        continue
                    at[i] = self.index[chunk] = len(self.index)
                    if at[i] == len(self.rows):
                        self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
                    self.rows[at[i]] = row
            at = [i for i in at if i is not None]
        total = self.rows[at].sum(axis=0, dtype=np.float64) + extra
        if not self.languages or not total[-1]:
            return UNDETERMINED, 0.0
        scores = np.exp(total[:-1] - total[:-1].max())
        best = int(scores.argmax())
        return self.languages[best], float(scores[best] / scores.sum())


def fit_languages(texts: list[str | None], languages: list[str]) -> LanguageModel:
    """Fit the model on labelled texts; every language has the same weight."""
    names = sorted(set(languages))
    words = {name: Counter() for name in names}
    for text, language in zip(texts, languages):
        words[language].update(_LETTERS.findall((text or "").lower()))
    grams = []
    for n in range(1, LONGEST_NGRAM + 1):
        by_language = [Counter() for _ in names]
        for table, counts in zip(by_language, words.values()):
            for word, times in counts.items():
                for g in _ngrams(word, n):
                    table[g] += times
        grams.append(Frequencies(by_language))
    return LanguageModel(names, Frequencies([*words.values()], least=2), grams)


def identify_languages(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """``(id, lang_pred, score)`` of every whole text of ``docs``, and its columns named in ``carry``.

    The model is fitted on about ``per_language`` rows of ``training`` for each
    of its labels; null labels are left out.  ``score`` is the probability of
    the predicted language among those learned.  Texts that are null or have no
    letter, and all texts if nothing was learned, are ``und`` with score 0.
    Ties go to the language that sorts first.  Labels of ``docs`` are not read.
    """
    sample = labelled_sample(training.filter(F.col(label_col).isNotNull()).select(id_col, text_col, label_col),
                             id_col, label_col, per_language)
    model = fit_languages(sample[text_col].to_pylist(), sample[label_col].to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the sample
    rows = docs.select(id_col, text_col, *(F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)))
    schema = StructType([rows.schema[0], StructField("lang_pred", StringType()), StructField("score", DoubleType()), *rows.schema[2:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            found = [fitted.predict(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 *batch.columns[2:]], names=schema.names)

    return rows.mapInArrow(run, schema).toDF(id_col, "lang_pred", "score", *carry)


def learnable(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that a model may learn from: three quarters, by a hash of the id."""
    return docs.filter(~held_out(id_col, 4, 2))
