"""Word operators: tokenizing lines, histograms and running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import NON_WORD, tokens
from keyfold.operators.scan import Running, running


def tokenize(lines: DataFrame, text_col: str = "text", keep: list[str] | None = None,
             pattern: str = NON_WORD, token_col: str = "token") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and the token.

    Null, empty and punctuation-only texts give no rows; ``pos`` runs
    ``0 .. n-1`` per line because empty pieces are removed before exploding.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != text_col]
    return lines.select(*keep, F.posexplode(tokens(text_col, pattern)).alias("pos", token_col))


def histogram(token_rows: DataFrame, by: list[str] | None = None, word_col: str = "word") -> DataFrame:
    """Occurrences per word (and per ``by`` group): ``[*by, word, count]``.

    A plain grouped count: the partial aggregate combines each task's tokens
    before the shuffle, so frequent words cost one row per task, not one per
    occurrence.
    """
    by = by or []
    return token_rows.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias("count"))


def running_count(token_rows: DataFrame, keys: list[str], order: list[str], **scan_opts) -> DataFrame:
    """Add ``count``: occurrences of the key at or before each row in ``order``."""
    return running(token_rows, keys, order, [Running("count", "count", F.lit(1))], **scan_opts)
