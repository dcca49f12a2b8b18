"""Text expressions: word tokens and line splitting.

Tokens follow the classic stream word count: lower-case the text with
locale-independent Unicode case mapping, split at every character outside
ASCII ``[A-Za-z0-9_]`` and drop empty pieces.  So ``Café`` gives ``caf`` and
``don't`` gives ``don``, ``t``.  Everything stays inside Catalyst expressions
(``lower``, ``split``, ``array_remove``) so tokenizing is code-generated JVM
work, never Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split pattern: anything outside ASCII word characters separates tokens.
NON_WORD = "[^A-Za-z0-9_]+"

# Line breaks as a text-file reader sees them: CRLF, lone CR, lone LF.
LINE_BREAK = "\r\n|\r|\n"


def tokens(text: Column | str, pattern: str = NON_WORD) -> Column:
    """Array of lower-case tokens of ``text``; null text gives null (no rows)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(lower_case(col), pattern), F.lit(""))


def lower_case(text: Column) -> Column:
    """Lower case that does not depend on the JVM's language settings.

    Under Turkish settings ``lower`` maps ``I`` and ``İ`` differently, so both
    are mapped before it is called.
    """
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.lower(F.replace(plain, F.lit("\u0130"), F.lit("i\u0307")))


def split_lines(text: Column | str) -> Column:
    """Array of the lines of ``text``.

    Each of ``\\r\\n``, ``\\r`` and ``\\n`` is one break; a single break at the
    very end does not start another line; an empty text is one empty line;
    null text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    pieces = F.split(col, LINE_BREAK, -1)
    ends_with_break = col.endswith("\n") | col.endswith("\r")
    return F.when(ends_with_break, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
