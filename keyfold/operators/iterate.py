"""Per-record feedback loops.

A feedback loop applies a step to a record and sends it round again while a
test holds; the loop is do-while (the step runs before the first test), and a
record leaves with its state on exit.  Spark plans are acyclic, so:

* the countdown loop (``y = y - 1`` while ``y > 0``) has a closed form -- a
  pair with ``y >= 1`` leaves as ``0`` after ``y`` passes, one with
  ``y <= 0`` as ``y - 1`` after one pass -- computed as plain column
  expressions, exact for counters of any size;
* any other step runs in :func:`iterate_until`: a row-local loop inside
  ``mapInPandas``, vectorised over each Arrow batch (every pass updates all
  records still in the loop at once).  It needs no shuffle and works the same
  on streams.  A record whose test is null never leaves a branch and gives no
  row; ``max_passes`` raises instead of silently truncating a loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def countdown(y: Column | str = "y") -> tuple[Column, Column]:
    """Closed form of the countdown loop: ``(y on exit, passes)``; null y gives nulls."""
    col = F.col(y) if isinstance(y, str) else y
    out = F.when(col >= 1, F.lit(0)).otherwise(col - 1)
    passes = F.when(col >= 1, col.cast("long")).otherwise(F.lit(1).cast("long"))
    return F.when(col.isNotNull(), out), F.when(col.isNotNull(), passes)


class LoopLimitExceeded(RuntimeError):
    """A record was still in the loop after ``max_passes`` passes."""


def iterate_until(df: DataFrame, step: Callable[[pd.DataFrame], pd.DataFrame],
                  until: Callable[[pd.DataFrame], pd.Series], state: list[str], *,
                  max_passes: int = 100_000, passes_col: str = "passes") -> DataFrame:
    """Loop every row through ``step`` until ``until`` holds; emit it on exit.

    ``step`` maps a frame of the ``state`` columns (rows still looping) to
    their new values; ``until`` maps the new state to a boolean (nullable)
    Series.  Output: the input columns with the final state plus ``passes``.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(passes_col, T.LongType())])
    kinds = {c: _NULLABLE.get(df.schema[c].dataType.typeName()) for c in state}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            current = pdf[state].copy()
            for c, kind in kinds.items():
                current[c] = current[c].astype(kind or current[c].dtype)
            passes = pd.Series(0, index=pdf.index, dtype="int64")
            active = pd.Series(True, index=pdf.index)
            leaving = pd.Series(False, index=pdf.index)
            for _ in range(max_passes):
                idx = active[active].index
                if len(idx) == 0:
                    break
                stepped = step(current.loc[idx]).set_axis(idx)
                current.loc[idx, state] = stepped[state]
                passes.loc[idx] += 1
                test = until(current.loc[idx]).astype("boolean")
                exits = test.fillna(False)
                undecided = test.isna()
                leaving.loc[idx[exits.to_numpy()]] = True
                active.loc[idx[(exits | undecided).to_numpy()]] = False
            if active.any():
                raise LoopLimitExceeded(f"{int(active.sum())} records still looping after {max_passes} passes")
            out = pdf.copy()
            out[state] = current[state]
            out[passes_col] = passes
            yield out[leaving.to_numpy()]

    return df.mapInPandas(run, schema)


#: Types that hold nulls beside whole or fractional numbers; which one depends on the column, not on its values.
_NULLABLE = {"byte": "Int8", "short": "Int16", "integer": "Int32", "long": "Int64", "float": "Float32", "double": "Float64"}
