"""Bounded, repeatable samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part: CRC-32 of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(rows: DataFrame, id_col: str, label: str, per_label: int) -> pa.Table:
    """About ``per_label`` whole rows of each label, chosen by a hash of the id.

    All rows of a rarer label are taken.  The same table gives the same sample
    whatever its partitioning.
    """
    counts = [r for r in rows.groupBy(label).count().collect() if r[label] is not None]
    if not counts:
        return rows.limit(0).toArrow()
    unit = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 40))
    keep = reduce(Column.__or__, [(F.col(label) == r[label]) & (unit < int(min(1.0, per_label / r["count"]) * (1 << 40)))
                                  for r in counts])
    table = rows.filter(keep).toArrow()
    return table.sort_by(id_col)
