"""Tables that streams keep in place: any split and restart gives the same result, and only touched buckets are written."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import types as T
from keyfold.functions.folds import Fold, fold_parts, merge_parts, results


def test_folds_keep_the_order_of_a_key_in_many_partitions(spark):
    """The values of a key are joined as text, so any change of order shows."""
    text = Fold(str, lambda s, v: f"{s},{v}", lambda a, b: a + b, lambda s: s[1:], T.StringType())
    rows = spark.range(5000).selectExpr("IF(id % 5 = 0, id % 20, 1) AS k", "(id * 7919) % 5000 AS t").selectExpr("k", "t", "t AS v")
    parts = fold_parts(rows, ["k"], ["t"], "v", {"text": text})
    expected: dict[int, list[int]] = {}
    for r in sorted(rows.collect(), key=lambda r: r.t):
        expected.setdefault(r.k, []).append(r.v)
    got = {r.k: (r.n, r.text) for r in results(merge_parts(parts, ["k"], {"text": text}), ["k"], {"text": text}).collect()}
    assert got == {k: (len(v), ",".join(map(str, v))) for k, v in expected.items()}
