"""Caller-supplied functions: map, filter, key selector, flat-map, aggregate.

Each entry point takes either a ``Column`` expression -- the fast path, which
stays in the JVM and in whole-stage code generation -- or a Python function
over pandas batches, run Arrow-batched with ``mapInPandas`` (never one row at
a time).

:func:`user_aggregate` is a real two-phase aggregate: every task folds its
rows into one accumulator per key (map side), only the small accumulators
are shuffled, and the merge and final result run per key.  A key holding a
third of all rows therefore costs one accumulator per task, not one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accumulators that a task of user_aggregate holds before it passes them on.
HELD_KEYS = 100_000

PandasFn = Callable[[pd.DataFrame], pd.DataFrame]


def user_map(df: DataFrame, fn: dict[str, Column] | PandasFn, schema: T.StructType | str | None = None) -> DataFrame:
    """One row out per row in: ``{name: Column}`` adds/replaces columns; a pandas
    function maps each batch to a frame of the same length with ``schema``."""
    if isinstance(fn, dict):
        return df.withColumns(fn)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def user_filter(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows where the predicate is true (null counts as false)."""
    if isinstance(predicate, Column):
        return df.filter(predicate)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = pd.Series(predicate(pdf), index=pdf.index).astype("boolean").fillna(False)
            yield pdf[keep.to_numpy()]

    return df.mapInPandas(run, df.schema)


def user_key(df: DataFrame, key: Column | Callable[[pd.DataFrame], pd.Series], name: str = "key",
             key_type: T.DataType = T.LongType()) -> DataFrame:
    """Add a key column from a key selector (one row to one value)."""
    if isinstance(key, Column):
        return df.withColumn(name, key)
    schema = T.StructType([*df.schema.fields, T.StructField(name, key_type)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(**{name: key(pdf)})

    return df.mapInPandas(run, schema)


def user_flat_map(df: DataFrame, fn: Column | PandasFn, schema: T.StructType | str | None = None,
                  name: str = "item") -> DataFrame:
    """One row to many: an array ``Column`` is exploded into ``name``; a pandas
    function maps each batch to any number of rows with ``schema``."""
    if isinstance(fn, Column):
        return df.select("*", F.explode(fn).alias(name))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Aggregate:
    """An aggregate whose input, accumulator and result types may all differ.

    ``create() -> acc``; ``add(acc, values: np.ndarray) -> acc`` folds a batch
    of input values; ``merge(acc, acc) -> acc`` must be associative and
    commutative; ``result(acc) -> out`` gives a value of ``result_type``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_type: T.DataType
    add_grouped: Callable[[np.ndarray, np.ndarray, int], list] | None = None
    """Optional vectorised fold: ``(group codes, values, groups) -> [acc per group]``."""


def user_aggregate(df: DataFrame, keys: list[str], value: str, agg: Aggregate,
                   result_col: str = "result") -> DataFrame:
    """Per ``keys``: ``agg`` over ``value``, with partial accumulators per task.

    A task passes its accumulators on whenever it holds ``HELD_KEYS``, so its memory
    does not grow with the number of keys.
    """
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame([(*k, pickle.dumps(acc)) for k, acc in accs.items()], columns=[*keys, "_acc"])

        for pdf in batches:
            codes, uniques = pd.MultiIndex.from_frame(pdf[keys]).factorize()
            values = pdf[value].to_numpy()
            if agg.add_grouped is not None:
                folded = agg.add_grouped(codes, values, len(uniques))
            else:
                order = np.argsort(codes, kind="stable")
                bounds = np.flatnonzero(np.diff(codes[order])) + 1
                folded = [agg.add(agg.create(), part) for part in np.split(values[order], bounds)]
            for k, acc in zip(uniques, folded):
                k = tuple(None if pd.isna(v) else v for v in k)
                accs[k] = acc if k not in accs else agg.merge(accs[k], acc)
            if len(accs) >= HELD_KEYS:
                yield passed_on()
                accs.clear()
        if accs:
            yield passed_on()

    out_schema = T.StructType([*key_fields, T.StructField(result_col, agg.result_type)])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = []
            for blobs in pdf["_accs"]:
                accs = [pickle.loads(b) for b in blobs]
                total = accs[0]
                for acc in accs[1:]:
                    total = agg.merge(total, acc)
                results.append(agg.result(total))
            out = pdf[keys].copy()
            out[result_col] = results
            yield out

    # The JVM groups the accumulators of each key, few from each task; Python
    # merges them batch by batch.
    grouped = (df.select(*keys, value).mapInPandas(partials, partial_schema)
               .groupBy(*keys).agg(F.collect_list("_acc").alias("_accs")))
    return grouped.mapInPandas(finish, out_schema)


def welford() -> Aggregate:
    """Count, mean and sample standard deviation: int in, (n, mean, M2) kept,
    a struct out -- merged with Chan's parallel update."""

    def add(acc, values):
        values = values[~pd.isna(values)].astype("float64")
        if len(values) == 0:
            return acc
        batch = (len(values), float(values.mean()), float(((values - values.mean()) ** 2).sum()))
        return merge(acc, batch)

    def merge(a, b):
        n = a[0] + b[0]
        if n == 0:
            return (0, 0.0, 0.0)
        delta = b[1] - a[1]
        mean = a[1] + delta * b[0] / n
        m2 = a[2] + b[2] + delta * delta * a[0] * b[0] / n
        return (n, mean, m2)

    def result(acc):
        n, mean, m2 = acc
        return {"n": n, "mean": mean if n else None, "stddev": (m2 / (n - 1)) ** 0.5 if n > 1 else None}

    def add_grouped(codes, values, groups):
        valid = ~pd.isna(values)
        codes, values = codes[valid], values[valid].astype("float64")
        n = np.bincount(codes, minlength=groups)
        total = np.bincount(codes, weights=values, minlength=groups)
        mean = np.divide(total, n, out=np.zeros(groups), where=n > 0)
        m2 = np.bincount(codes, weights=(values - mean[codes]) ** 2, minlength=groups)
        return [(int(a), float(b), float(c)) for a, b, c in zip(n, mean, m2)]

    out = T.StructType([T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()),
                        T.StructField("stddev", T.DoubleType())])
    return Aggregate(lambda: (0, 0.0, 0.0), add, merge, result, out, add_grouped)
