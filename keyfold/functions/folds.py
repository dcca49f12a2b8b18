"""Aggregates that a caller supplies and that may depend on the order of the values.

A :class:`Fold` is an empty state, a step that adds one value, a merge of an
earlier with a later state, and a result.  Value, state and result may be of any
type.  Rows are range-partitioned by key and order, so a key of any size is
spread over tasks, and each task gives one state for each of its keys.  The few
states of a key are then merged in order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Fold:
    """``empty() -> state``, ``step(state, value) -> state``, ``merge(earlier, later) -> state``, ``result(state) -> value``.

    ``step`` and ``merge`` may change and return their first argument.  States must
    be picklable.
    """

    empty: Callable[[], Any]
    step: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_type: T.DataType


def _state_fields(folds: dict[str, Fold]) -> list[T.StructField]:
    return [T.StructField("n", T.LongType()), *[T.StructField(name, T.BinaryType()) for name in folds]]


def states_schema(key_fields: list[T.StructField], folds: dict[str, Fold]) -> T.StructType:
    """Columns of a table of states: the keys, the number ``n`` of values, and each state as bytes."""
    return T.StructType([*key_fields, *_state_fields(folds)])


def fold_parts(rows: DataFrame, keys: list[str], order: list[str], value: str, folds: dict[str, Fold]) -> DataFrame:
    """States of each key, one for each partition that holds some of its rows, with the partition's place in ``part``."""
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("part", T.IntegerType()), *_state_fields(folds)])

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        key, n, states = None, 0, []

        def closed() -> tuple:
            return (*key, part, n, *[pickle.dumps(s) for s in states])

        for frame in frames:
            done = []
            columns = [frame[k].to_numpy() for k in keys]
            new = np.zeros(len(frame), bool)
            new[:1] = True
            for column in columns:
                new[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(new).tolist()
            values = frame[value].tolist()
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                found = tuple(column[start] for column in columns)
                if found != key:
                    if key is not None:
                        done.append(closed())
                    key, n, states = found, 0, [fold.empty() for fold in folds.values()]
                n += end - start
                states = [reduce(fold.step, values[start:end], state) for fold, state in zip(folds.values(), states)]
            if done:
                yield pd.DataFrame(done, columns=schema.names)
        if key is not None:
            yield pd.DataFrame([closed()], columns=schema.names)

    ordered = rows.select(*keys, *order, value).repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return ordered.select(*keys, value).mapInPandas(walk, schema)


def merge_parts(parts: DataFrame, keys: list[str], folds: dict[str, Fold]) -> DataFrame:
    """One state for each key, merged from its parts in the order of ``part``."""
    schema = states_schema([parts.schema[k] for k in keys], folds)
    grouped = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("part", *folds))).alias("parts"))

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame[[*keys, "n"]].copy()
            for name, fold in folds.items():
                out[name] = [parts[0][name] if len(parts) == 1 else
                             pickle.dumps(reduce(fold.merge, [pickle.loads(p[name]) for p in parts])) for parts in frame["parts"]]
            yield out

    return grouped.mapInPandas(merged, schema)


def results(states: DataFrame, keys: list[str], folds: dict[str, Fold]) -> DataFrame:
    """The keys, the number ``n`` of values, and the result of each fold."""
    schema = T.StructType([*[states.schema[k] for k in keys], states.schema["n"],
                           *[T.StructField(name, fold.result_type) for name, fold in folds.items()]])

    def finished(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{name: [fold.result(pickle.loads(s)) for s in frame[name]] for name, fold in folds.items()})

    return states.mapInPandas(finished, schema)
