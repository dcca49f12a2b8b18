"""Near-duplicate vectors by shared filters.

A filter is a direction, and every vector goes to the same number of filters:
those it leans towards most.  The directions form a random product code: each is
put together from one short code word per block of coordinates, so the best ones
are found from the ranks of the words in each block and never tried one by one.
Vectors that share a filter are compared exactly.  How many links that misses
depends on the size of the table, so it is measured for that size on random
pairs, and further codes are added until almost none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.groups import connected_components, pair_blocks, sorted_groups
from keyfold.sinks import write_and_read

#: Filters of one code that a vector goes to, and vectors that a filter takes on average.
FILTERS_PER_VECTOR = 16
VECTORS_PER_FILTER = 48
#: Code words of one block; more directions need more blocks.
WORDS_PER_BLOCK = 256
#: Links at the lowest cosine that may be missed, and random pairs on which that is measured.
MISSED_LINKS = 0.001
MEASURED_PAIRS = 4000
#: Vectors that are coded together.
CODED_ROWS = 1024


class ProductCode:
    """Random directions in ``size`` dimensions, enough for a table of ``vectors``."""

    def __init__(self, size: int, vectors: int, rng: np.random.Generator):
        directions = FILTERS_PER_VECTOR * max(1.0, vectors / VECTORS_PER_FILTER)
        self.blocks = min(size, max(1, int(np.ceil(np.log(directions) / np.log(WORDS_PER_BLOCK)))))
        self.words = int(np.ceil(directions ** (1 / self.blocks)))
        rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        self.parts = []
        for columns in np.array_split(np.arange(size), self.blocks):
            words = rng.standard_normal((self.words, len(columns)))
            words *= np.sqrt(len(columns)) / np.linalg.norm(words, axis=1, keepdims=True)
            self.parts.append(rotation[:, columns] @ words.T)
        # a direction is beaten by all that have no worse word in any block, so the product of its ranks is bounded
        self.ranks, product = np.zeros((1, 0), np.int64), np.ones(1, np.int64)
        for _ in self.parts:
            products = np.outer(product, np.arange(1, min(FILTERS_PER_VECTOR, self.words) + 1))
            row, rank = np.nonzero(products <= FILTERS_PER_VECTOR)
            self.ranks, product = np.column_stack([self.ranks[row], rank]), products[row, rank]

    def filters(self, units: np.ndarray) -> np.ndarray:
        """The numbers of the filters that each unit vector leans towards most."""
        sums, codes = np.zeros((len(units), 1)), np.zeros((len(units), 1), np.int64)
        for part, rank in zip(self.parts, self.ranks.T):
            scores = units @ part
            best = np.argsort(-scores, axis=1, kind="stable")[:, :FILTERS_PER_VECTOR]
            sums = sums + np.take_along_axis(scores, best, 1)[:, rank]
            codes = codes * self.words + best[:, rank]
        return np.take_along_axis(codes, np.argsort(-sums, axis=1, kind="stable")[:, :FILTERS_PER_VECTOR], 1)


class Filters:
    """As many product codes as it takes to miss almost no link at cosine ``least``.

    Where that is more work than comparing all vectors, one filter takes them all.
    """

    def __init__(self, size: int, vectors: int, least: float):
        rng = np.random.default_rng(size)
        left, right = random_pairs(size, least, MEASURED_PAIRS, rng)
        self.codes: list[ProductCode] = []
        while len(left) > MISSED_LINKS * MEASURED_PAIRS:
            if (len(self.codes) + 1) * FILTERS_PER_VECTOR * VECTORS_PER_FILTER >= vectors:
                self.codes = []
                break
            code = ProductCode(size, vectors, rng)
            self.codes.append(code)
            missed = ~(code.filters(left)[:, :, None] == code.filters(right)[:, None, :]).any(axis=(1, 2))
            left, right = left[missed], right[missed]

    def of(self, units: np.ndarray) -> np.ndarray:
        """The numbers of all filters of each unit vector."""
        if not self.codes:
            return np.zeros((len(units), 1), np.int64)
        return np.hstack([code.filters(units) * len(self.codes) + i for i, code in enumerate(self.codes)])


def random_pairs(size: int, cosine: float, pairs: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and one at ``cosine`` to each."""
    left, aside = rng.standard_normal((2, pairs, size))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    aside -= (left * aside).sum(axis=1, keepdims=True) * left
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return left, cosine * left + np.sqrt(max(0.0, 1 - cosine * cosine)) * aside


@lru_cache(maxsize=8)
def _filters(size: int, vectors: int, least: float) -> Filters:
    return Filters(size, vectors, least)


def _compare(group: pa.Table, least: float) -> pa.RecordBatch:
    """``(id, links, label)`` of the members of one filter that are linked within it.

    A pair that shares several filters is counted in the lowest of them only.
    """
    ids = group.column("id").to_numpy()
    copies = group.column("copies").to_numpy()
    block = group.column("block").to_numpy()
    here = group.column("filter")[0].as_py()
    rows = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = rows @ rows.T >= least
    np.fill_diagonal(close, False)
    if group.column("left_block")[0].as_py() != group.column("right_block")[0].as_py():
        close &= block[:, None] != block
    keep = np.flatnonzero(close.any(axis=1))
    ids, copies, close = ids[keep], copies[keep], close[np.ix_(keep, keep)]
    label = ids.copy()
    while len(ids):
        lower = np.minimum(label, np.where(close, label, np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    if len(ids):
        close &= ~_share_filter(group.column("filters").take(pa.array(keep)).combine_chunks(), here)
    links = close @ copies
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(label)], names=["id", "links", "label"])


def _share_filter(filters: pa.ListArray, below: int) -> np.ndarray:
    """Which two rows have a filter in common that is numbered ``below`` this one."""
    row = np.repeat(np.arange(len(filters)), filters.value_lengths().to_numpy())
    code = filters.flatten().to_numpy()
    row, code = row[code < below], code[code < below]
    _, column, uses = np.unique(code, return_inverse=True, return_counts=True)
    common = np.cumsum(uses > 1) - 1
    row, column = row[uses[column] > 1], common[column[uses[column] > 1]]
    shared = np.zeros((len(filters), len(filters)), bool)
    for start in range(0, int((uses > 1).sum()), 1024):
        here = (column >= start) & (column < start + 1024)
        has = np.zeros((len(filters), 1024), np.float32)
        has[row[here], column[here] - start] = 1
        shared |= has @ has.T > 0
    return shared


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every vector, linked at cosine ``least`` or more.

    ``n_links`` counts the other ids linked directly, ``component_id`` is the
    smallest id reachable over links.  Cosines are computed in double precision.
    Null, empty and zero vectors, and those with null or non-finite components,
    are linked with nothing, as are vectors of different lengths and rows with a
    null id.  Equal vectors are compared once and counted each.  Repeated rows
    are one vector, reported each time.  Other columns are ignored.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    classes = (usable.distinct().groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    classes = write_and_read(spark, classes, "vector_classes")
    vectors = classes.count()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list = [None] * batch.num_rows
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                for rows in np.array_split(same, -(-len(same) // CODED_ROWS)):
                    units = batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(-1, size).astype(np.float64)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    for row, filters in zip(rows.tolist(), _filters(size, vectors, least).of(units)):
                        found[row] = filters
            coded = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, coded], names=[*batch.schema.names, "filters"])

    kind = classes.schema["vector"].dataType.simpleString()
    coded = classes.select(F.col("first_id").alias("id"), "copies", "vector").dropDuplicates(["id"]).mapInArrow(
        decode, f"id long, copies long, vector {kind}, filters array<long>")
    coded = write_and_read(spark, coded, "filtered_vectors")
    # the length of a vector is part of its filter's name
    members = coded.select("id", F.explode("filters").alias("code"), F.size("vector").alias("size"))
    members = members.select("id", F.struct("size", "code").alias("filter"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 4):
            yield _compare(group, least)

    order = ["size", "filter", "left_block", "right_block"]
    blocks = (pair_blocks(members, "filter", "id").join(coded, "id")
              .select(F.col("filter.size").alias("size"), F.col("filter.code").alias("filter"),
                      "left_block", "right_block", "block", "id", "copies", "vector", "filters"))
    linked = blocks.repartition(*order).sortWithinPartitions(*order, "id").mapInArrow(compare, "id long, links long, label long")
    linked = write_and_read(spark, linked.groupBy("id", "label").agg(F.sum("links").alias("links")), "vector_links")
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("label").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
             .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (rows.join(named, "vector", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
