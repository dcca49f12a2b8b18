"""Exact top-k search by inner product, joined by Voronoi cells.

All vectors are grouped by their nearest pivot.  A summary of each cell (its size,
its radius and the distances of the members nearest to its pivot) bounds the
scores that a query can find there from above and from below.  A query is copied
only to cells that may hold one of its best; each cell answers on its own, and
the answers are merged.  The pivots decide how much is copied, never the result.

Cells are cut into blocks of bounded size.  A task holds one block and reads the
queries past it, so neither a hot cell nor many queries must fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that found the cells, chosen by a hash of their ids.
PIVOTS = 64
BLOCK_ROWS = 1 << 16
#: Scores that a task holds at once.
_HELD_SCORES = 1 << 22
_EXACT = float(1 << 53)


def whole_vectors(column: pa.Array, dims: int, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(unit * x)`` of each component, padded with zeros, and which rows are valid vectors."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    valid = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(np.where(valid[:, None], out, 0.0) * unit), valid


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of vectors of whole numbers, held within 64 bits."""
    largest = np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(right, axis=1).max(initial=0)
    if largest < _EXACT:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row; ties go to the first column."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        above = scores > least[:, None]
        ties = scores == least[:, None]
        ties &= np.cumsum(ties, axis=1) <= (k - above.sum(axis=1))[:, None]
        return np.nonzero(above | ties)
    return np.nonzero(np.ones(scores.shape, bool))


class Cells:
    """Pivots and summaries of the cells around them."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self.blocks = np.ones(len(pivots), np.int64)
        self.radius = np.zeros(len(pivots))
        self.near = np.zeros((len(pivots), 0))

    def assigned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest pivot, and its distance."""
        far = (self.pivots ** 2).sum(axis=1) - 2 * vectors @ self.pivots.T
        cell = far.argmin(axis=1)
        return cell, np.linalg.norm(vectors - self.pivots[cell], axis=1)

    def wanted(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which cells may hold one of each query's ``k`` best rows, one of which may be the query itself."""
        to_pivot = queries @ self.pivots.T
        length = np.linalg.norm(queries, axis=1)[:, None]
        surely = np.where(np.isinf(self.near), -np.inf, to_pivot[:, :, None] - length[:, :, None] * np.where(np.isinf(self.near), 0, self.near))
        surely = surely.reshape(len(queries), -1)
        least = np.sort(surely, axis=1)[:, -k - 1] if surely.shape[1] > k else np.full(len(queries), -np.inf)
        most = to_pivot + length * self.radius
        slack = 1 + 1e-9 * (np.abs(to_pivot) + length * self.radius)  # for rounding
        return most + slack >= least[:, None]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5, unit: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` rows of ``vectors`` with the highest inner product.

    Components count as ``floor(unit * x)``, so scores are whole numbers.  Equal
    scores rank by smaller id.  Rows with the query's own id are left out; with
    fewer than ``k`` others all are given.

    Rows with a null id, null vectors and those with a null or non-finite component take no part.
    Shorter vectors end in zeros.  A query id that comes twice is asked once, with
    the smaller vector; repeated rows of ``vectors`` are found each.  An empty
    table gives no rows; other columns are ignored.  Scores beyond 64 bits are
    held at the largest number.
    """
    spark = vectors.sparkSession
    data = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter("id IS NOT NULL")
    asked = queries.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("v"))
    dims = max(data.agg(F.max(F.size("v"))).first()[0] or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    chosen = data.filter("v IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").toArrow()["v"].combine_chunks()
    founding, valid = whole_vectors(chosen, dims, unit)
    cells = Cells(founding[valid] if valid.any() else np.zeros((1, dims)))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(cells.pivots)
        count, radius, near = np.zeros(n, np.int64), np.zeros(n), np.full((n, k + 1), np.inf)
        for batch in batches:
            found, valid = whole_vectors(batch.column(0), dims, unit)
            cell, far = cells.assigned(found[valid])
            count += np.bincount(cell, minlength=n)
            np.maximum.at(radius, cell, far)
            for c in np.unique(cell):
                near[c] = np.sort(np.concatenate([near[c], far[cell == c]]))[:k + 1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(count), pa.array(radius), pa.array(near.tolist(), pa.list_(pa.float64()))],
                                         names=["cell", "n", "radius", "near"])

    # one row for each task and cell
    summary = data.select("v").mapInArrow(summarize, "cell long, n long, radius double, near array<double>")
    summary = summary.groupBy("cell").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"),
                                          F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near")).orderBy("cell").collect()
    if summary:
        cells.blocks = np.array([-(-r.n // BLOCK_ROWS) for r in summary])
        cells.radius = np.array([r.radius for r in summary])
        cells.near = np.array([r.near for r in summary])
    shared = spark.sparkContext.broadcast(cells)  # a fixed number of pivots

    id_type = data.schema["id"].dataType.simpleString()
    names = ["cell", "block", "asks", "id", "v"]
    routed = f"cell long, block long, asks boolean, id {id_type}, v binary"

    def rows(cell: np.ndarray, block: np.ndarray, asks: bool, ids: pa.Array, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(block), pa.array(np.full(len(cell), asks)), ids,
                                           pa.array([v.tobytes() for v in found], pa.binary())], names=names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, valid = whole_vectors(batch.column(1), dims, unit)
            cell, _ = shared.value.assigned(found[valid])
            block = batch.column(2).to_numpy()[valid] % np.maximum(shared.value.blocks[cell], 1)
            yield rows(cell, block, False, batch.column(0).filter(pa.array(valid)), found[valid])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, valid = whole_vectors(batch.column(1), dims, unit)
            for start in range(0, len(found), 256):
                part = np.flatnonzero(valid[start:start + 256]) + start
                query, cell = np.nonzero(shared.value.wanted(found[part], k))
                times = shared.value.blocks[cell]
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, cell = part[np.repeat(query, times)], np.repeat(cell, times)
                for at in range(0, len(query), 1 << 14):
                    cut = slice(at, at + (1 << 14))
                    yield rows(cell[cut], block[cut], True, batch.column(0).take(pa.array(query[cut])), found[query[cut]])

    def answers(queries: pa.RecordBatch, ids: np.ndarray, held: np.ndarray) -> Iterator[pa.RecordBatch]:
        asking, vectors = queries.column(3).to_numpy(), unpacked([queries])
        step = max(_HELD_SCORES // len(ids), 1)
        for start in range(0, len(asking), step):
            part = asking[start:start + step]
            scores = inner_products(vectors[start:start + step], held)
            own = ids == part[:, None]
            scores[own] = np.iinfo(np.int64).min
            query, column = best(scores, k)
            other = ~own[query, column]
            query, column = query[other], column[other]
            yield pa.RecordBatch.from_arrays([pa.array(part[query]), pa.array(ids[column]), pa.array(scores[query, column])],
                                             names=["query_id", "vec_id", "score"])

    def unpacked(parts: list[pa.RecordBatch]) -> np.ndarray:
        return np.frombuffer(b"".join(v for p in parts for v in p.column(4).to_pylist()), np.float64).reshape(-1, dims)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold one block's vectors, which come first, and answer its queries as they come."""
        key, parts, ids, held = None, [], None, None
        for batch in batches:
            cell, block, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            change = (np.diff(cell) != 0) | (np.diff(block) != 0) | (asks[1:] != asks[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                run = batch.slice(start, end - start)
                if start == end:
                    continue
                if not asks[start]:
                    if key != (cell[start], block[start]):
                        key, parts = (cell[start], block[start]), []
                    parts.append(run)
                    ids = None
                elif key == (cell[start], block[start]):
                    if ids is None:
                        ids = np.concatenate([p.column(3).to_numpy() for p in parts])
                        order = np.argsort(ids, kind="stable")
                        ids, held = ids[order], unpacked(parts)[order]
                    yield from answers(run, ids, held)

    placed = data.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(1 << 40))).mapInArrow(place, routed)
    met = placed.unionByName(asked.mapInArrow(send, routed)).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
    found = met.mapInArrow(solve, f"query_id {id_type}, vec_id {id_type}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
