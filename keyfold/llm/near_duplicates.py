"""Near-duplicate documents by minimum-hash sketches of their word shingles.

Sketching places every shingle in one hashed bin per round, later rounds ranking
behind earlier ones, and stops when all bins are taken; from the ``bins``-th
round on, round ``i`` puts everything in bin ``i - bins``, so every bin fills.
Equal bins of two sketches estimate the similarity of the sets.  Documents that
agree in a whole band of bins are candidates, and every link is confirmed on the
full sets.

Documents with one set are a single representative.  Candidates whose sketches
agree well enough form clusters, and only clustered documents have their full
sets built and compared, in blocks of bounded size and only until the members of
a cluster are connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.groups import connected_components, keep_wanted, pair_blocks, sorted_groups
from keyfold.llm.hashing import mix, shingle_sets, text_slices
from keyfold.sinks import write_and_read

BANDS = 30
ROWS = 8
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A ``(len(sets), bins)`` array of sketches; rows of empty sets stay at the largest value."""
    out = np.full((len(sets), bins), _NONE)
    flat = out.reshape(-1)
    active = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    for turn in range(2 * bins):
        if not len(active):
            break
        sizes = [len(sets[i]) for i in active]
        values = mix(np.concatenate([sets[i] for i in active]) + np.uint64(turn * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        bin_no = (values >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.full(len(values), turn - bins)
        ranked = (mix(values) >> np.uint64(10)) | np.uint64(turn << 54)
        np.minimum.at(flat, np.repeat(active, sizes) * bins + bin_no.astype(np.int64), ranked)
        active = active[(out[active] == _NONE).any(axis=1)]
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _sketches(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    weights = mix(np.arange(7, 7 + rows, dtype=np.uint64)) | np.uint64(1)
    tags = mix(np.arange(1, 1 + bands, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                sets = shingle_sets(part.column(1), shingle_words)
                table = sketch(sets, bands * rows)
                keys = mix((table.reshape(-1, bands, rows) * weights).sum(axis=2) + tags).view(np.int64)
                low = (table & np.uint64(0xFF)).astype(np.uint8)
                sums = [(int(s.sum()), int(mix(s).sum())) if len(s) else None for s in sets]
                ids = [None if s is None else np.array(s, np.uint64).tobytes() for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1)),
                     pa.array([r.tobytes() for r in low], pa.binary())],
                    names=["id", "n_shingles", "set_id", "bands", "signature"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_id binary, bands array<long>, signature binary")


def _join_rows(group: pa.Table, doubt: float, confirm: Callable[[int, int], bool] | None) -> pa.RecordBatch:
    """Links that connect the rows of a group whose sketches agree in ``doubt`` of their bins.

    A pair is tested with ``confirm`` only while its two rows are not connected
    yet, so copies of one text cost one test each.
    """
    ids = group.column("id").to_numpy()
    block = group.column("block").to_numpy()
    signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
    one_block = group.column("left_block")[0].as_py() == group.column("right_block")[0].as_py()
    label = np.arange(len(ids))
    found = []
    for i in range(1, len(ids)):
        at = np.arange(i) if one_block else np.flatnonzero(block[:i] != block[i])
        alike = (signs[at] == signs[i]).mean(axis=1)
        order = np.argsort(-alike, kind="stable")
        for j in at[order[:int((alike >= doubt).sum())]].tolist():
            if label[j] != label[i] and (confirm is None or confirm(i, j)):
                found.append((ids[i], ids[j]))
                label[label == label[i]] = label[j]
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _links(members: DataFrame, key: str, payload: DataFrame, doubt: float, percent: int | None) -> DataFrame:
    """:func:`_join_rows` over every group of ``members(key, id)``, in blocks of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            confirm = None
            if percent is not None:
                sets = [np.frombuffer(x, np.uint64) for x in group.column("items").to_pylist()]
                confirm = lambda i, j: similar(sets[i], sets[j], percent)
            yield _join_rows(group, doubt, confirm)

    order = [key, "left_block", "right_block"]
    blocks = pair_blocks(members, key, "id").join(payload, "id").select(*order, "block", *payload.columns)
    return blocks.repartition(*order).sortWithinPartitions(*order, "id").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` of every document.

    Words are runs without ASCII white space, A-Z lower-cased.  Two documents
    are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` % of their union, and ``component_id`` is the smallest id that
    can be reached over links; the document with that id is the one to keep.
    A document with fewer words has its whole word sequence as its only
    shingle; null, empty and blank texts have none and are linked with nothing.
    Rows with a null id are linked with nothing and kept.  Rows that repeat an
    id share its component.  An empty table gives no rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    everything = write_and_read(spark, _sketches(texts, shingle_words, bands, rows), "sketches")
    first = everything.filter("id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("first_id"))
    sketches = write_and_read(spark, everything.join(first.select(F.col("first_id").alias("id")), "id", "left_semi")
                              .select("id", "bands", "signature").dropDuplicates(["id"]), "distinct_sketches")

    members = sketches.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members"), F.min("id").alias("least"),
                                         F.expr("bit_xor(xxhash64(id))").alias("x")).filter("members > 1")
    # bands that hold the same members are one group
    shared = shared.groupBy("members", "least", "x").agg(F.min("band").alias("band")).select("band")
    candidates = write_and_read(spark, members.join(shared, "band"), "candidates")
    doubt = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / (bands * rows)) ** 0.5
    clusters = connected_components(_links(candidates, "band", sketches.select("id", "signature"), doubt, None))
    clusters = write_and_read(spark, clusters.select("component", F.col("node").alias("id")), "clusters")

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                sets = [s.tobytes() for s in shingle_sets(part.column(1), shingle_words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "items"])

    sets = (keep_wanted(texts, "id", clusters).dropDuplicates(["id"])
            .mapInArrow(items, "id long, items binary").join(sketches.select("id", "signature"), "id"))
    components = connected_components(_links(clusters, "component", sets, doubt, percent))

    named = (first.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    return (everything.select("id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept")))
