"""Bounded work on groups of any size, and connected components of a link graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.sinks import write_and_read

#: Bits of the filter in :func:`keep_wanted`: at most 8 MB are broadcast, whatever the input's size.
FILTER_BITS = 1 << 26
#: Rows of a group that meet in one task, at most about twice this many.
BLOCK_ROWS = 2048


def pair_blocks(members: DataFrame, key: str, member: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Cut each group into blocks so that every two of its members meet in some block pair.

    ``members`` holds distinct ``(key, member)`` rows.  Groups of one row are
    left out.  The result has ``key``, ``member``, its ``block`` and the pair
    ``left_block <= right_block``; rows with equal key and pair belong in one
    task.  A group of up to ``rows`` members is a single pair (0, 0).
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / rows).cast("int")
    return (members.join(sizes, key)
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(key, member, "block", F.least("block", "other").alias("left_block"),
                    F.greatest("block", "other").alias("right_block")))


def keep_wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``wanted(key)``, without moving most of the others.

    Hashed keys set bits in a bitmap of fixed size, which goes to every task and
    drops most other rows where they are read.  The fuller the bitmap, the more
    of them stay for the exact join that follows.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    pages = (wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = (rows.join(F.broadcast(pages), F.bitmap_bucket_number(bit) == F.col("page"))
                .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))
    # an inner join, because the optimizer would move a semi-join below the bitmap
    return possible.join(wanted.select(key).distinct(), key).select(*rows.columns)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The runs of rows with equal first ``keys`` columns, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_pylist() for i in range(keys)]
        start = 0
        values = list(zip(*columns))
        for i, value in enumerate(values):
            if value != current:
                if i > start:
                    waiting.append(batch.slice(start, i - start))
                if waiting:
                    yield pa.Table.from_batches(waiting)
                waiting, current, start = [], value, i
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass hangs the larger neighbours of a node, and then the smaller ones,
    on the smallest neighbour, until nothing moves.  The passes use only
    aggregates and joins, and each is written to the shared work folder, so a
    lost executor costs at most one pass.  Self-links and repeats are harmless.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_and_read(spark, links, "links")
    known = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(links.filter("a = b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = write_and_read(spark, small, "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == known:
            break
        known = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
