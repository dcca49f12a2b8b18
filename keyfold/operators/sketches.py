"""Mergeable sketches: distinct counts and quantiles in bounded memory.

HyperLogLog sketches (``hll_sketch_agg``) are built per group as partial
aggregates and can be stored and unioned later (``hll_union_agg``), so a
day's estimate can be assembled from hourly sketches or from earlier batches
without rereading rows.  Quantiles use Spark's mergeable quantile summaries.

A frequency summary of a group of ``n`` items keeps the exact counts of those
items that occur more than ``n / size`` times, so fewer than ``size`` of them.
Merged summaries miss at most ``N / size`` occurrences of an item among all their
``N``, however many are merged and whatever the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14
# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: an HLL sketch (binary) of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate: union of HLL sketches."""
    return F.hll_union_agg(sketch, True)


def estimate(sketch: Column | str) -> Column:
    """Distinct-count estimate of a sketch, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct values of ``col``."""
    return estimate(distinct_sketch(col, lg_k))


def quantiles(col: Column | str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Aggregate: values of ``col`` at the given ranks (each an actual value of ``col``)."""
    return F.percentile_approx(col, probabilities, accuracy)


def frequency_summaries(items: DataFrame, by: str, item: str, size: int) -> DataFrame:
    """One row for each value of ``by``: ``total`` items, and ``frequent``, a list of fewer than ``size`` items with counts.

    Occurrences are combined before each shuffle, so neither a group nor an item of
    any frequency meets in one task.
    """
    counts = items.groupBy(by, item).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(by).agg(F.sum("count").alias("total"))
    is_frequent = F.col("count") * F.lit(size) > F.col("total")
    frequent = (counts.join(totals, by).filter(is_frequent).groupBy(by)
                .agg(F.collect_list(F.struct(F.col(item).alias("item"), "count")).alias("frequent")))
    return totals.join(frequent, by, "left").select(by, "total", F.coalesce("frequent", F.array()).alias("frequent"))


def merged_frequencies(summaries: DataFrame, by: str, size: int, share: float) -> DataFrame:
    """Items that fill at least ``share`` of the merged summaries of each ``by``: ``[by, item, total, estimate]``.

    An estimate lies within ``total / (2 * size)`` of the true count.  Every item with a
    true count of ``share * total`` is there, and none that misses it by more than ``total / size``.
    """
    totals = summaries.groupBy(by).agg(F.sum("total").alias("total"))
    counts = summaries.select(by, F.inline("frequent")).groupBy(by, "item").agg(F.sum("count").alias("count"))
    missed = F.col("total") / F.lit(size)
    return (counts.join(totals, by).filter(F.col("count") >= F.col("total") * F.lit(share) - missed)
            .select(by, "item", "total", (F.col("count") + missed / 2).alias("estimate")))
