"""How the sources of each language differ in their words.

A source's share of a term is compared with the share that another source, or
the whole language, gives it, and the squared difference is taken relative to
the other's share.  All arithmetic is on whole numbers, so results are exact.

Shares depend on counts alone.  Terms are therefore grouped into cells of equal
counts, the measure is evaluated once for each cell, and cells are ranked by how
many terms they hold.  Only the cells that reach the wanted ranks are expanded
into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.hashing import mix, text_slices
from keyfold.llm.terms import pooled, text_runs
from keyfold.sinks import write_and_read

#: Shares are counted in parts of this number.
WHOLE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source."""
    def tables() -> Iterator[pa.Table]:
        for batch in batches:
            for start, end in text_slices(batch.column(2)):
                part = batch.slice(start, end - start)
                runs = text_runs(part.column(2), _TERM_BYTES)
                in_row = mix(runs.hashes + mix(runs.rows.astype(np.uint64)))  # one value for each term of each document
                _, first, times = np.unique(in_row, return_index=True, return_counts=True)
                rows = runs.rows[first]
                yield pa.table([part.column(0).take(rows), part.column(1).take(rows), runs.strings(first),
                                pa.array(times, pa.int64()), pa.array(np.ones(len(first), np.int64))], names=["lang", "source", "term", "n", "docs"])

    return pooled(tables(), ["lang", "source", "term"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(WHOLE * (count + 1) / (total + terms))``; the product may pass 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", wide(count + 1) * F.lit(WHOLE).cast("decimal(10,0)"), wide(total + terms)) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source.

    Part ``pair`` lists all other sources of the language by how much the source's
    word shares differ from theirs.  Part ``term`` lists the ``top`` terms that
    the source uses more than its language does.  Equal values rank by item.

    Terms are lower-cased (A-Z only) runs of letters, kept if ``least_documents``
    documents of their language hold them.  Null texts, languages and sources are
    empty strings.  A source without terms has the least share of each; a language
    without kept terms gives pairs of value 0.  Repeated rows count each; an empty
    table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # dealt by language and term, so that both sums below need no further shuffle
    by_source = (counted.repartition("lang", "term").groupBy("lang", "source", "term")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = (by_source.groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
             .filter(F.col("docs") >= least_documents).drop("docs"))
    terms = write_and_read(spark, terms, "terms")

    uses = terms.select("lang", "term", "total", F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    cells = write_and_read(spark, uses.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("members")), "cells")
    totals = cells.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("members")).alias("source_total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["source_total", "terms", "lang_total"]))
    groups = write_and_read(spark, groups.withColumn("least", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("source_total"), F.col("terms")))), "groups")
    return _pairs(terms, cells, groups).unionByName(_terms(uses, cells, groups, top))


def _ranked(values: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank")


def _terms(uses: DataFrame, cells: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms of the first cells of each source."""
    p = _share(F.col("n"), F.col("source_total"), F.col("terms"))
    q = _share(F.col("total"), F.col("lang_total"), F.col("terms"))
    valued = (cells.join(groups, ["lang", "source"]).select("lang", "source", "n", "total", "members", p.alias("p"), q.alias("q"))
              .filter("p > q").withColumn("value", _distance(F.col("p"), F.col("q"))))
    levels = valued.groupBy("lang", "source", "value").agg(F.sum("members").alias("members"))
    before = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    reached = (levels.withColumn("before", F.coalesce(F.sum("members").over(before), F.lit(0)))
               .filter(F.col("before") < top).select("lang", "source", "value"))
    wanted = valued.join(reached, ["lang", "source", "value"]).select("lang", "source", "n", "total", "value")
    return _ranked(uses.join(wanted, ["lang", "source", "n", "total"]).withColumnRenamed("term", "item"), "term", top)


def _pairs(terms: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The measure summed over all terms, for each source against each other one.

    Most terms are missing in a source.  So the sum starts as if both sources
    lacked every term, and is corrected for the terms of one and of both.
    """
    names = groups.select("lang", "source", "source_total", "terms", "least")
    pair = names.toDF("lang", "source", "_", "terms", "p0").drop("_").join(
        names.toDF("lang", "item", "_", "__", "q0").drop("_", "__"), "lang").filter("source <> item")
    none = _distance(F.col("p0"), F.col("q0"))

    # terms with the same counts in all sources are one cell
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("members"))
    left = alike.select("lang", "members", "counts", F.inline("counts")).withColumnRenamed("n", "n_left")
    both = (left.select("lang", "members", "source", "n_left", F.inline("counts").alias("item", "n_right")).filter("source <> item")
            .groupBy("lang", "source", "item", "n_left", "n_right").agg(F.sum("members").alias("members")))
    one = cells.groupBy("lang", "source", "n").agg(F.sum("members").alias("members"))

    shares = names.select("lang", "source", "source_total")
    left_share = _share(F.col("n_left"), F.col("left_total"), F.col("terms"))
    right_share = _share(F.col("n_right"), F.col("right_total"), F.col("terms"))
    left_of, right_of = shares.toDF("lang", "source", "left_total"), shares.toDF("lang", "item", "right_total")

    in_left = (one.withColumnRenamed("n", "n_left").join(left_of, ["lang", "source"]).join(pair, ["lang", "source"])
               .withColumn("change", _distance(left_share, F.col("q0")) - none))
    in_right = (one.toDF("lang", "item", "n_right", "members").join(right_of, ["lang", "item"]).join(pair, ["lang", "item"])
                .withColumn("change", _distance(F.col("p0"), right_share) - none))
    in_both = (both.join(left_of, ["lang", "source"]).join(right_of, ["lang", "item"]).join(pair, ["lang", "source", "item"])
               .withColumn("p", left_share).withColumn("q", right_share)
               .withColumn("change", _distance(F.col("p"), F.col("q")) - _distance(F.col("p"), F.col("q0"))
                           - _distance(F.col("p0"), F.col("q")) + none))
    base = pair.select("lang", "source", "item", F.coalesce(F.col("terms") * none, F.lit(0)).alias("value"))
    changes = [c.select("lang", "source", "item", (F.col("change") * F.col("members")).alias("value")) for c in (in_left, in_right, in_both)]
    for c in changes:
        base = base.unionByName(c)
    return _ranked(base.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")
