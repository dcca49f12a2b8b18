"""Preference pairs rendered for training, with built-in Spark functions only.

A pair is two conversations, chosen and rejected, that usually begin alike.  The
turns they share become one prompt, and what follows on either side becomes that
side's completion, cut into segments that tell which text is learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of one rendered part; longer conversations continue in further parts.
TURNS_PER_PART = 256
LEARNED_ROLE = "assistant"


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))


def _body(text: Column) -> Column:
    """The turn's text with its end mark; marks inside the text are broken up, so they cannot end it early."""
    return F.concat(F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``(pair, part, prompt, chosen, rejected)`` from ``turns(pair, side, turn, role, text)``.

    ``side`` is ``chosen`` or ``rejected``; other sides are left out.  ``prompt``
    renders the longest run of first turns that both sides share.  ``chosen`` and
    ``rejected`` are arrays of ``(text, learned)``: joined, the texts are that
    side's completion, and only what the assistant says (with its end mark) is
    learned.  Turns are ordered by number, then by role and text; a null number
    comes first.  Repeated rows are one turn.  A null text is an empty one, a
    null role ``unknown``.  With one side only, nothing is shared and the other
    side is empty; equal sides leave both empty.  A part holds
    ``turns_per_part`` turn numbers, and parts follow each other from 0.  Pairs
    with a null name are one pair.
    """
    rows = (turns.filter(F.col("side").isin("chosen", "rejected"))
            .select(F.col(pair_col).alias("pair"), "side", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text"))
    # one row per distinct turn, telling which sides have it
    merged = rows.groupBy("pair", "turn", "role", "text").agg(
        F.max(F.col("side") == "chosen").alias("in_chosen"), F.max(F.col("side") == "rejected").alias("in_rejected"))
    split = merged.groupBy("pair").agg(F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), F.col("turn"))).alias("split"))
    placed = merged.join(split.select(F.col("pair").alias("of"), "split"), F.col("pair").eqNullSafe(F.col("of")))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    entry = F.struct("turn", "role", "text")
    parts = placed.groupBy("pair", F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")).agg(
        *(F.sort_array(F.collect_list(F.when(wanted, entry))).alias(name) for name, wanted in (
            ("prompt", shared), ("chosen", ~shared & F.col("in_chosen")), ("rejected", ~shared & F.col("in_rejected")))))

    def segments(name: str) -> Column:
        return F.flatten(F.transform(name, lambda t: F.array(
            F.struct(_header(t.role).alias("text"), F.lit(False).alias("learned")),
            F.struct(_body(t.text).alias("text"), F.coalesce(t.role == LEARNED_ROLE, F.lit(False)).alias("learned"))))).alias(name)

    prompt = F.array_join(F.transform("prompt", lambda t: F.concat(_header(t.role), _body(t.text))), "").alias("prompt")
    return parts.select(F.col("pair").alias(pair_col), "part", prompt, segments("chosen"), segments("rejected"))
