"""Validation rules and defect counts for the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import utc_date

from keyfold.functions.text import tokens

# Reasons a reading is rejected, in the order they are checked.
UNKNOWN_SOURCE = "unknown_source"
NULL_VALUE = "null_value"
OUT_OF_RANGE = "out_of_range"

# Leading or trailing white space (Java's \s: space, tab, line breaks, VT, FF).
_EDGE_SPACE = r"^\s+|\s+$"


def reading_reason(known_source: Column, x: Column, lo: int = 0, hi: int = 99) -> Column:
    """The first rule a reading breaks, or null when it is valid."""
    return (F.when(~known_source, F.lit(UNKNOWN_SOURCE))
            .when(x.isNull(), F.lit(NULL_VALUE))
            .when((x < lo) | (x > hi), F.lit(OUT_OF_RANGE)))


def validate_readings(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct readings with ``reason`` (null when valid) and ``arrival_date``.

    The registry join is planned by Catalyst: broadcast while the registry is
    small by its size statistics, a sort-merge join (with adaptive skew
    splitting for a hub source) once it is not.
    """
    known = sources.select("source_id", F.lit(True).alias("_known")).dropDuplicates(["source_id"])
    distinct = readings.dropDuplicates(["reading_id"])
    joined = distinct.join(known, "source_id", "left")
    return joined.select(
        *readings.columns,
        reading_reason(F.coalesce(F.col("_known"), F.lit(False)), F.col("x")).alias("reason"),
        utc_date("arrival_time").alias("arrival_date"))


def trim_space(c: Column) -> Column:
    """Remove white space at both ends (not only the space character)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_registry(sources: DataFrame) -> DataFrame:
    """Trimmed names (case kept) and trimmed, lower-cased kinds; nulls kept."""
    return sources.select("source_id", trim_space(F.col("name")).alias("name"),
                          F.lower(trim_space(F.col("kind"))).alias("kind"),
                          "model_id", "period_ms", "created_at")


def line_defects(text: Column) -> dict[str, Column]:
    """0/1 indicators of text defects, evaluated before tokenizing."""
    return {
        "null_text": text.isNull(),
        "blank": text.isNotNull() & text.rlike(r"^\s*$"),
        "cr_ended": text.endswith("\r"),
        "over_10k": F.length(text) > 10_000,
        "no_tokens": F.coalesce(F.size(tokens(text)) == 0, F.lit(True)),
    }


# Documented value range of each (cleaned) source kind: lowest, highest.
KIND_RANGES = {
    "random": (0, 99),
    "timestamped": (0, 99),
    "slow_random": (0, 9),
    "constant": (1, 2),
}
TEXT_KIND = "text"
OUTSIDE_KIND_RANGE = "outside_kind_range"
TEXT_SOURCE = "text_source"


def kind_reason(kind: Column, x: Column) -> Column:
    """Why a value breaks its source kind's range, or null when it does not."""
    outside = F.lit(False)
    for name, (lo, hi) in KIND_RANGES.items():
        outside = outside | ((kind == name) & ((x < lo) | (x > hi)))
    return (F.when(kind == TEXT_KIND, F.lit(TEXT_SOURCE))
            .when(outside, F.lit(OUTSIDE_KIND_RANGE)))
