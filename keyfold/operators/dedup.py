"""Keeping replayed rows once.

Replayed rows are exact copies sharing their id, so keeping any one row per
id is exact.  ``dropDuplicates`` plans as a hash aggregate with a map-side
partial step: copies collapse inside each input partition before the shuffle,
so even an id copied into a third of all rows ships one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_once(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` (rows sharing a key are copies)."""
    return df.dropDuplicates([key])
