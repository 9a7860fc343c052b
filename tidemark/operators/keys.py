"""Filtering rows by a set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(keys: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of ``key``."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct()


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys``.

    The join carries no hint: adaptive execution broadcasts the keys when their
    measured size allows it.
    """
    return df.join(distinct_keys(keys, key), key, "left_semi")
