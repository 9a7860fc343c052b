"""The shipment reference sheet: lookup index and validation.

Lookups compare IDs upper-cased but not trimmed, and the first sheet row
(lowest ``row_no``) wins for an ID that occurs more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sheet_lookup_index(sheet: DataFrame) -> DataFrame:
    """One row per upper-cased ID with the whole first row for it.

    ``min(struct(row_no, ...))`` is a partial aggregate, so an ID repeated on
    many rows is reduced before the shuffle.
    """
    value_cols = [c for c in sheet.columns if c != "row_no"]
    keyed = sheet.where(F.col("ID").isNotNull() & (F.col("ID") != "")).withColumn(
        "id_key", F.upper(F.col("ID"))
    )
    first = keyed.groupBy("id_key").agg(
        F.min(F.struct("row_no", *[F.col(f"`{c}`") for c in value_cols])).alias("_row")
    )
    return first.select("id_key", "_row.*")


def sheet_duplicate_ids(sheet: DataFrame) -> DataFrame:
    """IDs (case ignored, '' included) that occur on two or more sheet rows."""
    return (
        sheet.where(F.col("ID").isNotNull())
        .groupBy(F.upper(F.col("ID")).alias("id_key"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_no").alias("first_row_no"),
            F.countDistinct("ID").alias("spellings"),
        )
        .where(F.col("rows") >= 2)
    )
