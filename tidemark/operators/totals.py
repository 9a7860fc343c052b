"""Daily report totals that can be added up, so that new mail changes them without a recount."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from tidemark.schemas import EMAIL

_FIELDS = {f.name: f for f in EMAIL.fields}
THREAD_DAYS = StructType([_FIELDS["thread_id"], _FIELDS["folder"], _FIELDS["received_date"], StructField("messages", LongType())])
MEASURES = ["total_emails", "responded_emails", "timed_emails", "response_seconds"]
# seconds are kept as decimals: sums and differences of doubles would drift
TOTALS = StructType(
    [_FIELDS["folder"], _FIELDS["received_date"], *[StructField(m, LongType()) for m in MEASURES[:3]], StructField(MEASURES[3], DecimalType(38, 6))]
)


def thread_days(emails: DataFrame) -> DataFrame:
    """Messages per thread, folder and day."""
    return emails.groupBy("thread_id", "folder", "received_date").agg(F.count(F.lit(1)).alias("messages"))


def with_times(days: DataFrame, responses: DataFrame) -> DataFrame:
    """``days`` with their thread's response row: ``responded`` and its seconds.

    A thread is summed over the parts that hold it first, so a hot one joins as few rows.
    """
    summed = days.groupBy("thread_id", "folder", "received_date").agg(F.sum("messages").alias("messages"))
    rows = responses.select("thread_id", F.lit(True).alias("responded"), F.col("response_time_seconds").cast("decimal(20,6)").alias("seconds"))
    return summed.join(rows, "thread_id", "left")


def sum_days(days: DataFrame) -> DataFrame:
    """Totals per folder and day."""
    n = F.col("messages")
    per_day = days.groupBy("folder", "received_date").agg(
        F.sum(n),
        F.sum(F.when(F.col("responded"), n).otherwise(0)),
        F.sum(F.when(F.col("seconds").isNotNull(), n).otherwise(0)),
        F.sum(F.coalesce(F.col("seconds") * n, F.lit(0))),
    )
    return per_day.toDF(*TOTALS.fieldNames()).to(TOTALS)


def negated(totals: DataFrame) -> DataFrame:
    return totals.withColumns({m: -F.col(m) for m in MEASURES})


def add_totals(*totals: DataFrame) -> DataFrame:
    """Sums of totals over the same days, without days that no message is left on."""
    parts = reduce(DataFrame.unionByName, totals)
    summed = parts.groupBy("folder", "received_date").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return summed.where(F.col("total_emails") > 0).to(TOTALS)
