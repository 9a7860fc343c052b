"""Small daily summaries from which waits and senders of any window of days follow.

A summary holds two counts and two sketches per folder and day: response minutes (KLL)
and sender addresses (HyperLogLog).  Sketches of several days merge into that of their
window, so stored mail is read once, however many windows are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import REPORT_WINDOW_DAYS

# ranks are off by less than 0.3 %, distinct senders by about 0.8 % (one standard error)
MINUTES_K = 2000
SENDERS_LG_K = 14
REPEAT_ROWS = 10_000


def day_summaries(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per folder and day with mail: messages, timed messages and both sketches.

    Messages are counted per thread before response times are joined, so a thread with
    much of the mail joins as one row a day.
    """
    dated = emails.where(F.col("received_date").isNotNull())
    senders = dated.groupBy("folder", "received_date").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(F.lower("from_email"), SENDERS_LG_K).alias("senders")
    )
    minutes = responses.where(F.col("response_time_seconds").isNotNull()).select(
        "thread_id", (F.col("response_time_seconds") / 60).alias("minutes")
    )
    per_thread = dated.groupBy("thread_id", "folder", "received_date").agg(F.count(F.lit(1)).alias("n")).join(minutes, "thread_id")
    # a time enters the sketch once per message; long runs of it are cut into several rows
    blocks = per_thread.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(REPEAT_ROWS))))
    size = F.least(F.col("n") - F.col("block"), F.lit(REPEAT_ROWS)).cast("int")
    single = blocks.select("folder", "received_date", F.explode(F.array_repeat("minutes", size)).alias("minutes"))
    waits = single.groupBy("folder", "received_date").agg(
        F.count(F.lit(1)).alias("timed"), F.kll_sketch_agg_double("minutes", MINUTES_K).alias("waits")
    )
    return senders.unionByName(waits, allowMissingColumns=True).groupBy("folder", "received_date").agg(
        F.max("messages").alias("messages"), F.coalesce(F.max("timed"), F.lit(0)).alias("timed"), F.max("senders").alias("senders"), F.max("waits").alias("waits")
    )


def window_trend(summaries: DataFrame, days: int = REPORT_WINDOW_DAYS) -> DataFrame:
    """Messages, waits and senders of every window of ``days`` days, per folder and last day of the window.

    Windows end on any day up to the latest one with mail.
    """
    latest = summaries.select(F.max("received_date")).scalar()
    ends = F.explode(F.sequence("received_date", F.least(F.date_add("received_date", days - 1), latest)))
    merged = summaries.withColumn("end_date", ends).groupBy("end_date", "folder").agg(
        F.sum("messages").alias("messages"),
        F.sum("timed").alias("timed"),
        F.kll_merge_agg_double("waits", MINUTES_K).alias("waits"),
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"),
    )

    def wait(q: float):
        return F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("waits", F.lit(q)))

    return merged.select("end_date", "folder", "messages", "timed", wait(0.5).alias("p50_min"), wait(0.9).alias("p90_min"), "senders")
