"""How long customers wait once triage has handed their message to a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import seconds_between
from tidemark.functions.received import received_instant
from tidemark.operators.keys import keep_keys
from tidemark.operators.mailbox import first_landings_of
from tidemark.operators.triage import FORWARDED


def next_of_another(messages: DataFrame, questions: DataFrame, *keys: str) -> DataFrame:
    """Add to ``questions`` the instant of the next message with the same keys and another id.

    Both tables hold the keys, ``id`` and ``at``.  Rows are read from the latest to the
    earliest, so one running pass knows the nearest later message and, should that be
    the question's own, the nearest later one of another id.
    """
    rows = messages.select(*keys, "id", "at", F.lit(False).alias("asks")).unionByName(
        questions.withColumn("asks", F.lit(True)), allowMissingColumns=True
    )
    # a message at the very instant of a question is not later, so the question is read first
    backwards = Window.partitionBy(*keys).orderBy(F.desc("at"), F.desc("asks"), "id").rowsBetween(Window.unboundedPreceding, -1)
    near = F.last(F.when(~F.col("asks"), F.struct("id", "at")), ignorenulls=True).over(backwards)
    other = F.when(~F.col("asks") & (F.col("near.id") != F.col("id")), F.col("near.at"))
    return (
        rows.withColumn("near", near)
        .withColumn("other", F.last(other, ignorenulls=True).over(backwards))
        .where("asks")
        .withColumn("next_at", F.when(F.col("near.id") != F.col("id"), F.col("near.at")).otherwise(F.col("other")))
        .select(*questions.columns, "next_at")
    )


def forwarded_follow_up(log: DataFrame, landed: DataFrame) -> DataFrame:
    """The next message in the thread after each message was first forwarded, and the wait for it.

    Threads are searched day by day: most answers are found on the day of the forward,
    the others among the first two messages of each later day.  No task then reads a
    whole thread, however long it is.
    """
    forwarded = (
        log.where(F.col("action") == FORWARDED)
        .groupBy(F.col("message_id").alias("id"))
        .agg(F.min("decided_at").alias("forwarded_at"))
    )
    threads = first_landings_of(landed, forwarded).select("id", F.col("conversationId").alias("thread_id"))
    forwarded = forwarded.join(threads, "id", "left")
    asked = forwarded.where(F.col("thread_id").isNotNull()).select(
        "thread_id", "id", F.col("forwarded_at").alias("at"), F.to_date("forwarded_at").alias("day")
    )
    messages = (
        keep_keys(landed.withColumnRenamed("conversationId", "thread_id"), asked, "thread_id")
        .select("thread_id", "id", received_instant("receivedDateTime").alias("at"))
        .where(F.col("id").isNotNull() & F.col("at").isNotNull())
        .groupBy("thread_id", "id", "at")
        .agg(F.to_date("at").alias("day"))
    )
    same_day = next_of_another(messages, asked, "thread_id", "day")
    # the first message of a day and the first of another id
    first = Window.partitionBy("thread_id", "day").orderBy("at", "id")
    openers = (
        messages.groupBy("thread_id", "day", "id")
        .agg(F.min("at").alias("at"))
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= 2)
    )
    end_of_day = F.date_add("day", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    waiting = same_day.where(F.col("next_at").isNull()).select("thread_id", "id", end_of_day.alias("at"))
    found = same_day.where(F.col("next_at").isNotNull()).select("id", "next_at").unionByName(
        next_of_another(openers, waiting, "thread_id").select("id", "next_at")
    )
    return forwarded.join(found, "id", "left").select(
        F.col("id").alias("message_id"),
        "thread_id",
        "forwarded_at",
        F.col("next_at").alias("next_received_at"),
        seconds_between(F.col("next_at"), F.col("forwarded_at")).alias("wait_seconds"),
    )
