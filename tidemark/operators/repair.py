"""Threads for stored messages that came without a thread id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.model_outputs import trimmed
from tidemark.operators.threads import thread_order, thread_response_times

MAX_GAP = "INTERVAL 7 DAYS"


def bare_subject(subject: Column) -> Column:
    """A subject in lower case without reply and forward marks; NULL when nothing is left."""
    bare = trimmed(F.regexp_replace(F.lower(subject), r"(?U)\A(\s*(re|aw|fwd):)+", ""))
    return F.when(bare != "", bare)


def missing_threads(emails: DataFrame, landed: DataFrame) -> DataFrame:
    """A ``thread_id`` for every stored message without one, and its ``source``.

    ``landed``: the thread id of its latest landing that has one.  ``grouped``: the first
    message among those of the same sender and subject with no more than seven days
    between neighbours.  A message without sender, subject or instant is alone.
    """
    lost = emails.where(F.col("thread_id").isNull()).drop("thread_id")
    latest = F.struct("fetched_at", *[(-F.col(c)).alias(c) for c in ("page_no", "pos")])
    per_folder = (
        landed.where(F.col("conversationId").isNotNull())
        .join(lost.select(F.col("email_id").alias("id")), "id", "left_semi")
        .groupBy("id", "folder_id")
        .agg(F.max(latest).alias("at"), F.max_by("conversationId", latest).alias("thread_id"))
    )
    # of several folders in one fetch the lowest id counts; a message has few folders
    order = Window.partitionBy("id").orderBy(F.col("at.fetched_at").desc(), "folder_id")
    known = per_folder.withColumn("_n", F.row_number().over(order)).where("_n = 1").select(F.col("id").alias("email_id"), "thread_id")

    sender, subject = trimmed(F.lower("from_email")), bare_subject(F.col("subject"))
    grouped = lost.join(known, "email_id", "left_anti").withColumns({"_sender": sender, "_subject": subject})
    alone = F.col("_sender").isNull() | F.col("_subject").isNull() | F.col("full_received_datetime").isNull()
    near = Window.partitionBy("_sender", "_subject").orderBy(*thread_order())
    starts = F.coalesce(F.col("full_received_datetime") > F.lag("full_received_datetime").over(near) + F.expr(MAX_GAP), F.lit(True))
    together = (
        grouped.where(~alone)
        .withColumn("_first", F.when(starts, F.col("email_id")))
        .select("email_id", F.last("_first", ignorenulls=True).over(near).alias("thread_id"))
    )
    rest = together.unionByName(grouped.where(alone).select("email_id", F.col("email_id").alias("thread_id")))
    return known.withColumn("source", F.lit("landed")).unionByName(rest.withColumn("source", F.lit("grouped")))


def repair_missing_threads(emails: DataFrame, landed: DataFrame) -> DataFrame:
    """``missing_threads`` with the response time that each thread has once they are filled in."""
    found = missing_threads(emails, landed)
    filled = emails.where(F.col("thread_id").isNull()).drop("thread_id").join(found.select("email_id", "thread_id"), "email_id")
    touched = found.select("thread_id").distinct()
    others = emails.join(touched, "thread_id", "left_semi")
    times = thread_response_times(others.unionByName(filled)).select("thread_id", "response_time_seconds")
    return found.join(times, "thread_id", "left").select("email_id", "thread_id", "source", "response_time_seconds")
