"""How threads and the report looked after each daily fetch.

Both views come from one pass over all fetches instead of one run per fetch.  Of a
thread's messages that arrive together only the two earliest can set its response
time, so a thread has at most two rows per fetch here, however much mail it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import seconds_between
from tidemark.operators.report import COUNT, RESPONDED, SECONDS, summarise
from tidemark.operators.threads import thread_order
from tidemark.schemas import REPORT_WINDOW_DAYS


def thread_times_at(messages: DataFrame, moments: DataFrame) -> DataFrame:
    """Each thread's response time over the messages that had arrived by each moment.

    ``messages`` are email rows with ``fetched_at``, the fetch they arrived in (NULL:
    before all others).  ``moments`` holds distinct (thread_id, fetched_at).  Moments at
    which a thread has fewer than two messages are absent.  Sender and folder are those
    of the first message.
    """
    together = Window.partitionBy("thread_id", "fetched_at").orderBy(*thread_order())
    message = F.struct(
        F.col("full_received_datetime").isNull().alias("unknown"),
        F.col("full_received_datetime").alias("at"),
        "email_id",
        "from_email",
        "folder",
    )
    heads = (
        messages.where(F.col("thread_id").isNotNull())
        .select("thread_id", "fetched_at", "email_id", "full_received_datetime", "from_email", "folder")
        .withColumn("_n", F.row_number().over(together))
        .where(F.col("_n") <= 2)
        .select("thread_id", "fetched_at", message.alias("message"))
    )
    events = heads.unionByName(moments.where(F.col("thread_id").isNotNull()), allowMissingColumns=True)
    # the second message is the earliest of all that came behind another one
    arrival = F.col("fetched_at").asc_nulls_first()
    before = F.min("message").over(
        Window.partitionBy("thread_id").orderBy(arrival, "message").rowsBetween(Window.unboundedPreceding, -1)
    )
    so_far = Window.partitionBy("thread_id").orderBy(arrival).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    behind = F.when(before.isNotNull() & F.col("message").isNotNull(), F.greatest(before, F.col("message")))
    return (
        events.withColumn("behind", behind)
        .withColumns({"first": F.min("message").over(so_far), "second": F.min("behind").over(so_far)})
        .where(F.col("message").isNull() & F.col("second").isNotNull())
        .select(
            "thread_id",
            "fetched_at",
            F.col("first.from_email").alias("from_email"),
            F.col("first.folder").alias("folder"),
            seconds_between(F.col("second.at"), F.col("first.at")).alias(SECONDS),
        )
    )


def response_feed(messages: DataFrame, stored: DataFrame, touches: DataFrame) -> DataFrame:
    """Every response row that a fetch adds or changes, as if fetches were loaded one by one.

    ``messages`` are as for ``thread_times_at``, ``stored`` is the response table before
    the first fetch and ``touches`` the (thread_id, fetched_at) of accepted landings: a
    fetch refreshes the threads it touches.  A thread keeps the sender and folder it was
    first stored with.
    """
    in_order = Window.partitionBy("thread_id").orderBy("fetched_at")
    known = stored.select(
        "thread_id",
        F.lit(True).alias("_stored"),
        F.struct("from_email", "folder").alias("_as_stored"),
        F.col(SECONDS).cast("double").alias("_stored_seconds"),
    )
    times = thread_times_at(messages, touches.select("thread_id", "fetched_at").distinct()).join(known, "thread_id", "left")
    first = F.row_number().over(in_order) == 1
    rows = times.select(
        "thread_id",
        "fetched_at",
        (first & F.col("_stored").isNull()).alias("_new"),
        F.when(F.col("_stored"), F.col("_as_stored"))
        .otherwise(F.first(F.struct("from_email", "folder")).over(in_order))
        .alias("_row"),
        F.when(first, F.col("_stored_seconds")).otherwise(F.lag(SECONDS).over(in_order)).alias("old_seconds"),
        F.col(SECONDS).alias("new_seconds"),
    )
    return rows.where(F.col("_new") | ~F.col("old_seconds").eqNullSafe(F.col("new_seconds"))).select(
        "fetched_at",
        "thread_id",
        F.when(F.col("_new"), "insert").otherwise("update").alias("change"),
        "_row.from_email",
        "_row.folder",
        "old_seconds",
        "new_seconds",
    )


def latest_changes(feed: DataFrame) -> DataFrame:
    """The response rows that a feed leaves, one per changed thread."""
    row = F.struct("from_email", "folder", F.col("new_seconds").alias(SECONDS))
    return feed.groupBy("thread_id").agg(F.max_by(row, "fetched_at").alias("_row")).select("thread_id", "_row.*")


def report_history(messages: DataFrame, fetches: DataFrame) -> DataFrame:
    """The report's folder summary (unrounded) after each of ``fetches``, over its default window then.

    ``messages`` are email rows with the ``fetched_at`` they arrived in.  Messages are
    counted per thread, folder, day and fetch first.  A day is in the windows that end on
    it or up to 13 days later, which makes its join with the fetches one on equal days.
    """
    arrived = messages.groupBy("fetched_at").agg(F.max("received_date").alias("_last"))
    # one row per fetch, so one task orders them
    ends = fetches.distinct().join(arrived, "fetched_at", "left").select(
        "fetched_at", F.max("_last").over(Window.orderBy("fetched_at")).alias("end_date")
    )
    last_day = F.date_add("received_date", REPORT_WINDOW_DAYS - 1)
    shown = (
        messages.groupBy("thread_id", "folder", "received_date", F.col("fetched_at").alias("_arrival"))
        .agg(F.count(F.lit(1)).alias(COUNT))
        .withColumn("end_date", F.explode(F.sequence("received_date", last_day)))
        .join(ends, "end_date")
        .where(F.col("fetched_at") >= F.col("_arrival"))
        .groupBy("thread_id", "folder", "fetched_at", "end_date")
        .agg(F.sum(COUNT).alias(COUNT))
    )
    times = thread_times_at(messages, messages.select("thread_id", "fetched_at").distinct())
    times = times.select("thread_id", "fetched_at", F.struct(SECONDS).alias("_time"))
    so_far = (
        Window.partitionBy("thread_id").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = (
        shown.unionByName(times, allowMissingColumns=True)
        .withColumn("_time", F.last("_time", ignorenulls=True).over(so_far))
        .where(F.col(COUNT).isNotNull())
        # decimals add up to the same mean in any order
        .withColumns({RESPONDED: F.col("_time").isNotNull(), SECONDS: F.col(f"_time.{SECONDS}").cast("decimal(20,6)")})
    )
    return summarise(flagged, "fetched_at", "folder", "end_date")
