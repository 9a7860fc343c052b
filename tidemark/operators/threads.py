"""Thread response times and thread-level views of the email table.

A thread is the set of stored messages sharing a ``thread_id``.  Its response
time is the time from its first message to its second, ordered by received
instant (unknown instants last) and then ``email_id``; the second message
counts whoever sent it, and threads span folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import seconds_between
from tidemark.operators.keys import keep_keys


# What decides whether a message is among the first two of its thread, and what a response row takes from it.
HEAD_COLUMNS = ["thread_id", "email_id", "full_received_datetime", "from_email", "folder"]


def thread_order() -> list[Column]:
    """Order of messages inside a thread: received instant (unknown last), then email_id."""
    return [F.col("full_received_datetime").asc_nulls_last(), F.col("email_id").asc()]


def _threaded(emails: DataFrame) -> DataFrame:
    return emails.where(F.col("thread_id").isNotNull())


def first_two_messages(emails: DataFrame) -> DataFrame:
    """The first two messages of every thread, numbered 1 and 2.

    ``row_number() <= 2`` plans a partial group limit before the shuffle, so a
    hot thread sends at most two rows per map task across the network.
    """
    w = Window.partitionBy("thread_id").orderBy(*thread_order())
    return (
        _threaded(emails)
        .select(*HEAD_COLUMNS)
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 2)
    )


def thread_response_times(emails: DataFrame) -> DataFrame:
    """Fresh response time per thread of two or more messages.

    Output: ``thread_id``, ``from_email`` and ``folder`` of the first message
    and ``response_time_seconds`` from the first to the second (0 on a tie).
    """
    pairs = first_two_messages(emails)
    per_thread = pairs.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min_by(F.struct("from_email", "folder", "full_received_datetime"), F.col("_n")).alias("_first"),
        F.max_by(F.col("full_received_datetime"), F.col("_n")).alias("_second_at"),
    )
    return per_thread.where(F.col("_k") == 2).select(
        "thread_id",
        F.col("_first.from_email").alias("from_email"),
        F.col("_first.folder").alias("folder"),
        seconds_between(F.col("_second_at"), F.col("_first.full_received_datetime")).alias(
            "response_time_seconds"
        ),
    )


def _outer(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    s = stored.select(
        "thread_id",
        F.col("from_email").alias("s_from"),
        F.col("folder").alias("s_folder"),
        F.col("response_time_seconds").cast("double").alias("s_seconds"),
        F.lit(True).alias("s_present"),
    )
    f = fresh.select(
        "thread_id",
        F.col("from_email").alias("f_from"),
        F.col("folder").alias("f_folder"),
        F.col("response_time_seconds").alias("f_seconds"),
        F.lit(True).alias("f_present"),
    )
    return s.join(f, "thread_id", "full")


def upsert_responses(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The next response table.

    A stored thread keeps its stored sender and folder (NULL included) and
    takes the fresh seconds when it has a fresh time; a fresh thread that is
    not stored is added; no stored thread is removed.  Key presence, not
    ``coalesce``, decides, so a stored NULL sender is never overwritten.
    """
    j = _outer(stored, fresh)
    s_present = F.coalesce(F.col("s_present"), F.lit(False))
    f_present = F.coalesce(F.col("f_present"), F.lit(False))
    return j.select(
        "thread_id",
        F.when(s_present, F.col("s_from")).otherwise(F.col("f_from")).alias("from_email"),
        F.when(s_present, F.col("s_folder")).otherwise(F.col("f_folder")).alias("folder"),
        F.when(f_present, F.col("f_seconds")).otherwise(F.col("s_seconds")).alias(
            "response_time_seconds"
        ),
    )


def response_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The change set an upsert applies: inserted threads and stored threads whose seconds change."""
    j = _outer(stored, fresh).where(F.col("f_present"))
    s_present = F.coalesce(F.col("s_present"), F.lit(False))
    changed = s_present & ~F.col("s_seconds").eqNullSafe(F.col("f_seconds"))
    return j.where(~s_present | changed).select(
        "thread_id",
        F.when(s_present, F.col("s_from")).otherwise(F.col("f_from")).alias("from_email"),
        F.when(s_present, F.col("s_folder")).otherwise(F.col("f_folder")).alias("folder"),
        F.col("f_seconds").alias("response_time_seconds"),
        F.when(s_present, F.lit("update")).otherwise(F.lit("insert")).alias("change"),
    )


def stale_responses(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored response times that no longer agree with the stored messages."""
    j = _outer(stored, fresh).where(F.col("s_present"))
    has_fresh = F.coalesce(F.col("f_present"), F.lit(False))
    status = F.when(~has_fresh, F.lit("no_fresh_time")).when(
        ~F.col("s_seconds").eqNullSafe(F.col("f_seconds")), F.lit("changed")
    )
    return (
        j.select(
            "thread_id",
            status.alias("status"),
            F.col("s_seconds").alias("stored_seconds"),
            F.col("f_seconds").alias("fresh_seconds"),
        )
        .where(F.col("status").isNotNull())
    )


def thread_stats(emails: DataFrame) -> DataFrame:
    """Per thread: messages, distinct senders and folders, first and last arrival and span."""
    return (
        _threaded(emails)
        .groupBy("thread_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct(F.lower("from_email")).alias("senders"),
            F.countDistinct("folder").alias("folders"),
            F.min("full_received_datetime").alias("first_at"),
            F.max("full_received_datetime").alias("last_at"),
        )
        .withColumn("span_seconds", seconds_between(F.col("last_at"), F.col("first_at")))
    )


def unanswered_threads(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Threads with exactly one stored message and no stored response time.

    ``waiting_seconds`` runs to the latest received instant of the whole table,
    planned as a scalar subquery (one value), not a join.
    """
    as_of = emails.select(F.max("full_received_datetime")).scalar()
    singles = (
        _threaded(emails)
        .groupBy("thread_id")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.first(F.struct("email_id", "from_email", "folder", "full_received_datetime")).alias("_m"),
        )
        .where(F.col("_k") == 1)
        .join(responses.select("thread_id"), "thread_id", "left_anti")
    )
    return singles.select(
        "thread_id",
        F.col("_m.email_id").alias("email_id"),
        F.col("_m.from_email").alias("from_email"),
        F.col("_m.folder").alias("folder"),
        F.col("_m.full_received_datetime").alias("full_received_datetime"),
        seconds_between(as_of, F.col("_m.full_received_datetime")).alias("waiting_seconds"),
    )


def _first_message_key(prefix: str = "") -> Column:
    # Sort key of a message inside its thread: instant (unknown last), then id.
    return F.struct(
        F.col(f"{prefix}full_received_datetime").isNull().alias("_unknown"),
        F.col(f"{prefix}full_received_datetime").alias("_at"),
        F.col(f"{prefix}email_id").alias("_id"),
    )


def daily_new_threads(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Threads opened per day, with how many have a response time and how many are single messages."""
    per_thread = (
        _threaded(emails)
        .groupBy("thread_id")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.min_by(F.col("received_date"), _first_message_key()).alias("received_date"),
        )
    )
    flagged = per_thread.join(
        responses.select("thread_id", F.lit(True).alias("_resp")), "thread_id", "left"
    )
    return (
        flagged.where(F.col("received_date").isNotNull())
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("new_threads"),
            F.count_if(F.col("_resp").isNotNull()).alias("responded_threads"),
            F.count_if(F.col("_k") == 1).alias("single_message_threads"),
        )
    )


def touched_thread_times(emails: DataFrame, touched: DataFrame) -> DataFrame:
    """Fresh response times of the threads named in ``touched`` (a ``thread_id`` column).

    Every thread is first cut to its two earliest messages, map-side, so no
    thread is too large for the filter that follows.
    """
    return keep_keys(thread_response_times(emails), touched, "thread_id")


def thread_concentration(emails: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest threads with the share of their messages sent by their top sender.

    Automated alert threads show up as large threads with a share near 1; they
    weigh heavily on message-weighted response metrics.  Both steps are
    partial aggregates, so a thread holding a large share of all rows is
    summed map-side.
    """
    from tidemark.operators.report import ranked_top

    per_sender = (
        _threaded(emails)
        .groupBy("thread_id", F.lower("from_email").alias("sender"))
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    per_thread = per_sender.groupBy("thread_id").agg(
        F.sum("_k").alias("messages"),
        F.count("sender").alias("senders"),
        # top sender: most messages, a known address before NULL, then the smallest address
        F.min(
            F.struct((-F.col("_k")).alias("_neg_k"), F.col("sender").isNull().alias("_unknown"), "sender")
        ).alias("_top"),
    )
    shaped = per_thread.select(
        "thread_id",
        "messages",
        "senders",
        F.col("_top.sender").alias("top_sender"),
        ((-F.col("_top._neg_k")).cast("double") / F.col("messages").cast("double")).alias("top_sender_share"),
    )
    return ranked_top(shaped, [F.col("messages").desc(), F.col("thread_id").asc()], n).select(
        "rank", "thread_id", "messages", "senders", "top_sender", "top_sender_share"
    )
