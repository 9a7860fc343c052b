"""The mailbox's current state, from each message's latest landing.

The latest landings of a message are its landed rows with the greatest
``fetched_at``.  Read flags and locations are taken from them, so a message
read or moved since an earlier fetch shows its current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.received import received_instant
from tidemark.operators.keys import keep_keys
from tidemark.operators.report import ranked_top

UNREAD_COLUMNS = ["id", "conversationId", "subject", "receivedDateTime", "fetched_at", "from", "body"]


def latest_message_state(landed: DataFrame, root_id: str) -> DataFrame:
    """Per message id: landings, last fetch, read flag and whether it sits in the Inbox.

    One aggregate, no join back: ``max(struct(fetched_at, flag))`` picks the
    latest fetch and, among its rows, ``true`` over ``false`` over NULL, which
    is exactly "any latest landing is read / in the Inbox".
    """
    in_root = F.col("folder_id") == F.lit(root_id)
    return (
        landed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.struct("fetched_at", "isRead"))["isRead"].alias("is_read"),
            F.max(F.struct(F.col("fetched_at"), in_root.alias("in_root")))["in_root"].alias("in_inbox"),
        )
    )


def read_flags(landed: DataFrame) -> DataFrame:
    """Per message id, the read flag of its latest landings (any folder)."""
    return (
        landed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.struct("fetched_at", "isRead"))["isRead"].alias("is_read"),
        )
    )


def first_landings_of(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """The first landing, in any folder, of each message that ``ids`` names."""
    w = Window.partitionBy("id").orderBy("fetched_at", "folder_id", "page_no", "pos")
    return keep_keys(landed, ids, "id").withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def _latest_fetch(landed: DataFrame) -> DataFrame:
    """(id, fetched_at) of each message's latest fetch: a partial aggregate on two narrow columns."""
    return landed.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))


def backlog_unread_by_folder(landed: DataFrame, directory: DataFrame) -> DataFrame:
    """Per folder holding unread latest landings: unread messages and the oldest received text."""
    unread = landed.where(F.col("id").isNotNull() & (F.col("isRead") == F.lit(False))).join(
        _latest_fetch(landed), ["id", "fetched_at"], "left_semi"
    )
    per_folder = unread.groupBy("folder_id").agg(
        F.countDistinct("id").alias("unread_messages"),
        F.min("receivedDateTime").alias("oldest_received_text"),
    )
    names = directory.select(F.col("id").alias("folder_id"), F.col("displayName").alias("display_name"))
    return per_folder.join(names, "folder_id", "left").select(
        "folder_id", "display_name", "unread_messages", "oldest_received_text"
    )


def unread_inbox(landed: DataFrame, root_id: str) -> DataFrame:
    """Unread Inbox messages, one row per id, taken from the qualifying latest landing.

    The latest fetch per id is found on two narrow columns; only unread Inbox
    landings (a literal filter that reaches the scan) carry their bodies to
    the join, and the lowest (page_no, pos) wins among them.  The join's only
    key is the id (no landing is later than the latest fetch), so join and
    window share one shuffle.
    """
    latest = _latest_fetch(landed).select(F.col("id").alias("_id"), F.col("fetched_at").alias("_latest"))
    candidates = landed.where(
        F.col("id").isNotNull()
        & (F.col("folder_id") == F.lit(root_id))
        & (F.col("isRead") == F.lit(False))
    )
    w = Window.partitionBy("id").orderBy("page_no", "pos")
    return (
        candidates.join(latest, (F.col("id") == F.col("_id")) & (F.col("_latest") <= F.col("fetched_at")), "left_semi")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select(*UNREAD_COLUMNS)
    )


def scan_unread(landed: DataFrame, root_id: str, max_messages: int | None = None) -> DataFrame:
    """Unread Inbox messages as raw rows; with a cap, the newest first, then by id."""
    unread = unread_inbox(landed, root_id)
    if max_messages is None:
        return unread
    return unread.orderBy(*_newest_first()).limit(max_messages)


def _newest_first():
    return [received_instant(F.col("receivedDateTime")).desc_nulls_last(), F.col("id").asc()]


def scan_unread_capped(landed: DataFrame, root_id: str, max_messages: int = 10) -> DataFrame:
    """The newest unread Inbox messages, the batch one triage run takes, ranked."""
    unread = unread_inbox(landed, root_id)
    return ranked_top(unread, _newest_first(), max_messages).select(
        "rank",
        "id",
        "receivedDateTime",
        "subject",
        F.col("from.emailAddress.address").alias("from"),
    )


def project_triage_input(unread: DataFrame) -> DataFrame:
    """Raw unread messages flattened to the triage fields (HTML kept as is)."""
    return unread.select(
        "id",
        F.col("from.emailAddress.address").alias("from"),
        "subject",
        F.col("body.content").alias("body"),
        F.col("body.contentType").alias("contentType"),
    )


# Age buckets of unread mail, by whole days between receipt and the latest fetch.
AGE_BUCKETS = [(1, "under_1d"), (3, "1d_to_3d"), (7, "3d_to_7d")]
OLDEST_BUCKET = "7d_or_more"
UNKNOWN_BUCKET = "unknown"


def unread_age_buckets(landed: DataFrame, root_id: str) -> DataFrame:
    """Unread Inbox messages by age at the latest fetch of the whole landing table.

    Age is the latest ``fetched_at`` minus the received instant; messages
    whose received text cannot be read fall in ``unknown``.  The latest fetch
    is one value, planned as a scalar subquery.
    """
    as_of = landed.select(F.max("fetched_at")).scalar()
    age_days = (F.unix_micros(as_of) - F.unix_micros(received_instant(F.col("receivedDateTime")))) / F.lit(86400e6)
    bucket = None
    for limit, name in AGE_BUCKETS:
        cond = age_days < F.lit(float(limit))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = F.when(age_days.isNull(), F.lit(UNKNOWN_BUCKET)).otherwise(bucket.otherwise(F.lit(OLDEST_BUCKET)))
    return (
        unread_inbox(landed, root_id)
        .groupBy(bucket.alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("receivedDateTime").alias("oldest_received_text"))
    )
