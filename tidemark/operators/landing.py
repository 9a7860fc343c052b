"""Landed mailbox pages: tagging, validation, flattening and load change sets.

A *landing* is one row of the landing table: one page slot of one daily fetch
of one folder.  The same message lands again in later fetches, in another
folder after a move, and as an exact copy when a page lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import seconds_between
from tidemark.functions.received import received_instant
from tidemark.operators.folders import folder_map_frame
from tidemark.schemas import EMAIL_COLUMNS

PAGE_COLUMNS = [
    "folder",
    "folder_rank",
    "fetched_at",
    "page_no",
    "pos",
    "id",
    "conversationId",
    "subject",
    "receivedDateTime",
    "isRead",
    "from",
    "body",
]

# Order in which landings of one message are considered: the first landing
# is the earliest fetch, then the earlier configured folder, page and slot.
LANDING_ORDER = ["fetched_at", "folder_rank", "page_no", "pos"]

SECONDS_PER_DAY = 86400.0


def read_message_pages(landed: DataFrame, folder_rows: list[Row]) -> DataFrame:
    """Landings of the watched folders, tagged with the configured name and rank.

    A landing is kept once per configured name that resolves to its folder;
    landings of other folders are dropped.  The folder-id list is a literal,
    so the filter reaches the Parquet scan, and the folder map (one row per
    configured name) is broadcast.
    """
    spark = landed.sparkSession
    ids = sorted({r.folder_id for r in folder_rows})
    fmap = folder_map_frame(spark, folder_rows)
    return (
        landed.where(F.col("folder_id").isin(ids))
        .join(F.broadcast(fmap), "folder_id")
        .select(*PAGE_COLUMNS)
    )


def validate(pages: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for loadable rows) and the parsed instant.

    The first failing check names the reason: ``missing_id``, then
    ``missing_sender`` (no ``from`` or no ``from.emailAddress``), then
    ``bad_received`` (received text absent or not ISO-8601 with an offset).
    """
    instant = received_instant(F.col("receivedDateTime"))
    checked = pages.withColumn("_instant", instant)
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(
            F.col("from").isNull() | F.col("from.emailAddress").isNull(),
            F.lit("missing_sender"),
        )
        .when(F.col("_instant").isNull(), F.lit("bad_received"))
    )
    return checked.withColumn("reject_reason", reason)


def quarantine_invalid(validated: DataFrame) -> DataFrame:
    """Landings that cannot be loaded, each with the first failing check."""
    return validated.where(F.col("reject_reason").isNotNull()).select(
        "folder", "fetched_at", "page_no", "pos", "id", "receivedDateTime", "reject_reason"
    )


def flatten_messages(validated: DataFrame) -> DataFrame:
    """Accepted landings as flat email rows plus their landing coordinates.

    Date and clock time are read from the received text in its own offset;
    the instant is its UTC conversion.
    """
    return validated.where(F.col("reject_reason").isNull()).select(
        F.col("id").alias("email_id"),
        F.col("conversationId").alias("thread_id"),
        F.col("from.emailAddress.name").alias("from_name"),
        F.col("from.emailAddress.address").alias("from_email"),
        "subject",
        # accepted rows hold a valid received text, so date and clock are plain slices
        F.try_to_date(F.substring(F.col("receivedDateTime"), 1, 10)).alias("received_date"),
        F.substring(F.col("receivedDateTime"), 12, 8).alias("received_time"),
        F.col("_instant").alias("full_received_datetime"),
        "folder",
        "folder_rank",
        "fetched_at",
        "page_no",
        "pos",
    )


def first_landings(flat: DataFrame) -> DataFrame:
    """One row per email_id: its first landing (fetch, configured folder, page, slot).

    ``row_number() == 1`` plans a partial group limit before the shuffle, so
    repeated landings of one message are reduced map-side.
    """
    w = Window.partitionBy("email_id").orderBy(*LANDING_ORDER)
    return flat.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def new_first_landings(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """First landings of accepted ids that the email table does not hold yet."""
    return first_landings(flat).join(stored.select("email_id"), "email_id", "left_anti")


def append_new_emails(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows a load appends to the email table (stored ids never reappear)."""
    return new_first_landings(flat, stored).select(*EMAIL_COLUMNS)


def next_email_table(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """The email table after a load: every stored row unchanged plus the new rows."""
    return stored.select(*EMAIL_COLUMNS).unionByName(appended.select(*EMAIL_COLUMNS))


def reject_summary(validated: DataFrame) -> DataFrame:
    """Rejected landings per configured folder and reason."""
    return (
        validated.where(F.col("reject_reason").isNotNull())
        .groupBy("folder", "reject_reason")
        .agg(
            F.count(F.lit(1)).alias("rejected_rows"),
            F.countDistinct("id").alias("distinct_ids"),
        )
    )


def landing_stats_by_fetch(validated: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per fetch: landed, accepted and rejected rows and messages new to the table.

    ``new_rows`` are the new first landings (with their ``fetched_at``), so
    ``new_emails`` sums to the number of rows the load appends.
    """
    per_fetch = validated.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
    )
    fresh = new_rows.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("new_emails"))
    return per_fetch.join(fresh, "fetched_at", "left").select(
        "fetched_at",
        "landed_rows",
        "accepted_rows",
        "rejected_rows",
        F.coalesce(F.col("new_emails"), F.lit(0)).cast("bigint").alias("new_emails"),
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Messages landed more than once, any folder.

    Rows that agree on (fetched_at, folder_id, page_no, pos) are copies of one
    landing, so whole rows are counted on those four narrow columns instead of
    comparing bodies.  A message has few folders and one fetch a day, so their
    sets stay small.
    """
    slots = (
        landed.where(F.col("id").isNotNull())
        .groupBy("id", "fetched_at", "folder_id", "page_no", "pos")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.bool_or(F.col("isRead")).alias("_read"),
            F.bool_or(~F.col("isRead")).alias("_unread"),
        )
    )
    return (
        slots.groupBy("id")
        .agg(
            F.sum("_rows").alias("landings"),
            F.size(F.collect_set("folder_id")).cast("bigint").alias("folders"),
            F.size(F.collect_set("fetched_at")).cast("bigint").alias("fetches"),
            F.count(F.lit(1)).alias("_slots"),
            F.bool_or("_read").alias("_any_read"),
            F.bool_or("_unread").alias("_any_unread"),
        )
        .where(F.col("landings") >= 2)
        .select(
            "id",
            "landings",
            "folders",
            "fetches",
            (F.col("landings") - F.col("_slots")).alias("exact_repeats"),
            F.coalesce(F.col("_any_read") & F.col("_any_unread"), F.lit(False)).alias("read_changed"),
        )
    )


def latest_landings(flat: DataFrame) -> DataFrame:
    """One row per email_id: its latest landing (latest fetch, then earliest folder, page, slot)."""
    w = Window.partitionBy("email_id").orderBy(
        F.col("fetched_at").desc(), "folder_rank", "page_no", "pos"
    )
    return flat.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def store_landing_drift(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored messages whose latest landing moved folder or changed subject."""
    latest = latest_landings(flat).select(
        "email_id",
        F.col("folder").alias("landed_folder"),
        F.col("subject").alias("landed_subject"),
    )
    joined = stored.select(
        "email_id",
        F.col("folder").alias("stored_folder"),
        F.col("subject").alias("stored_subject"),
    ).join(latest, "email_id")
    drift = ~F.col("stored_folder").eqNullSafe(F.col("landed_folder")) | ~F.col(
        "stored_subject"
    ).eqNullSafe(F.col("landed_subject"))
    return joined.where(drift).select(
        "email_id", "stored_folder", "landed_folder", "stored_subject", "landed_subject"
    )


def late_landings(flat: DataFrame) -> DataFrame:
    """Per fetch: accepted rows, rows received more than a day before the fetch, worst lateness."""
    lateness = seconds_between(F.col("fetched_at"), F.col("full_received_datetime"))
    return flat.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("accepted_rows"),
        F.count_if(lateness > F.lit(SECONDS_PER_DAY)).alias("late_rows"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def unknown_folder_landings(landed: DataFrame, directory: DataFrame) -> DataFrame:
    """Landings whose folder id is not in the folder directory (e.g. deleted folders)."""
    known = directory.select(F.col("id").alias("folder_id"))
    return (
        landed.join(known, "folder_id", "left_anti")
        .groupBy("folder_id")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.countDistinct("id").alias("distinct_ids"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def folder_moves(flat: DataFrame) -> DataFrame:
    """Messages whose first and latest accepted landings sit in different watched folders.

    One row per (first folder, latest folder) pair with the number of such
    messages: how mail moves between folders after it arrives.
    """
    first = F.struct("fetched_at", "folder_rank", "page_no", "pos")
    latest = F.struct("fetched_at", *[(-F.col(c)).alias(c) for c in ("folder_rank", "page_no", "pos")])
    return (
        flat.groupBy("email_id")
        .agg(F.min_by("folder", first).alias("first_folder"), F.max_by("folder", latest).alias("latest_folder"))
        .where(~F.col("first_folder").eqNullSafe(F.col("latest_folder")))
        .groupBy("first_folder", "latest_folder")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
