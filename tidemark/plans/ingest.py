"""Ingest queries: landed pages, validation, flattening and load change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.operators import landing as ld
from tidemark.operators import repair
from tidemark.operators import threads as th
from tidemark.operators.folders import resolve_folders as _resolve
from tidemark.operators.folders import require_resolved
from tidemark.plans.tables import MailTables
from tidemark.schemas import EMAIL_COLUMNS
from tidemark.sources import tables as src


def _validated(t: MailTables) -> DataFrame:
    return ld.validate(ld.read_message_pages(t.landed, t.folder_rows))


def _flat(t: MailTables) -> DataFrame:
    return ld.flatten_messages(_validated(t))


def resolve_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured folder names mapped to folder ids; fails on a name that matches nothing."""
    t = MailTables(spark, tables_dir)
    resolved = _resolve(t.directory, t.watched)
    require_resolved(resolved)
    return resolved


def read_message_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing of the watched folders, tagged with its configured folder name."""
    t = MailTables(spark, tables_dir)
    return ld.read_message_pages(t.landed, t.folder_rows)


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings of the watched folders that cannot be loaded, with the reason."""
    return ld.quarantine_invalid(_validated(MailTables(spark, tables_dir)))


def flatten_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landings as flat email rows with their landing coordinates."""
    return _flat(MailTables(spark, tables_dir))


def append_new_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load would append to the stored email table."""
    t = MailTables(spark, tables_dir)
    return ld.append_new_emails(_flat(t), t.emails)


def next_email_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email table after loading every landing (stored rows plus new ones)."""
    t = MailTables(spark, tables_dir)
    return ld.next_email_table(t.emails, ld.append_new_emails(_flat(t), t.emails))


def thread_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh response time per thread over the stored email table."""
    return th.thread_response_times(MailTables(spark, tables_dir).emails)


def upsert_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change set (inserts and updates) a refresh applies to the response table."""
    t = MailTables(spark, tables_dir)
    return th.response_changes(t.responses, th.thread_response_times(t.emails))


def next_response_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response table after a refresh over the stored email table."""
    t = MailTables(spark, tables_dir)
    return th.upsert_responses(t.responses, th.thread_response_times(t.emails))


def daily_next_response_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response table after a daily run: load every landing, then refresh over the new table."""
    t = MailTables(spark, tables_dir)
    emails = ld.next_email_table(t.emails, ld.append_new_emails(_flat(t), t.emails))
    return th.upsert_responses(t.responses, th.thread_response_times(emails))


def response_changes_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response row that loading the landings fetch by fetch adds or changes."""
    t = MailTables(spark, tables_dir)
    flat = _flat(t)
    stored = t.emails.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    new_rows = ld.new_first_landings(flat, t.emails)
    messages = stored.unionByName(new_rows.select(*EMAIL_COLUMNS, "fetched_at"))
    return hist.response_feed(messages, t.responses, flat.select("thread_id", "fetched_at"))


def incremental_response_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response table after loading every landing fetch by fetch, refreshing touched threads."""
    changes = hist.latest_changes(response_changes_by_fetch(spark, tables_dir))
    return th.upsert_responses(MailTables(spark, tables_dir).responses, changes)


def scan_emails(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The stored email table, one folder by exact name (None or '' for all)."""
    return src.scan_emails(MailTables(spark, tables_dir).emails, folder)


SUPPORT_FOLDER = " support "


def scan_support_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mail of the support folder, by its configured spelling (outer spaces count)."""
    return scan_emails(spark, tables_dir, SUPPORT_FOLDER)


def scan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored response table with seconds as doubles."""
    return src.scan_responses(MailTables(spark, tables_dir).responses)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landings per watched folder and reason."""
    return ld.reject_summary(_validated(MailTables(spark, tables_dir)))


def landing_stats_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch: landed, accepted, rejected and new messages."""
    t = MailTables(spark, tables_dir)
    validated = _validated(t)
    new_rows = ld.new_first_landings(ld.flatten_messages(validated), t.emails)
    return ld.landing_stats_by_fetch(validated, new_rows)


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed more than once: repeated pages, re-fetches and moves."""
    return ld.duplicate_landings(MailTables(spark, tables_dir).landed)


def store_landing_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages whose latest landing moved folder or changed subject."""
    t = MailTables(spark, tables_dir)
    return ld.store_landing_drift(_flat(t), t.emails)


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, accepted messages received more than a day before the fetch."""
    return ld.late_landings(_flat(MailTables(spark, tables_dir)))


def unknown_folder_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings whose folder id is not in the folder directory."""
    t = MailTables(spark, tables_dir)
    return ld.unknown_folder_landings(t.landed, t.directory)


def folder_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose latest landing sits in another watched folder than their first."""
    return ld.folder_moves(_flat(MailTables(spark, tables_dir)))


def touched_thread_refresh(spark: SparkSession, tables_dir: str, fetch: str = "2025-03-03 02:00:00") -> DataFrame:
    """One ingest batch's refresh: fresh times of the threads one fetch's accepted rows name.

    The email table is the stored table plus the loads of every fetch up to
    and including ``fetch`` (a UTC timestamp).
    """
    t = MailTables(spark, tables_dir)
    at = F.to_timestamp(F.lit(fetch))
    flat = _flat(t)
    upto = flat.where(F.col("fetched_at") <= at)
    table = ld.next_email_table(t.emails, ld.append_new_emails(upto, t.emails))
    touched = flat.where(F.col("fetched_at") == at).select("thread_id")
    return th.touched_thread_times(table, touched)


def repair_missing_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A thread, and its response time, for every stored message without a thread id."""
    return repair.repair_missing_threads(next_email_table(spark, tables_dir), MailTables(spark, tables_dir).landed)
