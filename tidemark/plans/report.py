"""Report queries over the stored email and response tables.

The windowed panels take a ``selection``: ``start`` and ``end`` (inclusive dates)
and ``folders`` (exact names; an empty list selects nothing).  By default that is
the 14 days ending at the latest stored date, in all folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history as hist
from tidemark.operators import landing as ld
from tidemark.operators import trend as tn
from tidemark.operators import report as rep
from tidemark.operators import threads as th
from tidemark.operators import trend as tn
from tidemark.plans.tables import MailTables
from tidemark.session import shared_work_dir


def _windowed(
    t: MailTables,
    start: dt.date | None = None,
    end: dt.date | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    window = rep.resolve_window(t.emails, start, end)
    return rep.filter_window(t.emails, window, folders)


def _flagged(t: MailTables, **selection) -> DataFrame:
    return rep.with_responses(_windowed(t, **selection), t.responses)


def _all_per_message(t: MailTables) -> DataFrame:
    return rep.with_responses_per_message(t.emails, t.responses)


def default_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest stored date and the 14-day window ending at the latest."""
    return rep.default_window(MailTables(spark, tables_dir).emails)


def filter_window(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Stored messages inside the default window, all folders."""
    return _windowed(MailTables(spark, tables_dir), **selection)


def join_responses(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed messages whose thread has a stored response time, with minutes attached."""
    t = MailTables(spark, tables_dir)
    return rep.join_responses(_windowed(t, **selection), t.responses)


def distinct_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder values present in the stored email table (exact text)."""
    return rep.distinct_folders(MailTables(spark, tables_dir).emails)


def volume_by_date_folder(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed message volume per day and folder."""
    return rep.volume_by_date_folder(_windowed(MailTables(spark, tables_dir), **selection))


def volume_by_date(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed message volume per day."""
    return rep.volume_by_date(_windowed(MailTables(spark, tables_dir), **selection))


def overall_response_rate(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Share of windowed messages whose thread has a stored response time."""
    return rep.overall_response_rate(_flagged(MailTables(spark, tables_dir), **selection))


def avg_response_time(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Mean response minutes over windowed responded messages, weighted by message."""
    return rep.avg_response_time(_flagged(MailTables(spark, tables_dir), **selection))


def response_rate_by_folder(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed response rate per folder; NULL where nothing responded."""
    return rep.response_rate_by_folder(_flagged(MailTables(spark, tables_dir), **selection))


def response_rate_by_folder_date(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed total, responded and rate per folder and day; 0 where nothing responded."""
    return rep.response_rate_by_folder_date(_flagged(MailTables(spark, tables_dir), **selection))


def avg_response_time_by_folder_date(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed mean response minutes per folder and day; groups without responses absent."""
    return rep.avg_response_time_by_folder_date(_flagged(MailTables(spark, tables_dir), **selection))


def responded_by_date_folder(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed responded messages per day and folder; groups without responses absent."""
    return rep.responded_by_date_folder(_flagged(MailTables(spark, tables_dir), **selection))


def folder_summary(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """The summary table over the default window (taken before any folder filter)."""
    return rep.folder_summary(_flagged(MailTables(spark, tables_dir), **selection))


CUSTOM_START = dt.date(2025, 1, 20)
CUSTOM_END = dt.date(2025, 1, 31)
CUSTOM_FOLDERS = ("Inbox", " support ")


def folder_summary_custom(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = CUSTOM_START,
    end: dt.date = CUSTOM_END,
    folders: Sequence[str] = CUSTOM_FOLDERS,
) -> DataFrame:
    """The summary table for a chosen window and folder list (names match exactly)."""
    return folder_summary(spark, tables_dir, start=start, end=end, folders=folders)


PANEL_START = dt.date(2025, 1, 13)
PANEL_END = dt.date(2025, 2, 2)
PANEL_FOLDERS = ("Inbox", "BILLING", " support ")


def report_panels(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = PANEL_START,
    end: dt.date = PANEL_END,
    folders: Sequence[str] = PANEL_FOLDERS,
) -> DataFrame:
    """The values behind all eight report panels for a chosen window and folder list."""
    return rep.report_panels(_flagged(MailTables(spark, tables_dir), start=start, end=end, folders=folders))


def report_history_by_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder summary as each daily run since the first fetch would have shown it."""
    t = MailTables(spark, tables_dir)
    messages = ld.first_landings(ld.flatten_messages(ld.validate(ld.read_message_pages(t.landed, t.folder_rows))))
    return hist.report_history(messages, t.landed.select("fetched_at"))


def folder_date_rollup(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Windowed totals per folder and day with folder, day and grand subtotals (a cube)."""
    return rep.folder_date_rollup(_flagged(MailTables(spark, tables_dir), **selection))


def response_time_quantiles_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile response minutes per folder, all mail."""
    return rep.response_time_quantiles_by_folder(_all_per_message(MailTables(spark, tables_dir)))


def approx_distinct_senders_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and approximate distinct senders per day, all mail."""
    return rep.approx_distinct_senders_by_date(MailTables(spark, tables_dir).emails)


def weekly_response_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly volume, response rate and mean response minutes, all mail."""
    t = MailTables(spark, tables_dir)
    return rep.weekly_response_trend(t.emails, t.responses)


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message volume by weekday and UTC hour, all mail."""
    return rep.hourly_volume(MailTables(spark, tables_dir).emails)


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 sender addresses with the most stored messages."""
    return rep.top_senders(MailTables(spark, tables_dir).emails)


def sender_domain_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, senders and response rate per sender mail domain."""
    t = MailTables(spark, tables_dir)
    return rep.sender_domain_volume(t.emails, t.responses)


def email_store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts over the stored email table."""
    return rep.email_store_profile(MailTables(spark, tables_dir).emails)


def thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: messages, senders, folders, first and last arrival and span."""
    return th.thread_stats(MailTables(spark, tables_dir).emails)


def unanswered_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-message threads without a response time and how long they have waited."""
    t = MailTables(spark, tables_dir)
    return th.unanswered_threads(t.emails, t.responses)


def stale_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored response times that disagree with a recomputation from the stored messages."""
    t = MailTables(spark, tables_dir)
    return th.stale_responses(t.responses, th.thread_response_times(t.emails))


def daily_new_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads opened per day, with how many have a response time or a single message."""
    t = MailTables(spark, tables_dir)
    return th.daily_new_threads(t.emails, t.responses)


def response_sla_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder and week, the share of responded messages answered within 1 and 24 hours."""
    t = MailTables(spark, tables_dir)
    return rep.response_sla_by_week(t.emails, t.responses)


def thread_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest threads and how much of each comes from its top sender."""
    return th.thread_concentration(MailTables(spark, tables_dir).emails)


def response_time_quantiles_by_sender_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile response minutes per sender mail domain."""
    return rep.response_time_quantiles_by_sender_domain(_all_per_message(MailTables(spark, tables_dir)))


def report_trend_by_day(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Volume, waits and senders of every 14-day window, from daily summaries.

    The summaries are kept under ``summaries_dir``, by default a new folder on shared storage.
    """
    t = MailTables(spark, tables_dir)
    path = summaries_dir or f"{shared_work_dir(spark)}/day_summaries"
    tn.day_summaries(t.emails, t.responses).write.parquet(path)
    return tn.window_trend(spark.read.parquet(path))
