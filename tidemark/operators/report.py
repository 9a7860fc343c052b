"""The mailbox report: volume, response rate and response time by folder and day.

``F`` below is the email table inside the report window and the selected
folders; ``M`` is ``F`` inner-joined to the response table on ``thread_id``,
so every message of a thread with a stored time counts as responded, the reply
included.  All panels are computed from one left join of ``F`` to the response
table, never from a second join: ``with_responses`` first counts messages per
(thread, folder, day) into ``_n`` and the panels weight each row by that count,
so the join and the aggregates stay small however many messages a thread has.
Rank statistics (quantiles) use ``with_responses_per_message`` instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import percent, round_half_even
from tidemark.schemas import EMAIL_COLUMNS, REPORT_WINDOW_DAYS

RESPONDED = "_responded"
SECONDS = "response_time_seconds"
COUNT = "_n"


@dataclass(frozen=True)
class ReportWindow:
    start: dt.date | None
    end: dt.date | None


def default_window(emails: DataFrame) -> DataFrame:
    """Earliest and latest stored date and the 14 days ending at the latest.

    Taken over the whole table, before any folder filter; not clamped to the
    earliest date; no row for an empty table.
    """
    return (
        emails.agg(
            F.min("received_date").alias("min_date"),
            F.max("received_date").alias("max_date"),
        )
        .where(F.col("max_date").isNotNull())
        .select(
            "min_date",
            "max_date",
            F.date_sub(F.col("max_date"), REPORT_WINDOW_DAYS - 1).alias("start_date"),
            F.col("max_date").alias("end_date"),
        )
    )


def resolve_window(
    emails: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> ReportWindow:
    """Turn the window into literal dates so the date filter reaches the scan.

    A missing end is the latest stored date; a missing start is 13 days
    before the end.  Resolving costs one single-value aggregate.
    """
    if end is None:
        end = emails.agg(F.max("received_date").alias("d")).first().d
    if start is None and end is not None:
        start = end - dt.timedelta(days=REPORT_WINDOW_DAYS - 1)
    return ReportWindow(start, end)


def filter_window(
    emails: DataFrame,
    window: ReportWindow,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Stored messages with start <= received_date <= end in the selected folders.

    ``folders=None`` selects every folder; an empty list selects nothing.
    Rows with a NULL date are never in a window.
    """
    out = emails.select(*EMAIL_COLUMNS)
    if window.start is None or window.end is None:
        return out.where(F.lit(False))
    out = out.where(F.col("received_date").between(F.lit(window.start), F.lit(window.end)))
    if folders is not None:
        out = out.where(F.col("folder").isin(list(folders)) if folders else F.lit(False))
    return out


def with_responses(
    windowed: DataFrame, responses: DataFrame, keys: Sequence[str] = ("folder", "received_date")
) -> DataFrame:
    """Message counts per (thread, keys) with the thread's response time and a ``responded`` flag.

    Messages are counted per thread and group key before the join, so the
    join never sees more than one row per thread and key: a thread holding a
    large share of all mail is reduced map-side instead of landing in one
    join task.  Aggregates weight each row by its count ``_n``.
    """
    counted = windowed.groupBy("thread_id", *keys).agg(F.count(F.lit(1)).alias(COUNT))
    r = responses.select(
        "thread_id",
        F.col(SECONDS).cast("double").alias(SECONDS),
        F.lit(True).alias(RESPONDED),
    )
    return counted.join(r, "thread_id", "left").withColumn(
        RESPONDED, F.coalesce(F.col(RESPONDED), F.lit(False))
    )


def with_responses_per_message(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Every message with its thread's response time and a ``responded`` flag (for rank statistics)."""
    r = responses.select(
        "thread_id",
        F.col(SECONDS).cast("double").alias(SECONDS),
        F.lit(True).alias(RESPONDED),
    )
    return emails.join(r, "thread_id", "left").withColumn(
        RESPONDED, F.coalesce(F.col(RESPONDED), F.lit(False))
    )


def join_responses(windowed: DataFrame, responses: DataFrame) -> DataFrame:
    """``M``: windowed messages whose thread has a stored response, with minutes attached."""
    r = responses.select(
        "thread_id",
        F.col("from_email").alias("from_email_resp"),
        F.col("folder").alias("folder_resp"),
        F.col(SECONDS).cast("double").alias(SECONDS),
    )
    return windowed.join(r, "thread_id").select(
        *EMAIL_COLUMNS,
        "from_email_resp",
        "folder_resp",
        SECONDS,
        (F.col(SECONDS) / F.lit(60.0)).alias("response_delay"),
    )


def _total() -> Column:
    return F.sum(F.col(COUNT))


def _responded_count() -> Column:
    return F.coalesce(F.sum(F.when(F.col(RESPONDED), F.col(COUNT))), F.lit(0)).cast("bigint")


def _mean_minutes() -> Column:
    # Mean over responded messages (each message once); NULL seconds skipped.
    known = F.col(RESPONDED) & F.col(SECONDS).isNotNull()
    secs_sum = F.sum(F.when(known, F.col(SECONDS) * F.col(COUNT)))
    secs_cnt = F.sum(F.when(known, F.col(COUNT)))
    return F.try_divide(secs_sum, secs_cnt.cast("double")) / F.lit(60.0)


def distinct_folders(emails: DataFrame) -> DataFrame:
    """The folders present in the email table (exact text; NULL is a folder too)."""
    return emails.select("folder").distinct()


def volume_by_date_folder(windowed: DataFrame) -> DataFrame:
    """Messages per day and folder of the windowed email rows."""
    return windowed.groupBy("received_date", "folder").agg(F.count(F.lit(1)).alias("email_count"))


def volume_by_date(windowed: DataFrame) -> DataFrame:
    """Messages per day of the windowed email rows."""
    return windowed.groupBy("received_date").agg(F.count(F.lit(1)).alias("email_count"))


def overall_response_rate(flagged: DataFrame) -> DataFrame:
    """100 x responded messages / messages; no row when the window is empty.

    ``email_id`` is the table key, so row counts are distinct-id counts.
    """
    return (
        flagged.agg(_total().alias("_t"), _responded_count().alias("_r"))
        .where(F.col("_t") > 0)
        .select(percent(F.col("_r"), F.col("_t")).alias("response_rate_pct"))
    )


def avg_response_time(flagged: DataFrame) -> DataFrame:
    """Mean minutes over responded messages (weighted by message); no row when none responded."""
    return (
        flagged.agg(_responded_count().alias("_r"), _mean_minutes().alias("avg_response_min"))
        .where(F.col("_r") > 0)
        .select("avg_response_min")
    )


def response_rate_by_folder(flagged: DataFrame) -> DataFrame:
    """Per folder: 100 x responded / total; NULL (not 0) when nothing responded."""
    return flagged.groupBy("folder").agg(
        percent(F.nullif(_responded_count(), F.lit(0)), _total()).alias("response_rate_pct")
    )


def response_rate_by_folder_date(flagged: DataFrame) -> DataFrame:
    """Per folder and day: total, responded and rate, 0 where nothing responded."""
    return (
        flagged.groupBy("folder", "received_date")
        .agg(
            _total().alias("total_emails"),
            _responded_count().alias("responded_emails"),
        )
        .withColumn(
            "response_rate_pct", percent(F.col("responded_emails"), F.col("total_emails"))
        )
    )


def avg_response_time_by_folder_date(flagged: DataFrame) -> DataFrame:
    """Mean minutes per folder and day; groups without responses are absent."""
    return (
        flagged.groupBy("folder", "received_date")
        .agg(_responded_count().alias("_r"), _mean_minutes().alias("avg_response_min"))
        .where(F.col("_r") > 0)
        .drop("_r")
    )


def responded_by_date_folder(flagged: DataFrame) -> DataFrame:
    """Responded messages per day and folder; groups without responses are absent."""
    return (
        flagged.groupBy("received_date", "folder")
        .agg(_responded_count().alias("responded_emails"))
        .where(F.col("responded_emails") > 0)
    )


def summarise(flagged: DataFrame, *keys: str) -> DataFrame:
    """Total, responded, mean minutes and rate per group, unrounded.

    With no responded message the responded count is NULL while minutes and rate are 0.0.
    """
    g = flagged.groupBy(*keys).agg(
        _total().alias("total_emails"),
        F.nullif(_responded_count(), F.lit(0)).alias("responded_emails"),
        _mean_minutes().alias("_mean"),
    )
    return g.select(
        *keys,
        "total_emails",
        "responded_emails",
        F.coalesce("_mean", F.lit(0.0)).alias("avg_response_min"),
        F.coalesce(percent(F.col("responded_emails"), F.col("total_emails")), F.lit(0.0)).alias("response_rate_pct"),
    )


def folder_summary(flagged: DataFrame) -> DataFrame:
    """The summary table per folder: minutes round half-even to 1 decimal, the rate to 2."""
    return summarise(flagged, "folder").withColumns(
        {
            "avg_response_min": round_half_even(F.col("avg_response_min"), 1),
            "response_rate_pct": round_half_even(F.col("response_rate_pct"), 2),
        }
    )


def report_panels(flagged: DataFrame) -> DataFrame:
    """All eight panels in one table: panel, received_date, folder, measure and value.

    One cube holds the totals per day and folder, per day, per folder and overall;
    the panels are read off its few rows, so the messages are scanned once.
    """
    totals = flagged.cube("received_date", "folder").agg(
        F.grouping_id().alias("_level"),
        _total().alias("_t"),
        _responded_count().alias("_r"),
        _mean_minutes().alias("_mean"),
    )
    both, by_date, by_folder, overall = 0, 1, 2, 3
    answered, rate = F.col("_r") > 0, percent(F.col("_r"), F.col("_t"))
    # panel, level of the cube, measure, value, and which groups the panel shows
    measures = [
        ("volume_by_date_folder", both, "email_count", F.col("_t"), F.lit(True)),
        ("volume_by_date", by_date, "email_count", F.col("_t"), F.lit(True)),
        ("overall_response_rate", overall, "response_rate_pct", rate, F.lit(True)),
        ("avg_response_time", overall, "avg_response_min", F.col("_mean"), answered),
        ("response_rate_by_folder", by_folder, "response_rate_pct", F.when(answered, rate), F.lit(True)),
        ("response_rate_by_folder_date", both, "total_emails", F.col("_t"), F.lit(True)),
        ("response_rate_by_folder_date", both, "responded_emails", F.col("_r"), F.lit(True)),
        ("response_rate_by_folder_date", both, "response_rate_pct", rate, F.lit(True)),
        ("avg_response_time_by_folder_date", both, "avg_response_min", F.col("_mean"), answered),
        ("responded_by_date_folder", both, "responded_emails", F.col("_r"), answered),
    ]
    cells = [
        F.struct(
            F.lit(panel).alias("panel"),
            F.lit(measure).alias("measure"),
            value.cast("double").alias("value"),
            ((F.col("_level") == level) & shown).alias("shown"),
        )
        for panel, level, measure, value, shown in measures
    ]
    return (
        totals.select("received_date", "folder", F.explode(F.array(*cells)).alias("_c"))
        .where("_c.shown")
        .select("_c.panel", "received_date", "folder", "_c.measure", "_c.value")
    )


def folder_date_rollup(flagged: DataFrame) -> DataFrame:
    """Totals per (folder, day), per folder, per day and overall, in one result.

    ``grouping_id`` is 0, 1, 2, 3 for those levels; rolled-up columns are NULL.
    """
    secs = F.when(F.col(RESPONDED), F.col(SECONDS) * F.col(COUNT))
    return flagged.cube("folder", "received_date").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        _total().alias("total_emails"),
        _responded_count().alias("responded_emails"),
        F.sum(secs).alias("sum_response_seconds"),
    )


# -- analytics over all stored mail (no window) --------------------------------


def response_time_quantiles_by_folder(flagged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile response minutes per folder.

    ``percentile_approx`` keeps a mergeable quantile sketch per folder, so a hot
    folder is summarised map-side; its rank error is at most n / accuracy.
    """
    minutes = F.col(SECONDS) / F.lit(60.0)
    g = (
        flagged.where(F.col(RESPONDED) & F.col(SECONDS).isNotNull())
        .groupBy("folder")
        .agg(
            F.count(F.lit(1)).alias("responded"),
            F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return g.select(
        "folder",
        "responded",
        F.col("_q")[0].alias("p50_min"),
        F.col("_q")[1].alias("p90_min"),
        F.col("_q")[2].alias("p99_min"),
    )


def approx_distinct_senders_by_date(emails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact message count and a HyperLogLog++ count of distinct senders."""
    return (
        emails.where(F.col("received_date").isNotNull())
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.approx_count_distinct(F.lower("from_email"), rsd).alias("senders"),
        )
    )


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.to_date(F.date_trunc("week", date))


def weekly_response_trend(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Per week (Monday start): volume, responded, rate and mean minutes."""
    weekly = emails.where(F.col("received_date").isNotNull()).withColumn(
        "week_start", week_start(F.col("received_date"))
    )
    flagged = with_responses(weekly, responses, ["week_start"])
    return (
        flagged.groupBy("week_start")
        .agg(
            _total().alias("total_emails"),
            _responded_count().alias("responded_emails"),
            _mean_minutes().alias("avg_response_min"),
        )
        .select(
            "week_start",
            "total_emails",
            "responded_emails",
            percent(F.col("responded_emails"), F.col("total_emails")).alias("response_rate_pct"),
            "avg_response_min",
        )
    )


def hourly_volume(emails: DataFrame) -> DataFrame:
    """Volume by weekday (1 = Monday) and hour of arrival in UTC."""
    ts = F.col("full_received_datetime")
    return (
        emails.where(ts.isNotNull())
        .groupBy(
            (F.weekday(ts) + F.lit(1)).cast("int").alias("weekday"),
            F.hour(ts).cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("email_count"),
            F.countDistinct("folder").alias("folders"),
        )
    )


def top_senders(emails: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sender addresses (case folded) with the most messages."""
    per_sender = (
        emails.where(F.col("from_email").isNotNull())
        .groupBy(F.lower("from_email").alias("from_email"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("thread_id").alias("threads"),
        )
    )
    return ranked_top(per_sender, [F.col("messages").desc(), F.col("from_email").asc()], n).select(
        "rank", "from_email", "messages", "threads"
    )


def ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps n rows);
    only those rows are numbered.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sender_domain_volume(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Volume, senders and response rate per sender mail domain."""
    addressed = emails.where(F.col("from_email").contains("@")).withColumn(
        "sender", F.lower(F.col("from_email"))
    ).withColumn("domain", F.substring_index(F.col("sender"), "@", -1))
    flagged = with_responses(addressed, responses, ["domain", "sender"])
    return (
        flagged.groupBy("domain")
        .agg(
            _total().alias("messages"),
            F.countDistinct("sender").alias("senders"),
            _responded_count().alias("responded_emails"),
        )
        .withColumn("response_rate_pct", percent(F.col("responded_emails"), F.col("messages")))
    )


def email_store_profile(emails: DataFrame) -> DataFrame:
    """Data-quality counts over the email table."""
    ts = F.col("full_received_datetime")
    return emails.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("thread_id").isNull()).alias("null_thread"),
        F.count_if(F.col("from_email").isNull()).alias("null_sender"),
        F.count_if(F.col("subject") == "").alias("empty_subject"),
        F.count_if(F.col("subject").isNull()).alias("null_subject"),
        F.count_if(F.col("received_date") != F.to_date(ts)).alias("offset_dated"),
        F.countDistinct("folder").alias("folder_spellings"),
    )


# Response-time service levels, in seconds.
SLA_LIMITS = {"within_1h": 3600.0, "within_24h": 86400.0}


def response_sla_by_week(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Per folder and week: responded messages and the share answered within 1 and 24 hours.

    Messages count once each (as in the report); only messages whose thread
    has a known response time are considered.
    """
    weekly = emails.where(F.col("received_date").isNotNull()).withColumn(
        "week_start", week_start(F.col("received_date"))
    )
    flagged = with_responses(weekly, responses, ["folder", "week_start"])
    known = flagged.where(F.col(RESPONDED) & F.col(SECONDS).isNotNull())
    g = known.groupBy("folder", "week_start").agg(
        _total().alias("responded"),
        *[
            F.coalesce(F.sum(F.when(F.col(SECONDS) <= F.lit(limit), F.col(COUNT))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for name, limit in SLA_LIMITS.items()
        ],
    )
    return g.select(
        "folder",
        "week_start",
        "responded",
        *SLA_LIMITS,
        *[percent(F.col(name), F.col("responded")).alias(f"pct_{name}") for name in SLA_LIMITS],
    )


def response_time_quantiles_by_sender_domain(per_message: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile response minutes per sender mail domain.

    Each responded message with a known time counts once; the domain is the
    lower-cased text after the last '@' of the sender address.
    """
    minutes = F.col(SECONDS) / F.lit(60.0)
    g = (
        per_message.where(F.col(RESPONDED) & F.col(SECONDS).isNotNull() & F.col("from_email").contains("@"))
        .groupBy(F.substring_index(F.lower("from_email"), "@", -1).alias("domain"))
        .agg(
            F.count(F.lit(1)).alias("responded"),
            F.percentile_approx(minutes, [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return g.select("domain", "responded", F.col("_q")[0].alias("p50_min"), F.col("_q")[1].alias("p90_min"))
