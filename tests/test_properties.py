"""Invariants that hold for any mailbox, checked on generated email and response tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import emails_df, responses_df

from tidemark.operators import report as rep
from tidemark.operators import threads as th

FOLDERS = ["Inbox", " support ", "BILLING", None]
BASE = dt.datetime(2025, 3, 1, 8, 0, 0)


@st.composite
def mailbox(draw):
    n = draw(st.integers(min_value=0, max_value=25))
    rows = []
    for i in range(n):
        thread = draw(st.sampled_from(["T1", "T2", "T3", "T4", None]))
        minutes = draw(st.integers(min_value=0, max_value=60 * 24 * 20))
        at = BASE + dt.timedelta(minutes=minutes) if draw(st.booleans()) or i % 5 else None
        rows.append(
            (
                f"e{i}",
                thread,
                None,
                draw(st.sampled_from(["a@x.example", "B@x.example", None])),
                "s",
                at.date() if at else None,
                at.strftime("%H:%M:%S") if at else None,
                at,
                draw(st.sampled_from(FOLDERS)),
            )
        )
    stored = draw(st.lists(st.sampled_from(["T1", "T2", "T3"]), unique=True))
    responses = [(t, None, "Inbox", float(draw(st.integers(0, 10_000)))) for t in stored]
    return rows, responses


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(mailbox())
def test_report_panels_agree_and_rates_are_bounded(spark, data):
    rows, resp = data
    emails, responses = emails_df(spark, rows), responses_df(spark, resp)
    window = rep.resolve_window(emails)
    windowed = rep.filter_window(emails, window)
    flagged = rep.with_responses(windowed, responses)
    by_day = {r.received_date: r.email_count for r in rep.volume_by_date(windowed).collect()}
    summed = {}
    for r in rep.volume_by_date_folder(windowed).collect():
        summed[r.received_date] = summed.get(r.received_date, 0) + r.email_count
    assert by_day == summed
    for r in rep.response_rate_by_folder_date(flagged).collect():
        assert 0.0 <= r.response_rate_pct <= 100.0 and r.responded_emails <= r.total_emails
    for r in rep.overall_response_rate(flagged).collect():
        assert 0.0 <= r.response_rate_pct <= 100.0
    totals = {r.folder: r.total_emails for r in rep.folder_summary(flagged).collect()}
    assert sum(totals.values()) == windowed.count()
    # the pre-aggregated join equals counting message by message
    per_message = rep.with_responses_per_message(windowed, responses)
    assert per_message.where(F.col("_responded")).count() == sum(
        r.responded_emails for r in rep.response_rate_by_folder_date(flagged).collect()
    )


@SETTINGS
@given(mailbox(), st.integers(min_value=1, max_value=7))
def test_thread_times_ignore_partitioning(spark, data, parts):
    rows, _ = data
    emails = emails_df(spark, rows)
    a = sorted(tuple(r) for r in th.thread_response_times(emails).collect())
    b = sorted(tuple(r) for r in th.thread_response_times(emails.repartition(parts)).collect())
    assert a == b
    for r in a:
        assert r[3] is None or r[3] >= 0.0


@SETTINGS
@given(mailbox())
def test_refreshing_twice_equals_refreshing_once(spark, data):
    rows, resp = data
    emails, responses = emails_df(spark, rows), responses_df(spark, resp)
    fresh = th.thread_response_times(emails)
    once = th.upsert_responses(responses, fresh)
    twice = th.upsert_responses(once, fresh)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert th.response_changes(once, fresh).count() == 0


@st.composite
def decision_log(draw):
    rows = []
    for i in range(draw(st.integers(min_value=0, max_value=30))):
        rows.append(
            (
                i,
                f"m{draw(st.integers(0, 8))}",
                BASE + dt.timedelta(hours=draw(st.integers(0, 24 * 20))),
                draw(st.sampled_from(["Track and Trace", "Vessel Schedule", "Customs", "Invoice", "Other"])),
                draw(st.sampled_from(["automated", "forwarded", "retried"])),
                "matched",
                None,
                None,
            )
        )
    return rows


@SETTINGS
@given(decision_log())
def test_counters_agree_with_the_domain_breakdown(spark, rows):
    from tidemark.operators import triage as tr

    log = spark.createDataFrame(
        rows,
        "log_id bigint, message_id string, decided_at timestamp, domain string, action string, "
        "reason string, entity_id string, sheet_row_no bigint",
    )
    totals = tr.automation_totals(log).first()
    by_domain = sum(r.email_count for r in tr.domain_breakdown(log).collect())
    known = sum(1 for r in rows if r[4] in ("automated", "forwarded"))
    assert totals.automated + totals.forwarded == known
    assert by_domain == len(rows)
    daily = tr.automation_rate_by_day(log).collect()
    assert sum(r.automated + r.forwarded for r in daily) == known
    for r in daily:
        assert r.automation_rate_pct is None or 0.0 <= r.automation_rate_pct <= 100.0
