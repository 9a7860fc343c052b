import datetime as dt

from pyspark.sql import functions as F
from rows import email, emails_df, responses_df

from tidemark.operators import report as rep
from tidemark.operators import threads as th


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_second_message_defines_the_response_and_ties_give_zero(spark):
    emails = emails_df(
        spark,
        [
            email("b", "T1", "2025-03-01T10:05:00", sender="bob@x.example"),
            email("a", "T1", "2025-03-01T10:00:00", folder="Support", sender="ann@x.example"),
            email("c", "T1", "2025-03-01T09:00:00+00:00".replace("+00:00", ""), folder="Archive"),
            email("d", "T2", "2025-03-02T10:00:00"),
            email("e", "T2", "2025-03-02T10:00:00"),
            email("f", "T3", "2025-03-03T10:00:00"),
            email("g", None, "2025-03-03T10:00:00"),
            email("h", None, "2025-03-03T11:00:00"),
            email("i", "T4", None),
            email("j", "T4", "2025-03-04T10:00:00"),
        ],
    )
    got = by_key(th.thread_response_times(emails), "thread_id")
    assert set(got) == {"T1", "T2", "T4"}
    assert got["T1"]["response_time_seconds"] == 3600.0 and got["T1"]["folder"] == "Archive"
    assert got["T2"]["response_time_seconds"] == 0.0
    # an unknown instant sorts last, so the time to it is unknown
    assert got["T4"]["folder"] == "Inbox" and got["T4"]["response_time_seconds"] is None


def test_upsert_keeps_stored_sender_even_null_and_never_deletes(spark):
    stored = responses_df(spark, [("T1", None, "Old", 10.0), ("T9", "z@x", "Inbox", 5.0)])
    fresh = responses_df(spark, [("T1", "new@x", "New", 20.0), ("T2", "b@x", "Inbox", 1.0)])
    got = by_key(th.upsert_responses(stored, fresh), "thread_id")
    assert got["T1"] == {"thread_id": "T1", "from_email": None, "folder": "Old", "response_time_seconds": 20.0}
    assert got["T2"]["from_email"] == "b@x"
    assert got["T9"]["response_time_seconds"] == 5.0
    changes = by_key(th.response_changes(stored, fresh), "thread_id")
    assert {k: v["change"] for k, v in changes.items()} == {"T1": "update", "T2": "insert"}
    stale = by_key(th.stale_responses(stored, fresh), "thread_id")
    assert {k: v["status"] for k, v in stale.items()} == {"T1": "changed", "T9": "no_fresh_time"}


def flagged(spark):
    emails = emails_df(
        spark,
        [
            email("a", "T1", "2025-03-10T10:00:00", folder="Inbox"),
            email("b", "T1", "2025-03-10T11:00:00", folder="Support"),
            email("c", "T2", "2025-03-11T10:00:00", folder="Support"),
            email("d", "T3", "2025-03-11T10:00:00", folder="Billing"),
            email("e", None, "2025-03-11T10:00:00", folder="Billing"),
            email("old", "T1", "2025-02-01T10:00:00", folder="Inbox"),
        ],
    )
    responses = responses_df(spark, [("T1", "a@x", "Inbox", 3600.0), ("T2", None, "Support", None)])
    window = rep.resolve_window(emails)
    return rep.with_responses(rep.filter_window(emails, window), responses)


def test_window_defaults_to_fourteen_days_ending_at_latest_date(spark):
    emails = emails_df(spark, [email("a", "T", "2025-03-20T10:00:00"), email("b", "T", "2025-03-01T10:00:00")])
    w = rep.resolve_window(emails)
    assert (w.start, w.end) == (dt.date(2025, 3, 7), dt.date(2025, 3, 20))
    assert rep.filter_window(emails, w, []).count() == 0


def test_no_response_shows_as_null_zero_or_absent_per_panel(spark):
    f = flagged(spark)
    by_folder = by_key(rep.response_rate_by_folder(f), "folder")
    assert by_folder["Billing"]["response_rate_pct"] is None
    assert by_folder["Support"]["response_rate_pct"] == 100.0
    per_day = {(r.folder, r.received_date): r for r in rep.response_rate_by_folder_date(f).collect()}
    assert per_day[("Billing", dt.date(2025, 3, 11))].response_rate_pct == 0.0
    absent = {(r.folder, r.received_date) for r in rep.avg_response_time_by_folder_date(f).collect()}
    assert ("Billing", dt.date(2025, 3, 11)) not in absent
    summary = by_key(rep.folder_summary(f), "folder")
    assert summary["Billing"]["responded_emails"] is None
    assert summary["Billing"]["avg_response_min"] == 0.0 and summary["Billing"]["response_rate_pct"] == 0.0
    # T2 responded but its seconds are unknown: counted, mean falls back to 0.0
    assert summary["Support"]["responded_emails"] == 2 and summary["Support"]["avg_response_min"] == 60.0


def test_mean_is_weighted_by_message(spark):
    f = flagged(spark)
    assert rep.avg_response_time(f).first().avg_response_min == 60.0
    assert rep.overall_response_rate(f).first().response_rate_pct == 60.0


def test_rounding_is_half_even_on_the_scaled_double(spark):
    from tidemark.functions.numeric import round_half_even

    row = spark.range(1).select(
        round_half_even(F.lit(3.125), 2).alias("a"), round_half_even(F.lit(0.25), 1).alias("b")
    ).first()
    assert (row.a, row.b) == (3.12, 0.2)


def test_rollup_levels_and_grouping_ids(spark):
    out = rep.folder_date_rollup(flagged(spark)).collect()
    ids = {r.grouping_id for r in out}
    assert ids == {0, 1, 2, 3}
    grand = [r for r in out if r.grouping_id == 3][0]
    assert (grand.total_emails, grand.responded_emails, grand.sum_response_seconds) == (5, 3, 7200.0)
