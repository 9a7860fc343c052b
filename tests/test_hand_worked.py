"""Queries over a few made-up messages, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import Row
from rows import ROOT, SUPPORT, directory_df, email, emails_df, landed_df, landing, responses_df

from tidemark.operators import landing as ld
from tidemark.operators import threads as th
from tidemark.operators import triage as tr
from tidemark.plans import report

FEB1, MAR10 = dt.date(2025, 2, 1), dt.date(2025, 3, 10)
CHOSEN = {"start": FEB1, "end": MAR10, "folders": ["Inbox"]}
F1, F2 = "2025-03-01T02:00:00", "2025-03-02T02:00:00"

PANELS = {
    report.volume_by_date_folder: [(FEB1, "Inbox", 1), (MAR10, "Inbox", 2)],
    report.volume_by_date: [(FEB1, 1), (MAR10, 2)],
    report.overall_response_rate: [(200 / 3,)],
    report.avg_response_time: [(60.0,)],
    report.response_rate_by_folder: [("Inbox", 200 / 3)],
    report.response_rate_by_folder_date: [("Inbox", FEB1, 1, 1, 100.0), ("Inbox", MAR10, 2, 1, 50.0)],
    report.avg_response_time_by_folder_date: [("Inbox", FEB1, 60.0), ("Inbox", MAR10, 60.0)],
    report.responded_by_date_folder: [(FEB1, "Inbox", 1), (MAR10, "Inbox", 1)],
    report.folder_summary: [("Inbox", 3, 2, 60.0, 66.67)],
}


@pytest.fixture(scope="module")
def mailbox(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("mailbox"))
    emails = [
        email("old", "T1", "2025-02-01T10:00:00"),
        email("a", "T1", "2025-03-10T10:00:00"),
        email("b", "T3", "2025-03-10T11:00:00"),
        email("c", "T1", "2025-03-10T11:00:00", folder="Support"),
        email("d", "T1", "2025-03-11T10:00:00"),
        email("e", "T1", None),
    ]
    emails_df(spark, emails).write.parquet(f"{folder}/email_store.parquet")
    responses_df(spark, [("T1", "x@example.com", "Sales", 3600.0)]).write.parquet(f"{folder}/response_store.parquet")
    return folder


@pytest.mark.parametrize("panel", PANELS, ids=lambda p: p.__name__)
def test_panel_for_a_chosen_window_and_folder(spark, mailbox, panel):
    got = sorted(tuple(r) for r in panel(spark, mailbox, **CHOSEN).collect())
    assert [pytest.approx(row) for row in PANELS[panel]] == got
    assert panel(spark, mailbox, folders=[]).count() == 0


def test_join_responses_repeats_the_time_on_each_message(spark, mailbox):
    got = report.join_responses(spark, mailbox, **CHOSEN).select(
        "email_id", "folder", "from_email_resp", "folder_resp", "response_time_seconds", "response_delay"
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "Inbox", "x@example.com", "Sales", 3600.0, 60.0),
        ("old", "Inbox", "x@example.com", "Sales", 3600.0, 60.0),
    ]


def landed(spark):
    return landed_df(
        spark,
        [
            landing("m1", fetched=F1, subject="old"),
            landing("m1", fetched=F2, subject="new", folder_id=SUPPORT, is_read=True),
            landing("m2", fetched=F1, pos=1, body="BOREAL 12"),
            landing("m2", fetched=F1, pos=1, body="BOREAL 12"),
            landing("m3", fetched=F2, received="soon", pos=2, body="abcd1234567"),
            landing(None, fetched=F2, pos=3),
            landing("m4", fetched=F2, pos=4, body="nothing"),
        ],
    )


def validated(spark):
    folders = [Row(folder="Inbox", folder_id=ROOT, folder_rank=1), Row(folder="Support", folder_id=SUPPORT, folder_rank=2)]
    return ld.validate(ld.read_message_pages(landed(spark), folders))


def test_duplicate_landings(spark):
    got = {r.id: tuple(r)[1:] for r in ld.duplicate_landings(landed(spark)).collect()}
    assert got == {"m1": (2, 2, 2, 0, True), "m2": (2, 1, 1, 1, False)}


def test_moves_and_drift_follow_the_latest_landing(spark):
    flat = ld.flatten_messages(validated(spark))
    assert [tuple(r) for r in ld.folder_moves(flat).collect()] == [("Inbox", "Support", 1)]
    stored = emails_df(spark, [email("m1", "T1", F1, subject="old"), email("m2", "T1", F1, subject="Hello"), email("m9", "T1", F1)])
    drift = ld.store_landing_drift(flat, stored).collect()
    assert [tuple(r) for r in drift] == [("m1", "Inbox", "Support", "old", "new")]


def test_landing_stats_count_each_new_message_at_its_first_fetch(spark):
    rows = validated(spark)
    new = ld.new_first_landings(ld.flatten_messages(rows), emails_df(spark, [email("m2", "T1", F1)]))
    got = sorted(tuple(r)[1:] for r in ld.landing_stats_by_fetch(rows, new).collect())
    assert got == [(3, 3, 0, 1), (4, 2, 2, 1)]


def test_entities_are_counted_once_per_message(spark):
    sheet = spark.createDataFrame([("boreal 12",)], "ID string")
    got = [tuple(r) for r in tr.entity_mentions_top(landed(spark), sheet).orderBy("rank").collect()]
    assert got == [(1, "ABCD1234567", 2, False), (2, "BOREAL 12", 1, True)]


def test_new_threads_belong_to_the_day_of_their_first_message(spark):
    emails = [email("a", "T1", "2025-03-10T10:00:00"), email("b", "T1", "2025-02-01T10:00:00"), email("c", "T2", "2025-02-01T10:00:00"),
              email("d", None, "2025-02-01T10:00:00"), email("e", "T3", None)]
    got = th.daily_new_threads(emails_df(spark, emails), responses_df(spark, [("T1", None, None, None)]))
    assert [tuple(r) for r in got.collect()] == [(FEB1, 2, 1, 1)]


def test_unknown_folders_are_counted(spark):
    rows = landed_df(spark, [landing("a", folder_id="F-GONE"), landing("a", folder_id="F-GONE", fetched=F1), landing("b")])
    got = ld.unknown_folder_landings(rows, directory_df(spark)).collect()
    assert [(r.folder_id, r.landed_rows, r.distinct_ids) for r in got] == [("F-GONE", 2, 1)]
