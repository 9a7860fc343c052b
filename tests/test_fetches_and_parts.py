"""Fetches split over triggers, parts that replace others, and totals kept current (made-up mail)."""

import random

import pytest
from pyspark.sql import functions as F
from rows import ROOT, SUPPORT, directory_df, landing, responses_df, watched_df
from test_jobs_and_streams import as_dict, expected, fail, fetches, seeded, write_fetch

from tidemark.operators import totals
from tidemark.operators.totals import MEASURES
from tidemark.plans import jobs
from tidemark.sources import parts
from tidemark.sources.store import MailStore
from tidemark.streaming import close_last_fetch, start_mail_ingest
from tidemark.streaming.fetches import complete_fetches


def trigger(spark, store, scratch, **options):
    args = (directory_df(spark), watched_df(spark, ["Inbox", " support "]), store, f"{scratch}/ckpt")
    start_mail_ingest(spark, f"{scratch}/landing/*", *args, **options).awaitTermination()


def test_fetch_split_over_two_triggers_is_one_fetch(spark, scratch):
    store = MailStore(f"{scratch}/store")
    for name, row in (("a", landing("m1", folder_id=SUPPORT)), ("b", landing("m1", folder_id=ROOT))):
        write_fetch(spark, f"{scratch}/landing", name, [row, landing(f"x{name}", f"2025-03-01T1{ord(name) % 5}:00:00Z", conv="X", pos=1)])
        trigger(spark, store, scratch)
        assert store.read_emails(spark).count() == 0
    close_last_fetch(spark, store)
    assert {r.email_id: r.folder for r in store.read_emails(spark).collect()} == {"m1": "Inbox", "xa": "Inbox", "xb": "Inbox"}
    assert [r.thread_id for r in store.read_response_feed(spark).collect()] == ["X"]
    close_last_fetch(spark, store)
    assert store.read_emails(spark).count() == 3


def test_only_the_open_fetch_is_kept_and_a_retry_gets_the_same_rows(spark, scratch):
    store = MailStore(f"{scratch}/store")
    days = [spark.sql(f"SELECT timestamp'2025-03-0{d}' AS fetched_at, {d} AS n") for d in range(1, 5)]
    for run, batch in (("a", days[0]), ("b", days[1].union(days[2])), ("c", days[3])):
        want = {"a": [], "b": [1, 2], "c": [3]}[run]
        for _ in range(2):
            closed = complete_fetches(batch, batch, store, "mail", run)
            assert sorted(r.n for r in closed.collect()) == want
    assert parts.list_children(spark, store.root) == ["open_fetch"]
    assert len(parts.list_children(spark, store.open_fetch("mail"))) == 3


@pytest.mark.parametrize("seed", range(2))
def test_any_split_of_files_gives_the_same_tables_and_feed(spark, scratch, seed):
    rng, results = random.Random(seed), []
    for root in (f"{scratch}/whole", f"{scratch}/split"):
        store = seeded(spark, f"{root}/store")
        for fetched, rows in sorted(fetches().items()):
            pieces = [rows] if root.endswith("whole") else [[r] for r in rng.sample(rows, len(rows))]
            for k, piece in enumerate(pieces):
                write_fetch(spark, f"{root}/landing", f"{fetched[:10]}-{k}", piece)
                if rng.random() < 0.5:
                    trigger(spark, store, root, keep_totals=True)
        trigger(spark, store, root, keep_totals=True)
        close_last_fetch(spark, store, keep_totals=True)
        tables = store.read_emails(spark), store.read_response_feed(spark), store.read_report_totals(spark)
        results.append([sorted(map(repr, t.collect())) for t in tables])
        assert as_dict(store.read_responses(spark)) == expected(spark)
        check_totals(spark, store)
    assert results[0] == results[1]


def check_totals(spark, store):
    """The kept totals equal a count of both tables from scratch."""
    times = {r.thread_id: r.response_time_seconds for r in store.read_responses(spark).collect()}
    want = {}
    for r in store.read_emails(spark).collect():
        seconds = times.get(r.thread_id)
        row = want.setdefault((r.folder, r.received_date), [0, 0, 0, 0.0])
        for k, value in enumerate((1, r.thread_id in times, seconds is not None, seconds or 0.0)):
            row[k] += value
    got = {(r.folder, r.received_date): [float(r[m]) for m in MEASURES] for r in store.read_report_totals(spark).collect()}
    assert got == want


def test_totals_follow_refreshes_and_compaction(spark, scratch):
    store = seeded(spark, f"{scratch}/store")
    jobs.refresh_report_totals(spark, store)
    check_totals(spark, store)
    for fetched, rows in fetches().items():
        write_fetch(spark, f"{scratch}/landing", fetched[:10], rows)
        trigger(spark, store, scratch, keep_totals=True)
        check_totals(spark, store)
        jobs.compact_mail_tables(spark, store)
    jobs.refresh_response_times(spark, store)
    jobs.refresh_report_totals(spark, store)
    check_totals(spark, store)


def test_totals_join_only_the_days_of_changed_threads(spark, scratch, monkeypatch):
    store = seeded(spark, f"{scratch}/store")
    jobs.refresh_report_totals(spark, store)
    changed = store.read_emails(spark).where("thread_id IS NOT NULL").first().thread_id
    store.write_responses(spark.createDataFrame([(changed, "a@b.example", "Inbox", 5.0)], store.read_responses(spark).schema))
    joined, with_times = set(), totals.with_times

    def recorded(days, responses):
        joined.update(r.thread_id for r in days.collect())
        return with_times(days, responses)

    monkeypatch.setattr(totals, "with_times", recorded)
    jobs.refresh_report_totals(spark, store)
    assert joined == {changed}
    check_totals(spark, store)


def test_rows_that_a_stream_changes_during_a_refresh_stay(spark, scratch, monkeypatch):
    store = seeded(spark, f"{scratch}/store")
    write = MailStore.write_responses

    def meanwhile(self, rows, **options):
        monkeypatch.setattr(MailStore, "write_responses", write)
        store.write_responses(responses_df(spark, [("NEW", "n@x", "Inbox", 7.0), ("W", "w@x", "Inbox", 8.0)]))
        return write(self, rows, **options)

    monkeypatch.setattr(MailStore, "write_responses", meanwhile)
    jobs.refresh_response_times(spark, store)
    got = as_dict(store.read_responses(spark))
    assert got["NEW"] == ("n@x", "Inbox", 7.0) and got["W"] == ("w@x", "Inbox", 8.0) and "Y" in got


def test_compaction_keeps_every_row_for_readers_and_writers(spark, scratch, monkeypatch):
    store = seeded(spark, f"{scratch}/store")
    for fetched, rows in fetches().items():
        write_fetch(spark, f"{scratch}/landing", fetched[:10], rows)
        trigger(spark, store, scratch)
    emails, responses = store.read_emails(spark), as_dict(store.read_responses(spark))
    rows = sorted(map(repr, emails.collect()))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MailStore, "write_responses", fail)
        jobs.compact_mail_tables(spark, store)
    replaced = jobs.compact_mail_tables(spark, store)
    assert len(store.email_parts(spark)) == len(store.response_parts(spark)) == 1
    assert sorted(map(repr, store.read_emails(spark).collect())) == sorted(map(repr, emails.collect())) == rows
    assert as_dict(store.read_responses(spark)) == responses
    assert sorted(jobs.compact_mail_tables(spark, store)) == sorted(replaced) and replaced
    close_last_fetch(spark, store)
    assert as_dict(store.read_responses(spark)) == expected(spark)


def test_parts_replaced_twice_or_half_written(spark, scratch):
    table, df = f"{scratch}/t", lambda *v: spark.createDataFrame([(x,) for x in v], "v int").coalesce(1)
    a, b = (parts.add_part(df(k), table) for k in (1, 2))
    merged = parts.add_part(df(1, 2), table, [a, b])
    late = parts.add_part(df(3), table)
    # another run replaced the same part without knowing: it never comes into use
    rival = parts.add_part(df(1), table, [a])
    # the names were stored, but the part was never finished
    spark.createDataFrame([("part=9", late.rpartition("/")[2])], "part string, replaced string").write.parquet(f"{table}_replaced/part=9")
    df(9).write.parquet(f"{scratch}/other")
    assert parts.current_parts(spark, table) == [merged, late]
    assert sorted(parts.replaced_parts(spark, table)) == sorted([a, b, rival])
    assert sorted(r.v for r in spark.read.parquet(*parts.current_parts(spark, table)).select(F.col("v")).collect()) == [1, 2, 3]
