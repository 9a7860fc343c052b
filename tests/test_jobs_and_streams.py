"""Write jobs and streams: replays add nothing, restarts lose nothing, late mail is handled.

The streaming ingest is checked against a plain-Python replay of the fetches
one by one, the behaviour the stream must equal whatever its batch sizes.
"""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import ROOT, SUPPORT, directory_df, email, emails_df, landed_df, landing, responses_df, watched_df

from tidemark.operators.folders import UnknownFolderError
from tidemark.plans import jobs
from tidemark.schemas import DECISION
from tidemark.sources.store import MailStore
from tidemark.streaming import close_last_fetch, close_last_triage_fetch, start_mail_ingest, start_triage_stream


def fetches():
    """Three daily fetches; made-up mail with a late earlier message in thread X."""
    f1, f2, f3 = "2025-03-01T02:00:00", "2025-03-02T02:00:00", "2025-03-03T02:00:00"
    return {
        f1: [
            landing("x1", "2025-02-28T10:00:00Z", fetched=f1, conv="X", addr="a@example.com"),
            landing("y2", "2025-02-28T12:00:00Z", fetched=f1, conv="Y", pos=1, addr="y@example.com"),
            landing("bad", "soon", fetched=f1, conv="X", pos=2),
        ],
        f2: [
            landing("x2", "2025-03-01T11:00:00Z", fetched=f2, conv="X", addr="b@example.com"),
            landing("x1", "2025-02-28T10:00:00Z", fetched=f2, conv="X", pos=1, is_read=True),
            landing("z1", "2025-03-01T09:00:00Z", fetched=f2, conv="Z", pos=2, folder_id=SUPPORT),
        ],
        f3: [
            landing("x0", "2025-02-28T04:30:00-05:00", fetched=f3, conv="X", addr="c@example.com",
                    folder_id=SUPPORT),
            landing("z1", "2025-03-01T09:00:00Z", fetched=f3, conv="Z", pos=1),
        ],
    }


def stored_tables(spark):
    emails = emails_df(
        spark,
        [
            email("y1", "Y", "2025-02-20T10:00:00", sender=None),
            email("z0", "Z", "2025-02-20T08:00:00", folder=" support "),
            email("w1", "W", "2025-02-20T08:00:00"),
        ],
    )
    responses = responses_df(spark, [("Y", None, "Inbox", 99.0), ("W", "w@x", "Inbox", 5.0)])
    return emails, responses


WATCHED = ["Inbox", " support "]
RANK = {ROOT: (1, "Inbox"), SUPPORT: (2, " support ")}


def replay(stored_emails, stored_responses, by_fetch):
    """Plain-Python reference: load and refresh one fetch at a time."""
    emails = {r[0]: r for r in stored_emails}
    resp = {r[0]: r[1:] for r in stored_responses}
    for fetched in sorted(by_fetch):
        accepted = []
        for r in by_fetch[fetched]:
            text = r[8]
            if r[4] is None or r[10] is None or not text or "T" not in text:
                continue
            at = dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
            rank, name = RANK[r[0]]
            accepted.append(((rank, r[1], r[2]), r[4], r[5], r[10][0][1], at, name))
        for _, mid, conv, sender, at, name in sorted(accepted):
            if mid not in emails:
                emails[mid] = (mid, conv, None, sender, None, None, None, at.replace(tzinfo=None), name)
        for conv in {a[2] for a in accepted if a[2]}:
            msgs = sorted((e for e in emails.values() if e[1] == conv), key=lambda e: (e[7] is None, e[7], e[0]))
            if len(msgs) >= 2:
                secs = (msgs[1][7] - msgs[0][7]).total_seconds()
                old = resp.get(conv)
                resp[conv] = (old[0], old[1], secs) if old else (msgs[0][3], msgs[0][8], secs)
    return resp


def write_fetch(spark, landing_dir, name, rows):
    landed_df(spark, rows).coalesce(1).write.parquet(f"{landing_dir}/{name}")


def run_ingest(spark, store, landing_dir, checkpoint):
    q = start_mail_ingest(
        spark, f"{landing_dir}/*", directory_df(spark), watched_df(spark, WATCHED), store, checkpoint,
    )
    q.awaitTermination()
    close_last_fetch(spark, store)


def seeded(spark, root):
    store = MailStore(root)
    emails, responses = stored_tables(spark)
    store.append_emails(emails)
    store.write_responses(responses)
    return store


def expected(spark):
    emails, responses = stored_tables(spark)
    return replay(
        [tuple(r) for r in emails.collect()], [tuple(r) for r in responses.collect()], fetches()
    )


def as_dict(df):
    return {r.thread_id: (r.from_email, r.folder, r.response_time_seconds) for r in df.collect()}


def test_stream_one_file_per_fetch_with_restart_equals_replay(spark, scratch):
    store = seeded(spark, f"{scratch}/store")
    landing_dir, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    items = sorted(fetches().items())
    write_fetch(spark, landing_dir, "b1", items[0][1])
    run_ingest(spark, store, landing_dir, ckpt)
    for i, (_, rows) in enumerate(items[1:], start=2):
        write_fetch(spark, landing_dir, f"b{i}", rows)
    run_ingest(spark, store, landing_dir, ckpt)
    got = as_dict(store.read_responses(spark))
    assert got == expected(spark)
    # thread X was added at the second fetch: sender and folder stay, seconds follow the late message
    assert got["X"] == ("a@example.com", "Inbox", 1800.0)
    assert got["Y"] == (None, "Inbox", 7200.0 + 8 * 86400)
    # replaying everything from a fresh checkpoint adds no email row
    before = store.read_emails(spark).count()
    run_ingest(spark, store, landing_dir, f"{scratch}/ckpt2")
    assert store.read_emails(spark).count() == before
    assert as_dict(store.read_responses(spark)) == got


def test_new_checkpoint_on_the_same_store_loads_and_quarantines_new_mail(spark, scratch):
    store = MailStore(f"{scratch}/store")
    write_fetch(spark, f"{scratch}/first", "a", [landing("m1")])
    run_ingest(spark, store, f"{scratch}/first", f"{scratch}/ckpt1")
    write_fetch(spark, f"{scratch}/second", "a", [landing("m2"), landing("late", received="soon", pos=1)])
    run_ingest(spark, store, f"{scratch}/second", f"{scratch}/ckpt2")
    assert sorted(r.email_id for r in store.read_emails(spark).collect()) == ["m1", "m2"]
    assert spark.read.parquet(store.quarantine).where("id = 'late'").count() == 1


def test_one_fetch_in_two_files_equals_the_daily_load(spark, scratch):
    rows = [landing("m1", folder_id=SUPPORT), landing("m1", folder_id=ROOT)]
    store = MailStore(f"{scratch}/store")
    for name, row in zip("ab", rows):
        write_fetch(spark, f"{scratch}/landing", name, [row])
    run_ingest(spark, store, f"{scratch}/landing", f"{scratch}/ckpt")
    loaded = jobs.load_landed_mail(
        spark, landed_df(spark, rows), directory_df(spark), watched_df(spark, WATCHED), MailStore(f"{scratch}/daily")
    )
    assert [r.folder for r in store.read_emails(spark).collect()] == ["Inbox"]
    assert store.read_emails(spark).collect() == loaded.emails.collect()


def test_reused_run_id_loads_what_the_first_run_lacked(spark, scratch):
    store = MailStore(f"{scratch}/store")
    args = (directory_df(spark), watched_df(spark, WATCHED), store, "monday")
    jobs.daily_mail_etl(spark, landed_df(spark, [landing("m1")]), *args)
    more = [landing("m1"), landing("m2", received="2025-03-01T11:00:00Z", pos=1)]
    loaded, refreshed = jobs.daily_mail_etl(spark, landed_df(spark, more), *args)
    assert sorted(r.email_id for r in loaded.emails.collect()) == ["m1", "m2"]
    assert refreshed.responses.count() == 1


def test_stream_all_fetches_in_one_batch_equals_replay(spark, scratch):
    store = seeded(spark, f"{scratch}/store")
    landing_dir = f"{scratch}/landing"
    for i, (_, rows) in enumerate(sorted(fetches().items()), start=1):
        write_fetch(spark, landing_dir, f"b{i}", rows)
    run_ingest(spark, store, landing_dir, f"{scratch}/ckpt")
    assert as_dict(store.read_responses(spark)) == expected(spark)


def test_batch_stores_only_the_response_rows_it_changes(spark, scratch):
    store = seeded(spark, f"{scratch}/store")
    write_fetch(spark, f"{scratch}/landing", "a", [landing("w2", "2025-02-20T09:00:00Z", conv="W")])
    run_ingest(spark, store, f"{scratch}/landing", f"{scratch}/ckpt")
    assert [r.thread_id for r in store.read_responses(spark, store.response_parts(spark)[1:]).collect()] == ["W"]
    want = {"Y": (None, "Inbox", 99.0), "W": ("w@x", "Inbox", 3600.0)}
    assert as_dict(store.read_responses(spark)) == want
    # the daily refresh folds the changes into its snapshot
    assert as_dict(jobs.refresh_response_times(spark, store).responses) == as_dict(store.read_responses(spark)) == want


def test_triage_stream_sends_what_a_stopped_run_had_decided(spark, scratch):
    store = MailStore(f"{scratch}/store")
    sheet = "row_no bigint, ID string, status string, eta string, port string, vessel string, last_update string, notes string"
    spark.createDataFrame([(1, "ABCD1234567", "ok", None, None, None, None, None)], sheet).write.parquet(f"{scratch}/sheet")
    log = spark.createDataFrame([], "message_id string")

    def run(checkpoint):
        args = (directory_df(spark), f"{scratch}/sheet", log, store, f"{scratch}/{checkpoint}", "desk@example.com")
        start_triage_stream(spark, f"{scratch}/landing/*", *args).awaitTermination()
        close_last_triage_fetch(spark, *args[:4], args[5])
        return sorted(r.id for r in store.read_outbox(spark).collect())

    decided = spark.createDataFrame([("m0", "Other", "forwarded", "domain_not_allowed")], "id string, domain string, action string, reason string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in DECISION.fields if f.name not in decided.columns]
    jobs.publish_decisions(spark, decided.select("*", *missing), store)
    write_fetch(spark, f"{scratch}/landing", "a", [landing("m0"), landing("m1", pos=1)])
    assert run("ckpt1") == ["m0", "m1"]
    write_fetch(spark, f"{scratch}/landing", "b", [landing("m2", pos=2)])
    assert run("ckpt1") == ["m0", "m1", "m2"]
    write_fetch(spark, f"{scratch}/landing", "c", [landing("m3", pos=3)])
    assert run("ckpt2") == ["m0", "m1", "m2", "m3"]
    assert store.read_decisions(spark).count() == 4


def test_daily_load_twice_adds_nothing_and_quarantines(spark, scratch):
    store = seeded(spark, f"{scratch}/store")
    landed = landed_df(spark, [r for rows in fetches().values() for r in rows])
    args = (landed, directory_df(spark), watched_df(spark, WATCHED), store)
    first = jobs.load_landed_mail(spark, *args)
    assert sorted(r.email_id for r in first.appended.collect()) == ["x0", "x1", "x2", "y2", "z1"]
    assert [(r.id, r.reject_reason) for r in first.rejected.collect()] == [("bad", "bad_received")]
    second = jobs.load_landed_mail(spark, *args)
    assert second.appended.count() == 0
    assert store.read_emails(spark).count() == 8
    refreshed = jobs.refresh_response_times(spark, store)
    got = as_dict(refreshed.responses)
    assert got["X"] == ("c@example.com", " support ", 1800.0)
    assert got["W"] == ("w@x", "Inbox", 5.0)


def test_unknown_watched_folder_fails_before_any_write(spark, scratch):
    store = MailStore(f"{scratch}/store")
    landed = landed_df(spark, fetches()["2025-03-01T02:00:00"])
    with pytest.raises(UnknownFolderError):
        jobs.load_landed_mail(spark, landed, directory_df(spark), watched_df(spark, ["Inbox", "Nowhere"]), store)
    assert store.read_emails(spark).count() == 0


def triage_tables(spark):
    """Landings, folders, sheet and log of a small triage run (made-up mail)."""
    rows = [
        landing("m1", body="track ABCD1234567"),
        landing("m2", body="invoice please", pos=1),
        landing("m3", body="vessel news", pos=2),
    ]
    landed = landed_df(spark, rows)
    sheet = spark.createDataFrame(
        [(1, "ABCD1234567", "ok", None, None, None, None, None)],
        "row_no bigint, ID string, status string, eta string, port string, vessel string, "
        "last_update string, notes string",
    )
    log = spark.createDataFrame(
        [(1, "m3", dt.datetime(2025, 3, 1), "Vessel Schedule", "forwarded", "no_entity", None, None)],
        "log_id bigint, message_id string, decided_at timestamp, domain string, action string, "
        "reason string, entity_id string, sheet_row_no bigint",
    )
    return landed, directory_df(spark), sheet, log


def test_triage_rerun_sends_nothing_twice(spark, scratch):
    store = MailStore(f"{scratch}/store")
    tables = triage_tables(spark)
    first = jobs.run_triage(spark, *tables, store, "desk@example.com")
    counters = [
        ("Invoice", False, 0, 1, 1),
        ("Track and Trace", True, 1, 0, 1),
        ("Vessel Schedule", True, 0, 1, 1),
    ]
    assert sorted(tuple(r) for r in first.counters.collect()) == counters
    assert sorted((r.id, r.reason) for r in first.decisions.collect()) == [
        ("m1", "matched"),
        ("m2", "domain_not_allowed"),
    ]
    assert first.outbox.count() == 2
    # m3 was decided earlier but is still unread: it is marked too
    assert sorted(r.id for r in first.flags.collect()) == ["m1", "m2", "m3"]
    second = jobs.run_triage(spark, *tables, store, "desk@example.com")
    assert sorted(tuple(r) for r in second.counters.collect()) == counters
    assert second.decisions.count() == 0 and second.outbox.count() == 0 and second.flags.count() == 0
    assert store.read_flag_updates(spark).count() == 3
    assert store.read_outbox(spark).count() == 2
    assert store.read_decisions(spark).groupBy("id").count().where(F.col("count") > 1).count() == 0


def fail(*_args, **_kwargs):
    raise RuntimeError("stopped for the test")


@pytest.mark.parametrize("step", ["publish_decisions", "queue_outbox", "mark_handled_read"])
@pytest.mark.parametrize("same_name", [True, False])
def test_triage_stopped_at_any_step_goes_on_without_loss(spark, scratch, monkeypatch, step, same_name):
    store, tables = MailStore(f"{scratch}/store"), triage_tables(spark)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(jobs, step, fail)
        jobs.run_triage(spark, *tables, store, "desk@example.com", run_id="monday")
    jobs.run_triage(spark, *tables, store, "desk@example.com", run_id="monday" if same_name else "tuesday")
    assert sorted(r.id for r in store.read_decisions(spark).collect()) == ["m1", "m2"]
    assert sorted(r.id for r in store.read_outbox(spark).collect()) == ["m1", "m2"]
    assert sorted(r.id for r in store.read_flag_updates(spark).collect()) == ["m1", "m2", "m3"]


@pytest.mark.parametrize("step", ["append_emails", "write_responses"])
def test_daily_run_stopped_at_any_step_goes_on_without_loss(spark, scratch, monkeypatch, step):
    landed = landed_df(spark, [r for rows in fetches().values() for r in rows])
    runs = {}
    for name in ("whole", "stopped"):
        store = seeded(spark, f"{scratch}/{name}")
        args = (spark, landed, directory_df(spark), watched_df(spark, WATCHED), store, "monday")
        if name == "stopped":
            with monkeypatch.context() as patch, pytest.raises(RuntimeError):
                patch.setattr(MailStore, step, fail)
                jobs.daily_mail_etl(*args)
        jobs.daily_mail_etl(*args)
        runs[name] = sorted(map(repr, store.read_emails(spark).collect())), as_dict(store.read_responses(spark))
    assert runs["whole"] == runs["stopped"]


def write_pages(root, rows):
    """Write landing tuples as the mail service's JSON page documents (made-up mail)."""
    import json
    import os
    import urllib.parse

    pages = {}
    for folder_id, page_no, pos, fetched, mid, conv, _, subject, received, is_read, frm, body in rows:
        msg = {"id": mid, "conversationId": conv, "subject": subject, "receivedDateTime": received, "isRead": is_read}
        msg["from"] = {"emailAddress": {"name": frm[0][0], "address": frm[0][1]}} if frm else None
        msg["body"] = {"contentType": body[0], "content": body[1]} if body else None
        pages.setdefault((fetched, folder_id, page_no), []).append((pos, msg))
    for (fetched, folder_id, page_no), msgs in pages.items():
        stamp = urllib.parse.quote(fetched.strftime("%Y-%m-%d %H:%M:%S"), safe=" ")
        d = f"{root}/fetched_at={stamp}/folder_id={folder_id}/page_no={page_no}"
        os.makedirs(d, exist_ok=True)
        ordered = [m for _, m in sorted(msgs, key=lambda x: x[0])]
        with open(f"{d}/page.json", "w") as fh:
            json.dump({"value": ordered}, fh)


def test_stream_reads_json_page_exports(spark, scratch):
    items = sorted(fetches().items())
    pages_dir = f"{scratch}/pages"
    write_pages(pages_dir, items[0][1])
    store = seeded(spark, f"{scratch}/store")
    args = (directory_df(spark), watched_df(spark, WATCHED), store, f"{scratch}/ckpt")
    start_mail_ingest(spark, pages_dir, *args, page_files=True).awaitTermination()
    for _, rows in items[1:]:
        write_pages(pages_dir, rows)
    start_mail_ingest(spark, pages_dir, *args, page_files=True).awaitTermination()
    close_last_fetch(spark, store)
    assert as_dict(store.read_responses(spark)) == expected(spark)
    loaded = {r.email_id: (r.folder, r.received_time) for r in store.read_emails(spark).collect()}
    assert loaded["x0"] == (" support ", "04:30:00") and "bad" not in loaded


def test_retried_micro_batch_changes_nothing(spark, scratch):
    from tidemark.plans.jobs import watched_folder_rows
    from tidemark.streaming.ingest import ingest_batch

    store = seeded(spark, f"{scratch}/store")
    rows = watched_folder_rows(directory_df(spark), watched_df(spark, WATCHED))
    batch = landed_df(spark, [r for rs in fetches().values() for r in rs])
    ingest_batch(batch, "batch-7", rows, store)
    close_last_fetch(spark, store)
    emails_once = sorted(tuple(r) for r in store.read_emails(spark).collect())
    responses_once = as_dict(store.read_responses(spark))
    feed_once = sorted(map(repr, store.read_response_feed(spark).collect()))
    ingest_batch(batch, "batch-7", rows, store)
    close_last_fetch(spark, store)
    assert sorted(tuple(r) for r in store.read_emails(spark).collect()) == emails_once
    assert as_dict(store.read_responses(spark)) == responses_once == expected(spark)
    assert feed_once and sorted(map(repr, store.read_response_feed(spark).collect())) == feed_once


@st.composite
def fetch_plans(draw):
    """Random fetches of made-up mail: late earlier messages, re-landings, moves and bad rows."""
    days = ["2025-03-01T02:00:00", "2025-03-02T02:00:00", "2025-03-03T02:00:00", "2025-03-04T02:00:00"]
    by_fetch, slot = {}, {}
    for i in range(draw(st.integers(min_value=1, max_value=14))):
        mid = f"g{i}"
        minute = draw(st.integers(min_value=0, max_value=3 * 24 * 60))
        at = dt.datetime(2025, 2, 27) + dt.timedelta(minutes=minute)
        text = at.strftime("%Y-%m-%dT%H:%M:%SZ") if draw(st.integers(0, 9)) else "soon"
        conv = draw(st.sampled_from(["X", "Y", "Z", "Q"]))
        sender = draw(st.sampled_from(["a@example.com", "b@example.com", "c@example.com"]))
        for fetched in draw(st.lists(st.sampled_from(days), min_size=1, max_size=3, unique=True)):
            folder = draw(st.sampled_from([ROOT, SUPPORT]))
            pos = slot.get((fetched, folder), 0)
            slot[(fetched, folder)] = pos + 1
            by_fetch.setdefault(fetched, []).append(
                landing(mid, text, folder_id=folder, fetched=fetched, pos=pos, conv=conv, addr=sender)
            )
    return by_fetch


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(fetch_plans())
def test_one_batch_of_many_fetches_equals_the_replay(spark, by_fetch):
    import tempfile

    from tidemark.plans.jobs import watched_folder_rows
    from tidemark.streaming.ingest import ingest_batch

    store = seeded(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    rows = watched_folder_rows(directory_df(spark), watched_df(spark, WATCHED))
    ingest_batch(landed_df(spark, [r for rs in by_fetch.values() for r in rs]), "batch-0", rows, store)
    close_last_fetch(spark, store)
    emails, responses = stored_tables(spark)
    want = replay([tuple(r) for r in emails.collect()], [tuple(r) for r in responses.collect()], by_fetch)
    assert as_dict(store.read_responses(spark)) == want
