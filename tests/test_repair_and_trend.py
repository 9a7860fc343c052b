"""Suggestions for mistyped ids, windows from daily summaries, and labels of a stored classifier."""

import datetime as dt
import math
import random

import pytest
from rows import email, emails_df, landed_df, landing
from test_jobs_and_streams import triage_tables

from tidemark.operators import model_outputs as mo
from tidemark.operators import trend
from tidemark.operators.repair import missing_threads
from tidemark.plans import jobs
from tidemark.plans.tables import MailTables
from tidemark.sources.store import MailStore


def edits(text, letters):
    """All texts one typing error away, by trying every edit."""
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    out |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return out - {text}


def test_suggestions_equal_trying_every_edit(spark):
    rng, letters = random.Random(3), "AB😀 "
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(0, 5)))
    sheet = [(k, rng.choice([word().lower(), word(), None])) for k in range(60)]
    texts = {f"m{k}": word() for k in range(150)} | {"long": "AB" * 2000, "none": "None", "space": "  "}
    rows = [(k, m, "entity", f" {t}\n", dt.datetime(2025, 1, 1)) for k, (m, t) in enumerate(texts.items())]
    rows += [(900, "m1", "entity", None, dt.datetime(2025, 2, 1)), (901, "m2", "domain", "Customs", dt.datetime(2025, 2, 1))]
    outputs = spark.createDataFrame(rows, "output_id long, message_id string, task string, output string, returned_at timestamp")
    got = mo.suggest_sheet_rows(outputs, spark.createDataFrame(sheet, "row_no int, ID string")).collect()
    ids = {i.upper() for _, i in sheet if i is not None}
    want = set()
    for m, t in texts.items():
        entity = t.strip("  ")
        if entity and entity != "None" and entity not in ids:
            near = edits(entity, letters) & ids if len(entity) < 99 else set()
            first = min(((n, i) for n, i in sheet if i is not None and i.upper() in near), default=(None, None))
            want.add((m, entity, len(near), *first))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r.candidates > 1 for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_windows_from_summaries_equal_a_full_count(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(trend, "REPEAT_ROWS", 3)
    t = MailTables(spark, f"{data_root}/{folder}")
    times = {r.thread_id: r.response_time_seconds for r in t.responses.collect()}
    mail = [r for r in t.emails.collect() if r.received_date]
    last = max(r.received_date for r in mail)
    windows = {}
    for r in mail:
        for k in range(14):
            if r.received_date + dt.timedelta(k) <= last:
                windows.setdefault((r.received_date + dt.timedelta(k), r.folder), []).append(r)
    got = {(r.end_date, r.folder): r for r in trend.window_trend(trend.day_summaries(t.emails, t.responses)).collect()}
    assert got.keys() == windows.keys()
    for key, rows in windows.items():
        waits = sorted(times[r.thread_id] / 60 for r in rows if times.get(r.thread_id) is not None)
        senders = {r.from_email.lower() for r in rows if r.from_email is not None}
        w = got[key]
        assert (w.messages, w.timed) == (len(rows), len(waits))
        assert abs(w.senders - len(senders)) <= 0.05 * len(senders)
        for q, value in ((0.5, w.p50_min), (0.9, w.p90_min)):
            assert value == (waits[math.ceil(q * len(waits)) - 1] if waits else None)


def test_threads_of_mail_without_thread_id(spark):
    rows = [
        email("a", None, "2025-03-01T10:00:00", subject="RE: aw:  Order 7 ", sender=" Ann@example.com"),
        email("b", None, "2025-03-08T10:00:00", subject="order 7"),
        email("c", None, "2025-03-15T10:00:01", subject="Fwd:order 7"),
        email("d", None, "2025-03-01T10:00:00", subject="Re: "),
        email("e", None, "2025-03-01T10:00:00", subject="order 7", sender=None),
        email("f", None, "2025-03-01T10:00:00", subject="order 7"),
        email("g", "T", "2025-03-01T10:00:00", subject="order 7"),
    ]
    landed = landed_df(spark, [landing("f", conv="T"), landing("f", conv=None, fetched="2025-03-05T02:00:00")])
    got = {r.email_id: (r.thread_id, r.source) for r in missing_threads(emails_df(spark, rows), landed).collect()}
    alone = {k: (k, "grouped") for k in "cde"}
    assert got == alone | {"a": ("a", "grouped"), "b": ("a", "grouped"), "f": ("T", "landed")}


def test_triage_with_a_stored_classifier(spark, scratch):
    # made-up mail in which a word that no keyword rule knows tells the domain
    bodies = {"Customs": "duty papers", "Track and Trace": "where is it ABCD1234567"}
    reviewed = [(d, landing(f"r{k}{d}", body=bodies[d], is_read=True)) for d in bodies for k in range(10)]
    _, directory, sheet, log = triage_tables(spark)
    new = [landing("n1", body="new duty papers"), landing("n2", body="where is ABCD1234567", pos=1)]
    landed = landed_df(spark, [row for _, row in reviewed] + new)
    reviews = [(k, row[4], d, dt.datetime(2025, 3, 1)) for k, (d, row) in enumerate(reviewed)] + [(99, "n1", "Invoice", dt.datetime(2025, 3, 1))]
    reviews = spark.createDataFrame(reviews, "review_id long, message_id string, domain string, reviewed_at timestamp")
    store, folder = MailStore(f"{scratch}/store"), f"{scratch}/labeller"
    todo = jobs.triage_todo(spark, landed, directory, log, store)
    jobs.train_labeller(spark, landed, reviews, todo, folder)
    args = (spark, landed, directory, sheet, log, store, "desk@example.com")
    got = jobs.run_triage(*args, labeller=folder).decisions.collect()
    assert {(r.id, r.domain, r.reason) for r in got} == {("n1", "Customs", "domain_not_allowed"), ("n2", "Track and Trace", "matched")}
    assert jobs.run_triage(*args, labeller=folder).decisions.count() == 0
    # nothing to learn from: every message is of the last domain
    jobs.train_labeller(spark, landed, reviews.limit(0), todo, f"{scratch}/none")
    other = jobs.run_triage(*args[:5], MailStore(f"{scratch}/other"), "desk@example.com", labeller=f"{scratch}/none")
    assert {r.domain for r in other.decisions.collect()} == {"Other"}


def test_missing_model_texts_are_asked_for_once(spark, scratch):
    landed, directory, sheet, log = triage_tables(spark)
    store = MailStore(f"{scratch}/store")
    schema = "output_id long, message_id string, task string, output string, returned_at timestamp"
    at = dt.datetime(2025, 3, 1)
    first = [(1, "m1", "domain", " Track and Trace\n", at), (2, "m1", "entity", None, at)]

    def run(rows):
        outputs = spark.createDataFrame(rows, schema)
        got = jobs.run_triage_from_outputs(spark, landed, directory, sheet, log, outputs, store, "desk@example.com")
        return {(r.id, r.domain, r.reason, r.ask) for r in got.collect()}

    waiting = {("m1", "Track and Trace", None, "entity"), ("m2", None, None, "domain")}
    assert run(first) == run(first) == waiting
    assert sorted((r.id, r.task) for r in store.read_model_requests(spark).collect()) == [("m1", "entity"), ("m2", "domain")]
    more = [(3, "m1", "entity", "abcd1234567", at), (4, "m2", "domain", "Refund", at)]
    assert run(first + more) == {("m1", "Track and Trace", "matched", None), ("m2", "Other", "domain_not_allowed", None)}
    assert run(first + more) == set() and store.read_outbox(spark).count() == 2
