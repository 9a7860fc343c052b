"""Erasing a customer's mail, and notices of newer sheet rows; all addresses and texts are made up."""

import pytest
from compare import diff, duck
from rows import email, emails_df, landed_df, landing, ts

from tidemark.operators.erasure import MAIL_KEYS
from tidemark.plans import ingest_sql, jobs, triage_sql
from tidemark.plans.erasure import erase_customer_mail
from tidemark.plans.tables import MailTables
from tidemark.schemas import RESPONSE
from tidemark.sources.store import MailStore
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_both_jobs_equal_their_reference_sql(spark, data_root, scratch, size):
    folder = f"{data_root}/{size}"
    t, con = MailTables(spark, folder), duck(folder)
    store = MailStore(f"{scratch}/store")
    notices = jobs.send_update_notices(spark, t.landed, t.sheet, t.log, store)
    assert diff(notices, con, triage_sql.UPDATE_NOTICES_SQL) is None
    assert store.read_outbox(spark).count() == notices.count()
    assert jobs.send_update_notices(spark, t.landed, t.sheet, t.log, store).count() == 0

    tables = {name: read_table(spark, folder, name) for name in MAIL_KEYS}
    done = erase_customer_mail(tables, ingest_sql.EXAMPLE_CUSTOMER, f"{scratch}/erase")
    assert diff(done.removed, con, ingest_sql.ERASED_ROWS_SQL) is None
    gone = {r.table_name: r.n for r in done.removed.groupBy("table_name").agg({"removed_rows": "sum"}).toDF("table_name", "n").collect()}
    for name, table in tables.items():
        assert done.tables[name].schema == table.schema and done.tables[name].count() == table.count() - gone.get(name, 0)
    assert erase_customer_mail(done.tables, ingest_sql.EXAMPLE_CUSTOMER, f"{scratch}/again").removed.count() == 0


def small_tables(spark):
    mine, other = "Bo@Gone.example ", "bo@mail.gone.example"
    by_message = [(1, "a"), (2, "b"), (3, "c"), (4, "c")]
    return {
        "mail_messages": landed_df(spark, [landing("a", addr=mine), landing("a", addr=None), landing(None, addr=mine), landing(None), landing("b", addr=other)]),
        "email_store": emails_df(spark, [email("c", "T", None, sender="x@y@gone.example"), email("d", "T", None, sender="gone.example"), email("e", "T", None, sender=None)]),
        "response_store": spark.createDataFrame([("T", mine, "Inbox", 1.0), ("U", None, "Inbox", 1.0)], RESPONSE),
        **{name: spark.createDataFrame(by_message, "row_id int, message_id string") for name in ("triage_log", "domain_reviews", "model_outputs")},
    }


def test_erasure_goes_on_after_a_crash(spark, scratch, monkeypatch):
    import tidemark.plans.erasure as job

    tables, write = small_tables(spark), job.stage_once

    def stopped(df, path):
        if path.endswith("/triage_log"):
            raise RuntimeError("stopped")
        return write(df, path)

    monkeypatch.setattr(job, "stage_once", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        erase_customer_mail(tables, ["gone.EXAMPLE"], scratch)
    monkeypatch.setattr(job, "stage_once", write)
    done = erase_customer_mail(tables, ["gone.EXAMPLE"], scratch)
    assert {tuple(r) for r in done.removed.collect()} == {
        ("mail_messages", "a", 2), ("mail_messages", None, 1), ("email_store", "c", 1), ("response_store", "T", 1),
        *((name, i, n) for name in ("triage_log", "domain_reviews", "model_outputs") for i, n in (("a", 1), ("c", 2))),
    }
    assert {r.email_id for r in done.tables["email_store"].collect()} == {"d", "e"}
    assert [r.message_id for r in done.tables["triage_log"].collect()] == ["b"]


def test_notices_only_for_updates_after_the_latest_answer(spark, scratch):
    landed = landed_df(spark, [landing("a", addr="Ann@X.example"), landing("b", addr="ann@x.example"), landing("c", addr=""), landing("d", addr="di@x.example")])
    log = [("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("c", 1, 1), ("lost", 1, 1), ("d", 1, 9), ("a", 2, 1), ("a", 3, 1), ("a", 8, 1)]
    log = spark.createDataFrame([(m, ts(f"2025-03-0{day}T00:00:00"), "automated", row) for m, row, day in log], "message_id string, decided_at timestamp, action string, sheet_row_no long")
    rows = [(1, "ABC123", "2025-03-05 10:30"), (2, "X", "2025-03-05"), (3, "Y", None), (4, "Z", "2025-03-05 10:30")]
    store = MailStore(scratch)
    run = lambda rows: jobs.send_update_notices(spark, landed, spark.createDataFrame(rows, "row_no long, ID string, last_update string"), log, store).collect()
    [notice] = run(rows)
    assert (notice.to_address, notice.sheet_row_no, notice.messages) == ("ann@x.example", 1, 2)
    assert notice.content == "Latest details - ID: ABC123; last_update: 2025-03-05 10:30"
    assert run(rows) == [] and len(run([(1, "ABC123", "2025-03-06 08:00")])) == 1
    assert store.read_outbox(spark).count() == 2
