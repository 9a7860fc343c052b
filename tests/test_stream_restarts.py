"""The triage and counter streams go on after a stop: nothing is skipped or counted twice."""

from rows import directory_df, landed_df, landing

from tidemark.sources.store import MailStore
from tidemark.streaming import close_last_triage_fetch, start_counter_stream, start_triage_stream

LOG = "message_id string, domain string, action string"


def test_triage_stream_decides_each_message_once_over_restarts(spark, scratch):
    store, mail = MailStore(f"{scratch}/store"), f"{scratch}/mail"
    sheet = spark.createDataFrame([(1, "ABCD1234567")], "row_no bigint, ID string")
    sheet.write.parquet(f"{scratch}/sheet")
    for n, ids in enumerate([["a", "b"], ["b", "c"], ["a", "d"]]):
        rows = [landing(i, pos=k, fetched=f"2025-03-0{n + 2}T02:00:00") for k, i in enumerate(ids)]
        landed_df(spark, rows).coalesce(1).write.mode("append").parquet(mail)
        log = spark.createDataFrame([], LOG)
        start_triage_stream(
            spark, mail, directory_df(spark), f"{scratch}/sheet", log, store, f"{scratch}/checkpoint", "desk@example.com"
        ).awaitTermination()
    # the last fetch may still grow
    assert sorted(r.id for r in store.read_decisions(spark).collect()) == ["a", "b", "c"]
    close_last_triage_fetch(spark, directory_df(spark), f"{scratch}/sheet", log, store, "desk@example.com")
    for table in (store.read_decisions(spark), store.read_outbox(spark), store.read_flag_updates(spark)):
        assert sorted(r.id for r in table.collect()) == ["a", "b", "c", "d"]


def test_counter_stream_keeps_exact_totals_over_restarts(spark, scratch):
    store, log = MailStore(f"{scratch}/store"), f"{scratch}/log"
    for domain in ("Invoice", "Customs", "Invoice"):
        decisions = spark.createDataFrame([("m", domain, "forwarded"), ("n", "Invoice", "forwarded")], LOG)
        decisions.coalesce(1).write.mode("append").parquet(log)
        start_counter_stream(spark, log, decisions.schema, store, f"{scratch}/checkpoint").awaitTermination()
    totals = spark.read.parquet(store.latest_snapshot(spark, store.counters))
    assert {(r.domain, r.action, r.email_count) for r in totals.collect()} == {
        ("Invoice", "forwarded", 5),
        ("Customs", "forwarded", 1),
    }
