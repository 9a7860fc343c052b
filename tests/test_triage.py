import json

from pyspark.sql import functions as F
from rows import ROOT, SUPPORT, landed_df, landing

from tidemark.operators import mailbox as mb
from tidemark.operators import triage as tr

FORWARD = "desk@example.com"


def sheet_df(spark):
    rows = [
        (1, "ABCD1234567 ", "Gate out", None, "Port A", None, None, None),
        (2, "abcd1234567", "In transit", "2025-03-31", "Port B", "BOREAL 12", "2025-03-01 10:00", "n"),
        (3, "ABCD1234567", "Late row", None, None, None, None, None),
        (4, "BOREAL 12", "Sailing", None, None, None, None, None),
        (5, None, "x", None, None, None, None, None),
    ]
    return spark.createDataFrame(
        rows,
        "row_no bigint, ID string, status string, eta string, port string, vessel string, "
        "last_update string, notes string",
    )


def unread_messages(spark):
    # made-up mail for the tests
    rows = [
        landing("m1", body="Please TRACK container ABCD1234567 today", subject=None),
        landing("m2", body="Where is the vessel BOREAL 12?", addr="bob@example.com"),
        landing("m3", body="Invoice 2025 is wrong", subject="Bill"),
        landing("m4", body="Track my parcel please"),
        landing("m5", body="container XYZU7654321 status?"),
        landing("m6", body=None),
        landing("m7", body="track ABCD1234567", is_read=True),
        landing("m8", body="track ABCD1234567", folder_id=SUPPORT),
    ]
    landed = landed_df(spark, rows)
    return mb.project_triage_input(mb.unread_inbox(landed, ROOT))


def test_all_four_routes_and_first_sheet_row_wins(spark):
    decisions = tr.triage_decisions(unread_messages(spark), sheet_df(spark))
    got = {r.id: r for r in decisions.collect()}
    assert set(got) == {"m1", "m2", "m3", "m4", "m5", "m6"}
    assert (got["m1"].action, got["m1"].reason, got["m1"].sheet_row_no) == ("automated", "matched", 2)
    assert (got["m2"].domain, got["m2"].entity_id, got["m2"].sheet_row_no) == ("Vessel Schedule", "BOREAL 12", 4)
    assert (got["m3"].reason, got["m3"].entity_id) == ("domain_not_allowed", None)
    assert got["m4"].reason == "no_entity"
    assert (got["m5"].reason, got["m5"].sheet_row_no) == ("not_found", None)
    assert (got["m6"].domain, got["m6"].reason) == ("Other", "domain_not_allowed")
    assert got["m1"].reply == (
        "Latest details - ID: abcd1234567; eta: 2025-03-31; last_update: 2025-03-01 10:00; notes: n; "
        "port: Port B; status: In transit; vessel: BOREAL 12"
    )


def test_outbox_and_payload_round_trip(spark):
    decisions = tr.triage_decisions(unread_messages(spark), sheet_df(spark))
    outbox = {r.id: r for r in tr.build_outbox(decisions, FORWARD).collect()}
    assert outbox["m1"].subject == "Re: " and outbox["m1"].to_address == "ann@example.com"
    assert outbox["m3"].subject == "FWD: Bill" and outbox["m3"].to_address == FORWARD
    assert outbox["m3"].content == "Invoice 2025 is wrong"
    payloads = tr.outbox_payloads(tr.build_outbox(decisions, FORWARD)).collect()
    for p in payloads:
        msg = json.loads(p.payload)["message"]
        o = outbox[p.id]
        assert msg["subject"] == o.subject and msg["body"]["content"] == o.content
        assert msg["toRecipients"][0]["emailAddress"]["address"] == o.to_address
        assert " " not in p.payload.split('"content"')[0].replace('"FWD: ', "").replace('"Re: ', "")[:12]


def test_payload_keeps_non_ascii_and_escapes_quotes(spark):
    out = spark.createDataFrame(
        [("x", "a@example.com", 'Re: "été"', "Text", "line1\nline2 ✓", )],
        "id string, to_address string, subject string, content_type string, content string",
    )
    payload = tr.outbox_payloads(out).first().payload
    assert payload.startswith('{"message":{"subject":"Re: \\"été\\"","body":{"contentType":"Text"')
    assert json.loads(payload)["message"]["body"]["content"] == "line1\nline2 ✓"


class ScriptedModel:
    """A fake model that records its prompts and answers from a script."""

    def __init__(self, answer):
        self.answer = answer

    def __call__(self, prompts):
        return [self.answer(p) for p in prompts]


def test_model_backend_cleans_answers_and_skips_gated_rows(spark):
    def answer(prompt):
        if prompt.startswith("You sort"):
            return "  Track and Trace\n" if "ABCD" in prompt else "invoice"
        if prompt.startswith("Find the shipment"):
            # only messages of allowed domains may be asked; others would get this made-up id
            return " abcd1234567 " if "ABCD" in prompt else "ASKED0001"
        return "  Your box ships soon.  "

    decisions = tr.triage_decisions(unread_messages(spark), sheet_df(spark), model=ScriptedModel(answer))
    got = {r.id: r for r in decisions.collect()}
    assert (got["m1"].domain, got["m1"].entity_id, got["m1"].reason) == ("Track and Trace", "abcd1234567", "matched")
    assert got["m1"].reply == "Your box ships soon."
    # a lower-case label is not one of the five, so it becomes Other, and Other is never asked
    assert (got["m3"].domain, got["m3"].entity_id) == ("Other", None)
    assert all(r.entity_id != "ASKED0001" for r in got.values())
    assert got["m3"].reply is None


def test_model_writes_one_reply_for_messages_about_the_same_row(spark, scratch):
    def answer(prompt):
        with open(f"{scratch}/asked", "a") as f:
            f.write(prompt.split()[0] + "\n")
        return "ok"

    row = "sheet_row struct<row_no: bigint, ID: string>"
    matched = spark.createDataFrame([("a", (1, "X")), ("b", (1, "X")), ("c", None)], f"id string, {row}").coalesce(1)
    got = tr.generate_reply(matched, ["row_no", "ID"], ScriptedModel(answer)).collect()
    assert {r.id: r.reply for r in got} == {"a": "ok", "b": "ok", "c": None}
    assert len(open(f"{scratch}/asked").readlines()) == 1


def test_triage_run_asks_a_model_for_one_reply_per_sheet_row(spark, scratch):
    from rows import directory_df

    from tidemark.plans import jobs
    from tidemark.sources.store import MailStore

    def answer(prompt):
        with open(f"{scratch}/asked", "a") as f:
            f.write(prompt.split()[0] + "\n")
        return {"You": "Track and Trace", "Find": "ABCD1234567"}.get(prompt.split()[0], "ok")

    mail = landed_df(spark, [landing(f"m{i}", pos=i, body=f"question {i}") for i in range(12)]).repartition(6)
    log = spark.createDataFrame([], "message_id string, domain string, action string")
    store = MailStore(f"{scratch}/store")
    run = jobs.run_triage(spark, mail, directory_df(spark), sheet_df(spark), log, store, FORWARD, model=ScriptedModel(answer))
    assert [r.content for r in run.outbox.collect()] == ["ok"] * 12
    asked = [line.strip() for line in open(f"{scratch}/asked")]
    assert {word: asked.count(word) for word in set(asked)} == {"You": 12, "Find": 12, "Write": 1}


def test_latest_landing_decides_unread_and_flags(spark):
    rows = [
        landing("a", fetched="2025-03-01T02:00:00", is_read=False),
        landing("a", fetched="2025-03-02T02:00:00", is_read=True),
        landing("b", fetched="2025-03-02T02:00:00", is_read=None),
        landing("b", fetched="2025-03-02T02:00:00", is_read=False, pos=1),
        landing("c", fetched="2025-03-02T02:00:00", is_read=None),
        landing("d", fetched="2025-03-01T02:00:00", is_read=False, folder_id=SUPPORT),
    ]
    landed = landed_df(spark, rows)
    state = {r.id: (r.is_read, r.in_inbox) for r in mb.latest_message_state(landed, ROOT).collect()}
    assert state == {"a": (True, True), "b": (False, True), "c": (None, True), "d": (False, False)}
    unread = {r.id for r in mb.unread_inbox(landed, ROOT).collect()}
    assert unread == {"b"}
    flags = tr.next_read_flags(mb.read_flags(landed), spark.createDataFrame([("c",)], "id string"))
    assert {r.id: r.is_read for r in flags.collect()} == {"a": True, "b": False, "c": True, "d": False}


def test_entity_patterns(spark):
    from tidemark.functions.text import entity_by_patterns

    cases = {
        "ref abcd1234567.": "abcd1234567",
        "xABCD1234567": None,
        "MSKU123 and BOREAL 12": "MSKU123",
        "vessel BOREAL 12 then AB 1": "BOREAL 12",
        "Boreal 12": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.e for r in df.select("t", entity_by_patterns(F.col("t")).alias("e")).collect()}
    assert got == cases
