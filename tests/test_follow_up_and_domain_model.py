"""Waiting times after a forward and the trained domain model, on made-up mail."""

import datetime as dt

from pyspark.sql import functions as F
from rows import landed_df, landing

from tidemark.operators import domain_model as dm
from tidemark.operators.follow_up import forwarded_follow_up

LOG = "log_id bigint, message_id string, decided_at timestamp, action string"


def test_next_message_of_the_thread_after_a_forward(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    log = [
        (1, "a", at("2025-03-01T12:00:00"), "forwarded"),
        (2, "a", at("2025-03-02T12:00:00"), "forwarded"),  # the first forward counts
        (3, "b", at("2025-03-01T12:00:00"), "forwarded"),  # lands again with a later time of its own
        (4, "c", at("2025-03-01T12:00:00"), "automated"),
        (5, "e", at("2025-03-05T12:00:00"), "forwarded"),  # the last message of its thread
        (6, "f", at("2025-03-01T12:00:00"), "forwarded"),  # in no thread
        (7, "gone", at("2025-03-01T12:00:00"), "forwarded"),  # never landed
    ]
    mail = [
        landing("a", "2025-03-01T10:00:00Z", conv="T"),
        landing("c", "2025-03-01T12:00:00Z", conv="T", pos=1),  # at the very instant: not later
        landing("d", "2025-03-01T14:30:00+02:00", conv="T", pos=2),
        landing("b", "2025-03-01T11:00:00Z", conv="U", pos=3),
        landing("b", "2025-03-01T13:00:00Z", conv="U", pos=4),
        landing("b", "2025-03-03T01:00:00Z", conv="U", pos=5),
        landing("e", "2025-03-03T02:00:00Z", conv="U", pos=6),
        landing("f", "2025-03-01T10:00:00Z", conv=None, pos=7),
        landing("g", "2025-03-01T13:00:00Z", conv=None, pos=8),
        landing("bad", "soon", conv="T", pos=9),
    ]
    found = forwarded_follow_up(spark.createDataFrame(log, LOG), landed_df(spark, mail))
    assert {r.message_id: (r.thread_id, r.wait_seconds) for r in found.collect()} == {
        "a": ("T", 1800.0),
        "b": ("U", 38 * 3600.0),
        "e": ("U", None),
        "f": (None, None),
        "gone": (None, None),
    }


def test_domain_model_learns_from_reviews(spark):
    words = {"Invoice": "please pay bill", "Customs": "duty papers at the border", "Other": "thanks and best wishes"}
    rows = [(f"<p>{text} AB{i}</p>", name) for i in range(20) for name, text in words.items()] + [("x", "Unknown"), (None, "Other")]
    model = dm.fit_domain_model(spark.createDataFrame(rows, "body string, domain string"))
    asked = spark.createDataFrame([("pay the bill CD99", "Invoice"), ("duty at the border EF12", "Customs"), (None, "Other"), ("", None)], "body string, truth string")
    labelled = dm.label_domains(asked, model)
    assert {r.domain for r in labelled.where("truth IS NOT NULL AND domain <> truth").collect()} == set()
    overall = dm.accuracy(labelled, "truth").where(F.col("true_domain").isNull()).first()
    assert (overall.messages, overall.accuracy) == (3, 1.0)
    nothing = dm.fit_domain_model(spark.createDataFrame(rows, "body string, domain string").limit(0))
    assert {r.domain for r in dm.label_domains(asked, nothing).collect()} == {"Other"}
