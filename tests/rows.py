"""Builders for small landing, email and response rows used by the tests.

All addresses, ids and message texts here are made up for the tests.
"""

import datetime as dt

from tidemark.schemas import EMAIL, LANDED, RESPONSE

UTC = dt.timezone.utc
ROOT = "F-ROOT"
SUPPORT = "F-SUPPORT"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def landing(
    id,
    received="2025-03-01T10:00:00Z",
    folder_id=ROOT,
    fetched="2025-03-02T02:00:00",
    page_no=0,
    pos=0,
    conv="T1",
    subject="Hello",
    is_read=False,
    addr="ann@example.com",
    name="Ann",
    body="Please track container ABCD1234567.",
    sender=True,
):
    frm = ((name, addr),) if sender else None
    return (
        folder_id,
        page_no,
        pos,
        ts(fetched),
        id,
        conv,
        f"<{id}@example.com>" if id else None,
        subject,
        received,
        is_read,
        frm,
        ("text", body) if body is not None else None,
    )


def landed_df(spark, rows):
    return spark.createDataFrame(rows, LANDED)


def email(email_id, thread_id, at, folder="Inbox", sender="ann@example.com", subject="s", name="Ann"):
    when = ts(at) if at else None
    date = when.date() if when else None
    clock = when.strftime("%H:%M:%S") if when else None
    return (email_id, thread_id, name, sender, subject, date, clock, when, folder)


def emails_df(spark, rows):
    return spark.createDataFrame(rows, EMAIL)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, RESPONSE)


def directory_df(spark):
    rows = [
        (ROOT, "Inbox", None, True, 0),
        (SUPPORT, "Support", ROOT, False, 1),
        ("F-BILL", "Billing ", ROOT, False, 2),
        ("F-SUPPORT-2", "support", ROOT, False, 7),
        ("F-SENT", "Sent Items", None, False, 9),
        ("F-DEEP", "Claims", SUPPORT, False, 8),
    ]
    return spark.createDataFrame(
        rows, "id string, displayName string, parentFolderId string, is_root boolean, position int"
    )


def watched_df(spark, names):
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, name string")
