"""Views of the tables after each fetch, on rows worked out by hand."""

import datetime as dt

from rows import email, emails_df, responses_df

from tidemark.operators import history

F1, F2, F3 = (dt.datetime(2025, 3, d, 2) for d in (2, 3, 4))


def messages(spark):
    emails = emails_df(
        spark,
        [
            email("a", "X", "2025-03-01T10:00:00", sender="a@x"),
            email("b", "X", "2025-03-01T11:00:00", sender="b@x"),
            email("c", "X", "2025-03-01T09:30:00", sender="c@x"),
            email("d", "Y", "2025-03-01T09:00:00", sender="d@x"),
            email("e", "Y", "2025-03-01T08:00:00", sender="e@x"),
            email("g", "Z", "2025-03-01T08:00:00"),
            email("h", "Z", None),
            email("n", None, "2025-03-01T08:00:00"),
        ],
    )
    arrivals = [("a", F1), ("b", F2), ("c", F3), ("d", None), ("e", F2), ("g", None), ("h", F1), ("n", F1)]
    return emails.join(spark.createDataFrame(arrivals, "email_id string, fetched_at timestamp"), "email_id")


def test_feed_names_every_response_row_that_a_fetch_changes(spark):
    touches = [("X", F1), ("X", F2), ("X", F2), ("X", F3), ("Y", F1), ("Y", F2), ("Y", F3), ("Z", F1), ("Z", F2), (None, F1)]
    touched = spark.createDataFrame(touches, "thread_id string, fetched_at timestamp")
    stored = responses_df(spark, [("Z", None, "Old", 7.0)])
    feed = history.response_feed(messages(spark), stored, touched)
    # X is added at the second fetch from a and b; the late c changes its time, not its sender
    want = [
        (F1, "Z", "update", None, "Old", 7.0, None),
        (F2, "X", "insert", "a@x", "Inbox", None, 3600.0),
        (F2, "Y", "insert", "e@x", "Inbox", None, 3600.0),
        (F3, "X", "update", "a@x", "Inbox", 3600.0, 1800.0),
    ]
    assert sorted(map(tuple, feed.collect())) == want
    latest = {tuple(r) for r in history.latest_changes(feed).collect()}
    assert latest == {("Z", None, "Old", None), ("X", "a@x", "Inbox", 1800.0), ("Y", "e@x", "Inbox", 3600.0)}


def test_report_history_of_no_mail_is_empty(spark):
    assert history.report_history(messages(spark).limit(0), messages(spark).select("fetched_at").limit(0)).count() == 0
