"""Approximate aggregates stay inside their stated error bounds (checked by brute force)."""

import math

import pytest
from compare import duck

from tidemark.plans import report


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck(d)


def test_quantiles_are_values_within_one_percent_of_the_exact_rank(spark, tables):
    d, con = tables
    exact = {}
    for folder, minutes in con.execute(
        """SELECT e.folder, list(CAST(r.response_time_seconds AS DOUBLE) / 60 ORDER BY r.response_time_seconds)
           FROM email_store e JOIN response_store r ON e.thread_id = r.thread_id
           WHERE r.response_time_seconds IS NOT NULL GROUP BY e.folder"""
    ).fetchall():
        exact[folder] = minutes
    got = report.response_time_quantiles_by_folder(spark, d).collect()
    assert {r.folder for r in got} == set(exact)
    for r in got:
        values = exact[r.folder]
        n = len(values)
        assert r.responded == n
        for q, v in ((0.5, r.p50_min), (0.9, r.p90_min), (0.99, r.p99_min)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-9 * max(1.0, abs(x))]
            assert ranks, f"{v} is not a value of folder {r.folder!r}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_senders_within_five_percent(spark, tables):
    d, con = tables
    exact = dict(
        con.execute(
            """SELECT received_date, count(DISTINCT lower(from_email)) FROM email_store
               WHERE received_date IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    messages = dict(
        con.execute(
            "SELECT received_date, count(*) FROM email_store WHERE received_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = report.approx_distinct_senders_by_date(spark, d).collect()
    assert {r.received_date for r in got} == set(exact)
    for r in got:
        assert r.messages == messages[r.received_date]
        assert abs(r.senders - exact[r.received_date]) <= 0.05 * exact[r.received_date]


def test_sender_domain_quantiles_within_one_percent_of_the_exact_rank(spark, tables):
    d, con = tables
    exact = dict(
        con.execute(
            """SELECT string_split(lower(e.from_email), '@')[-1],
                      list(CAST(r.response_time_seconds AS DOUBLE) / 60 ORDER BY r.response_time_seconds)
               FROM email_store e JOIN response_store r ON e.thread_id = r.thread_id
               WHERE r.response_time_seconds IS NOT NULL AND e.from_email LIKE '%@%' GROUP BY 1"""
        ).fetchall()
    )
    got = report.response_time_quantiles_by_sender_domain(spark, d).collect()
    assert {r.domain for r in got} == set(exact)
    for r in got:
        values = exact[r.domain]
        n = len(values)
        assert r.responded == n
        for q, v in ((0.5, r.p50_min), (0.9, r.p90_min)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-9 * max(1.0, abs(x))]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
