"""Reference SQL (DuckDB dialect) stating what the report queries return.

``F`` is the email table inside the default window (the 14 days ending at the
latest stored date); ``M`` is ``F`` joined to the response table.
"""

from tidemark.plans.ingest_sql import LANDED_CTES, fresh_times

WINDOW_CTES = """
WITH bounds AS (
    SELECT max(received_date) - 13 AS start_d, max(received_date) AS end_d FROM email_store
),
f AS (
    SELECT e.* FROM email_store e, bounds b WHERE e.received_date BETWEEN b.start_d AND b.end_d
),
flagged AS (
    SELECT f.*, CAST(r.response_time_seconds AS DOUBLE) AS secs, r.thread_id IS NOT NULL AS responded
    FROM f LEFT JOIN response_store r ON f.thread_id = r.thread_id
)
"""

ALL_CTES = """
WITH flagged AS (
    SELECT e.*, CAST(r.response_time_seconds AS DOUBLE) AS secs, r.thread_id IS NOT NULL AS responded
    FROM email_store e LEFT JOIN response_store r ON e.thread_id = r.thread_id
)
"""

EMAIL_COLS = (
    "email_id, thread_id, from_name, from_email, subject, received_date, received_time, "
    "full_received_datetime, folder"
)

# Mean minutes over responded rows, NULL seconds skipped.
MEAN_MINUTES = (
    "CASE WHEN count(secs) FILTER (WHERE responded) > 0 "
    "THEN sum(secs) FILTER (WHERE responded) / count(secs) FILTER (WHERE responded) / 60.0 END"
)
RESPONDED = "count(*) FILTER (WHERE responded)"

DEFAULT_WINDOW_SQL = """
SELECT min(received_date) AS min_date, max(received_date) AS max_date,
       max(received_date) - 13 AS start_date, max(received_date) AS end_date
FROM email_store HAVING max(received_date) IS NOT NULL
"""

FILTER_WINDOW_SQL = WINDOW_CTES + f"SELECT {EMAIL_COLS} FROM f"

JOIN_RESPONSES_SQL = (
    WINDOW_CTES
    + f"""
SELECT {', '.join('f.' + c for c in EMAIL_COLS.split(', '))},
       r.from_email AS from_email_resp, r.folder AS folder_resp,
       CAST(r.response_time_seconds AS DOUBLE) AS response_time_seconds,
       CAST(r.response_time_seconds AS DOUBLE) / 60.0 AS response_delay
FROM f JOIN response_store r ON f.thread_id = r.thread_id
"""
)

DISTINCT_FOLDERS_SQL = "SELECT DISTINCT folder FROM email_store"

VOLUME_BY_DATE_FOLDER_SQL = (
    WINDOW_CTES + "SELECT received_date, folder, count(*) AS email_count FROM f GROUP BY received_date, folder"
)

VOLUME_BY_DATE_SQL = WINDOW_CTES + "SELECT received_date, count(*) AS email_count FROM f GROUP BY received_date"

OVERALL_RESPONSE_RATE_SQL = (
    WINDOW_CTES
    + """
SELECT CAST((SELECT count(DISTINCT f.email_id) FROM f JOIN response_store r ON f.thread_id = r.thread_id) AS DOUBLE)
       / count(DISTINCT email_id) * 100 AS response_rate_pct
FROM f HAVING count(*) > 0
"""
)

AVG_RESPONSE_TIME_SQL = (
    WINDOW_CTES + f"SELECT {MEAN_MINUTES} AS avg_response_min FROM flagged HAVING {RESPONDED} > 0"
)

RESPONSE_RATE_BY_FOLDER_SQL = (
    WINDOW_CTES
    + f"""
SELECT folder, CASE WHEN {RESPONDED} > 0 THEN CAST({RESPONDED} AS DOUBLE) / count(*) * 100 END
       AS response_rate_pct
FROM flagged GROUP BY folder
"""
)

RESPONSE_RATE_BY_FOLDER_DATE_SQL = (
    WINDOW_CTES
    + f"""
SELECT folder, received_date, count(*) AS total_emails, {RESPONDED} AS responded_emails,
       CAST({RESPONDED} AS DOUBLE) / count(*) * 100 AS response_rate_pct
FROM flagged GROUP BY folder, received_date
"""
)

AVG_RESPONSE_TIME_BY_FOLDER_DATE_SQL = (
    WINDOW_CTES
    + f"""
SELECT folder, received_date, {MEAN_MINUTES} AS avg_response_min
FROM flagged GROUP BY folder, received_date HAVING {RESPONDED} > 0
"""
)

RESPONDED_BY_DATE_FOLDER_SQL = (
    WINDOW_CTES
    + f"""
SELECT received_date, folder, {RESPONDED} AS responded_emails
FROM flagged GROUP BY received_date, folder HAVING {RESPONDED} > 0
"""
)

_SUMMARY = f"""
SELECT folder, count(*) AS total_emails,
       CASE WHEN {RESPONDED} > 0 THEN {RESPONDED} END AS responded_emails,
       round_even(coalesce({MEAN_MINUTES}, 0.0) * 10, 0) / 10 AS avg_response_min,
       round_even(coalesce(CASE WHEN {RESPONDED} > 0 THEN CAST({RESPONDED} AS DOUBLE) / count(*) * 100 END, 0.0)
                  * 100, 0) / 100 AS response_rate_pct
FROM flagged GROUP BY folder
"""

FOLDER_SUMMARY_SQL = WINDOW_CTES + _SUMMARY

FOLDER_SUMMARY_CUSTOM_SQL = (
    """
WITH f AS (
    SELECT * FROM email_store
    WHERE received_date BETWEEN DATE '2025-01-20' AND DATE '2025-01-31' AND folder IN ('Inbox', ' support ')
),
flagged AS (
    SELECT f.*, CAST(r.response_time_seconds AS DOUBLE) AS secs, r.thread_id IS NOT NULL AS responded
    FROM f LEFT JOIN response_store r ON f.thread_id = r.thread_id
)
"""
    + _SUMMARY
)

FOLDER_DATE_ROLLUP_SQL = (
    WINDOW_CTES
    + f"""
SELECT folder, received_date, CAST(GROUPING(folder, received_date) AS INTEGER) AS grouping_id,
       count(*) AS total_emails, {RESPONDED} AS responded_emails,
       sum(secs) FILTER (WHERE responded) AS sum_response_seconds
FROM flagged GROUP BY CUBE (folder, received_date)
"""
)

WEEKLY_RESPONSE_TREND_SQL = (
    ALL_CTES
    + f"""
SELECT CAST(date_trunc('week', received_date) AS DATE) AS week_start, count(*) AS total_emails,
       {RESPONDED} AS responded_emails,
       CAST({RESPONDED} AS DOUBLE) / count(*) * 100 AS response_rate_pct,
       {MEAN_MINUTES} AS avg_response_min
FROM flagged WHERE received_date IS NOT NULL GROUP BY 1
"""
)

HOURLY_VOLUME_SQL = """
SELECT CAST(isodow(full_received_datetime AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(full_received_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS email_count, count(DISTINCT folder) AS folders
FROM email_store WHERE full_received_datetime IS NOT NULL GROUP BY 1, 2
"""

TOP_SENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, from_email) AS INTEGER) AS rank, from_email, messages, threads
FROM (SELECT lower(from_email) AS from_email, count(*) AS messages, count(DISTINCT thread_id) AS threads
      FROM email_store WHERE from_email IS NOT NULL GROUP BY 1)
ORDER BY messages DESC, from_email LIMIT 20
"""

SENDER_DOMAIN_VOLUME_SQL = (
    ALL_CTES
    + f"""
SELECT string_split(lower(from_email), '@')[-1] AS domain, count(*) AS messages,
       count(DISTINCT lower(from_email)) AS senders, {RESPONDED} AS responded_emails,
       CAST({RESPONDED} AS DOUBLE) / count(*) * 100 AS response_rate_pct
FROM flagged WHERE from_email LIKE '%@%' GROUP BY 1
"""
)

EMAIL_STORE_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE thread_id IS NULL) AS null_thread,
       count(*) FILTER (WHERE from_email IS NULL) AS null_sender,
       count(*) FILTER (WHERE subject = '') AS empty_subject,
       count(*) FILTER (WHERE subject IS NULL) AS null_subject,
       count(*) FILTER (WHERE received_date <> CAST(full_received_datetime AT TIME ZONE 'UTC' AS DATE)) AS offset_dated,
       count(DISTINCT folder) AS folder_spellings
FROM email_store
"""

THREAD_STATS_SQL = """
SELECT thread_id, count(*) AS messages, count(DISTINCT lower(from_email)) AS senders,
       count(DISTINCT folder) AS folders, min(full_received_datetime) AS first_at,
       max(full_received_datetime) AS last_at,
       (epoch_us(max(full_received_datetime)) - epoch_us(min(full_received_datetime))) / 1e6 AS span_seconds
FROM email_store WHERE thread_id IS NOT NULL GROUP BY thread_id
"""

UNANSWERED_THREADS_SQL = """
WITH singles AS (
    SELECT thread_id, any_value(email_id) AS email_id, any_value(from_email) AS from_email,
           any_value(folder) AS folder, any_value(full_received_datetime) AS full_received_datetime
    FROM email_store WHERE thread_id IS NOT NULL GROUP BY thread_id HAVING count(*) = 1
)
SELECT s.*, (epoch_us((SELECT max(full_received_datetime) FROM email_store))
             - epoch_us(s.full_received_datetime)) / 1e6 AS waiting_seconds
FROM singles s WHERE NOT EXISTS (SELECT 1 FROM response_store r WHERE r.thread_id = s.thread_id)
"""

DAILY_NEW_THREADS_SQL = """
WITH ranked AS (
    SELECT thread_id, received_date, count(*) OVER (PARTITION BY thread_id) AS k,
           row_number() OVER (PARTITION BY thread_id ORDER BY full_received_datetime ASC NULLS LAST, email_id) AS rn
    FROM email_store WHERE thread_id IS NOT NULL
)
SELECT received_date, count(*) AS new_threads,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM response_store r WHERE r.thread_id = ranked.thread_id))
           AS responded_threads,
       count(*) FILTER (WHERE k = 1) AS single_message_threads
FROM ranked WHERE rn = 1 AND received_date IS NOT NULL GROUP BY received_date
"""

STALE_RESPONSES_SQL = f"""
WITH fresh AS ({fresh_times('email_store')})
SELECT s.thread_id,
       CASE WHEN f.thread_id IS NULL THEN 'no_fresh_time' ELSE 'changed' END AS status,
       CAST(s.response_time_seconds AS DOUBLE) AS stored_seconds, f.response_time_seconds AS fresh_seconds
FROM response_store s LEFT JOIN fresh f ON s.thread_id = f.thread_id
WHERE f.thread_id IS NULL
   OR CAST(s.response_time_seconds AS DOUBLE) IS DISTINCT FROM f.response_time_seconds
"""

RESPONSE_SLA_BY_WEEK_SQL = (
    ALL_CTES
    + """
SELECT folder, CAST(date_trunc('week', received_date) AS DATE) AS week_start, count(*) AS responded,
       count(*) FILTER (WHERE secs <= 3600) AS within_1h,
       count(*) FILTER (WHERE secs <= 86400) AS within_24h,
       CAST(count(*) FILTER (WHERE secs <= 3600) AS DOUBLE) / count(*) * 100 AS pct_within_1h,
       CAST(count(*) FILTER (WHERE secs <= 86400) AS DOUBLE) / count(*) * 100 AS pct_within_24h
FROM flagged WHERE responded AND secs IS NOT NULL AND received_date IS NOT NULL GROUP BY 1, 2
"""
)

THREAD_CONCENTRATION_SQL = """
WITH per_sender AS (
    SELECT thread_id, lower(from_email) AS sender, count(*) AS k
    FROM email_store WHERE thread_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY k DESC, sender IS NULL, sender) AS rn
    FROM per_sender
), per_thread AS (
    SELECT thread_id, sum(k) AS messages, count(sender) AS senders,
           max(CASE WHEN rn = 1 THEN sender END) AS top_sender, max(CASE WHEN rn = 1 THEN k END) AS top_k
    FROM ranked GROUP BY thread_id
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, thread_id) AS INTEGER) AS rank, thread_id,
       CAST(messages AS BIGINT) AS messages, senders, top_sender,
       CAST(top_k AS DOUBLE) / messages AS top_sender_share
FROM per_thread ORDER BY messages DESC, thread_id LIMIT 20
"""

# Each panel's query over a chosen window and folder list, one row per value.
_PANELS = [
    ("volume_by_date_folder", VOLUME_BY_DATE_FOLDER_SQL, "received_date", "folder", ["email_count"]),
    ("volume_by_date", VOLUME_BY_DATE_SQL, "received_date", "NULL", ["email_count"]),
    ("overall_response_rate", OVERALL_RESPONSE_RATE_SQL, "NULL", "NULL", ["response_rate_pct"]),
    ("avg_response_time", AVG_RESPONSE_TIME_SQL, "NULL", "NULL", ["avg_response_min"]),
    ("response_rate_by_folder", RESPONSE_RATE_BY_FOLDER_SQL, "NULL", "folder", ["response_rate_pct"]),
    (
        "response_rate_by_folder_date",
        RESPONSE_RATE_BY_FOLDER_DATE_SQL,
        "received_date",
        "folder",
        ["total_emails", "responded_emails", "response_rate_pct"],
    ),
    ("avg_response_time_by_folder_date", AVG_RESPONSE_TIME_BY_FOLDER_DATE_SQL, "received_date", "folder", ["avg_response_min"]),
    ("responded_by_date_folder", RESPONDED_BY_DATE_FOLDER_SQL, "received_date", "folder", ["responded_emails"]),
]
REPORT_PANELS_SQL = """
WITH f AS (
    SELECT * FROM email_store
    WHERE received_date BETWEEN DATE '2025-01-13' AND DATE '2025-02-02' AND folder IN ('Inbox', 'BILLING', ' support ')
),
flagged AS (
    SELECT f.*, CAST(r.response_time_seconds AS DOUBLE) AS secs, r.thread_id IS NOT NULL AS responded
    FROM f LEFT JOIN response_store r ON f.thread_id = r.thread_id
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{panel}' AS panel, CAST({date} AS DATE) AS received_date, CAST({folder} AS VARCHAR) AS folder, "
    f"'{measure}' AS measure, CAST({measure} AS DOUBLE) AS value FROM ({sql.removeprefix(WINDOW_CTES)})"
    for panel, sql, date, folder, measures in _PANELS
    for measure in measures
)

# Every fetch with all messages that had arrived by then; threads are timed over exactly those.
REPORT_HISTORY_BY_FETCH_SQL = (
    LANDED_CTES
    + f"""
, fetches AS (
    SELECT m.fetched_at AS as_of, max(f.received_date) AS end_date
    FROM (SELECT DISTINCT fetched_at FROM mail_messages) m JOIN firsts f ON f.fetched_at <= m.fetched_at GROUP BY 1
),
ordered AS (
    SELECT h.as_of, f.thread_id, f.full_received_datetime AS inst,
           row_number() OVER (PARTITION BY h.as_of, f.thread_id ORDER BY f.full_received_datetime, f.email_id) AS rn
    FROM fetches h JOIN firsts f ON f.fetched_at <= h.as_of WHERE f.thread_id IS NOT NULL
),
times AS (
    SELECT as_of, thread_id,
           (epoch_us(max(CASE WHEN rn = 2 THEN inst END)) - epoch_us(max(CASE WHEN rn = 1 THEN inst END))) / 1e6 AS secs
    FROM ordered WHERE rn <= 2 GROUP BY as_of, thread_id HAVING count(*) = 2
),
flagged AS (
    SELECT h.as_of, h.end_date, f.folder, CAST(t.secs AS DECIMAL(20, 6)) AS secs, t.thread_id IS NOT NULL AS responded
    FROM fetches h
    JOIN firsts f ON f.fetched_at <= h.as_of AND f.received_date BETWEEN h.end_date - 13 AND h.end_date
    LEFT JOIN times t ON t.as_of = h.as_of AND t.thread_id = f.thread_id
)
SELECT as_of AS fetched_at, folder, end_date, count(*) AS total_emails,
       CASE WHEN {RESPONDED} > 0 THEN {RESPONDED} END AS responded_emails,
       coalesce({MEAN_MINUTES}, 0.0) AS avg_response_min,
       coalesce(CASE WHEN {RESPONDED} > 0 THEN CAST({RESPONDED} AS DOUBLE) / count(*) * 100 END, 0.0) AS response_rate_pct
FROM flagged GROUP BY as_of, end_date, folder
"""
)
