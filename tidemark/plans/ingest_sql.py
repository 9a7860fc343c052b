"""Reference SQL (DuckDB dialect) stating what the ingest queries return.

Each constant runs over views named after the tables (``mail_messages``,
``mail_folders``, ``watched_folders``, ``email_store``, ``response_store``)
and is used by the tests to check the Spark queries row for row.
"""

# Watched folders resolved to ids, landings tagged, validated and flattened.
LANDED_CTES = r"""
WITH root AS (
    SELECT arg_min(id, position) AS root_id FROM mail_folders WHERE is_root
),
children AS (
    SELECT lower(regexp_replace(displayName, '^\s+|\s+$', '', 'g')) AS key, id, position
    FROM mail_folders WHERE parentFolderId = (SELECT root_id FROM root)
),
resolved AS (
    SELECT w.name AS folder, w.position AS folder_rank,
           CASE WHEN lower(regexp_replace(w.name, '^\s+|\s+$', '', 'g')) = 'inbox'
                THEN (SELECT root_id FROM root)
                ELSE (SELECT arg_min(c.id, c.position) FROM children c
                      WHERE c.key = lower(regexp_replace(w.name, '^\s+|\s+$', '', 'g')))
           END AS folder_id
    FROM watched_folders w
),
pages AS (
    SELECT r.folder, r.folder_rank, m.fetched_at, m.page_no, m.pos, m.id, m.conversationId,
           m.subject, m.receivedDateTime, m.isRead, m."from", m.body
    FROM mail_messages m JOIN resolved r ON m.folder_id = r.folder_id
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(receivedDateTime,
                    '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
           THEN (try_cast(replace(substr(receivedDateTime, 1, 19), 'T', ' ') AS TIMESTAMP)
                 + to_microseconds(CAST(rpad(substr(regexp_extract(receivedDateTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT))
                 - to_seconds(CASE WHEN receivedDateTime LIKE '%Z' THEN 0
                                   ELSE (CASE WHEN substr(receivedDateTime, -6, 1) = '-' THEN -1 ELSE 1 END)
                                        * (CAST(substr(receivedDateTime, -5, 2) AS BIGINT) * 3600
                                           + CAST(substr(receivedDateTime, -2, 2) AS BIGINT) * 60)
                              END)) AT TIME ZONE 'UTC'
           END AS inst
    FROM pages
),
validated AS (
    SELECT *,
           CASE WHEN id IS NULL THEN 'missing_id'
                WHEN "from" IS NULL OR "from".emailAddress IS NULL THEN 'missing_sender'
                WHEN inst IS NULL THEN 'bad_received'
           END AS reject_reason
    FROM parsed
),
flat AS (
    SELECT id AS email_id, conversationId AS thread_id,
           "from".emailAddress.name AS from_name, "from".emailAddress.address AS from_email,
           subject, CAST(substr(receivedDateTime, 1, 10) AS DATE) AS received_date,
           substr(receivedDateTime, 12, 8) AS received_time, inst AS full_received_datetime,
           folder, folder_rank, fetched_at, page_no, pos
    FROM validated WHERE reject_reason IS NULL
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY email_id ORDER BY fetched_at, folder_rank, page_no, pos) AS rn
        FROM flat) WHERE rn = 1
),
appended AS (
    SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM email_store s WHERE s.email_id = f.email_id)
),
next_emails AS (
    SELECT email_id, thread_id, from_name, from_email, subject, received_date, received_time,
           full_received_datetime, folder FROM email_store
    UNION ALL
    SELECT email_id, thread_id, from_name, from_email, subject, received_date, received_time,
           full_received_datetime, folder FROM appended
)
"""

EMAIL_COLS = (
    "email_id, thread_id, from_name, from_email, subject, received_date, received_time, "
    "full_received_datetime, folder"
)


def fresh_times(source: str) -> str:
    """SQL body of the fresh response times over the email rows of ``source``."""
    return f"""
    SELECT thread_id,
           max(CASE WHEN rn = 1 THEN from_email END) AS from_email,
           max(CASE WHEN rn = 1 THEN folder END) AS folder,
           (epoch_us(max(CASE WHEN rn = 2 THEN full_received_datetime END))
            - epoch_us(max(CASE WHEN rn = 1 THEN full_received_datetime END))) / 1e6 AS response_time_seconds
    FROM (SELECT *, row_number() OVER (PARTITION BY thread_id
                                       ORDER BY full_received_datetime ASC NULLS LAST, email_id) AS rn
          FROM {source} WHERE thread_id IS NOT NULL)
    WHERE rn <= 2
    GROUP BY thread_id
    HAVING count(*) = 2
    """


def upserted(fresh: str) -> str:
    """SQL body of the next response table, given a CTE name of fresh times."""
    return f"""
    SELECT coalesce(s.thread_id, f.thread_id) AS thread_id,
           CASE WHEN s.thread_id IS NOT NULL THEN s.from_email ELSE f.from_email END AS from_email,
           CASE WHEN s.thread_id IS NOT NULL THEN s.folder ELSE f.folder END AS folder,
           CASE WHEN f.thread_id IS NOT NULL THEN f.response_time_seconds
                ELSE CAST(s.response_time_seconds AS DOUBLE) END AS response_time_seconds
    FROM response_store s FULL OUTER JOIN {fresh} f ON s.thread_id = f.thread_id
    """


RESOLVE_FOLDERS_SQL = LANDED_CTES + "SELECT folder, folder_id, folder_rank FROM resolved"

READ_MESSAGE_PAGES_SQL = LANDED_CTES + "SELECT * FROM pages"

QUARANTINE_INVALID_SQL = (
    LANDED_CTES
    + "SELECT folder, fetched_at, page_no, pos, id, receivedDateTime, reject_reason "
    "FROM validated WHERE reject_reason IS NOT NULL"
)

FLATTEN_MESSAGES_SQL = LANDED_CTES + "SELECT * FROM flat"

APPEND_NEW_EMAILS_SQL = LANDED_CTES + f"SELECT {EMAIL_COLS} FROM appended"

NEXT_EMAIL_TABLE_SQL = LANDED_CTES + "SELECT * FROM next_emails"

THREAD_RESPONSE_TIMES_SQL = fresh_times("email_store")

NEXT_RESPONSE_TABLE_SQL = (
    f"WITH fresh AS ({fresh_times('email_store')})\n" + upserted("fresh")
)

DAILY_NEXT_RESPONSE_TABLE_SQL = LANDED_CTES + f", fresh AS ({fresh_times('next_emails')})\n" + upserted("fresh")

UPSERT_RESPONSES_SQL = f"""
WITH fresh AS ({fresh_times('email_store')})
SELECT f.thread_id,
       CASE WHEN s.thread_id IS NOT NULL THEN s.from_email ELSE f.from_email END AS from_email,
       CASE WHEN s.thread_id IS NOT NULL THEN s.folder ELSE f.folder END AS folder,
       f.response_time_seconds,
       CASE WHEN s.thread_id IS NOT NULL THEN 'update' ELSE 'insert' END AS change
FROM fresh f LEFT JOIN response_store s ON s.thread_id = f.thread_id
WHERE s.thread_id IS NULL
   OR CAST(s.response_time_seconds AS DOUBLE) IS DISTINCT FROM f.response_time_seconds
"""

SCAN_SUPPORT_EMAILS_SQL = f"SELECT {EMAIL_COLS} FROM email_store WHERE folder = ' support '"

SCAN_RESPONSES_SQL = (
    "SELECT thread_id, from_email, folder, CAST(response_time_seconds AS DOUBLE) AS response_time_seconds "
    "FROM response_store"
)

REJECT_SUMMARY_SQL = (
    LANDED_CTES
    + """
SELECT folder, reject_reason, count(*) AS rejected_rows, count(DISTINCT id) AS distinct_ids
FROM validated WHERE reject_reason IS NOT NULL GROUP BY folder, reject_reason
"""
)

LANDING_STATS_BY_FETCH_SQL = (
    LANDED_CTES
    + """
, per_fetch AS (
    SELECT fetched_at, count(*) AS landed_rows,
           count(*) FILTER (WHERE reject_reason IS NULL) AS accepted_rows,
           count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows
    FROM validated GROUP BY fetched_at
), fresh_rows AS (
    SELECT fetched_at, count(*) AS new_emails FROM appended GROUP BY fetched_at
)
SELECT p.fetched_at, p.landed_rows, p.accepted_rows, p.rejected_rows,
       coalesce(n.new_emails, 0) AS new_emails
FROM per_fetch p LEFT JOIN fresh_rows n ON p.fetched_at = n.fetched_at
"""
)

DUPLICATE_LANDINGS_SQL = """
WITH per_id AS (
    SELECT id, count(*) AS landings, count(DISTINCT folder_id) AS folders,
           count(DISTINCT fetched_at) AS fetches,
           coalesce(bool_or(isRead) AND bool_or(NOT isRead), false) AS read_changed
    FROM mail_messages WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
), whole AS (
    SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM mail_messages WHERE id IS NOT NULL)
    GROUP BY id
)
SELECT p.id, p.landings, p.folders, p.fetches, p.landings - w.distinct_rows AS exact_repeats, p.read_changed
FROM per_id p JOIN whole w ON p.id = w.id
"""

STORE_LANDING_DRIFT_SQL = (
    LANDED_CTES
    + """
, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY email_id
                                     ORDER BY fetched_at DESC, folder_rank, page_no, pos) AS rn
        FROM flat) WHERE rn = 1
)
SELECT s.email_id, s.folder AS stored_folder, l.folder AS landed_folder,
       s.subject AS stored_subject, l.subject AS landed_subject
FROM email_store s JOIN latest l ON s.email_id = l.email_id
WHERE s.folder IS DISTINCT FROM l.folder OR s.subject IS DISTINCT FROM l.subject
"""
)

LATE_LANDINGS_SQL = (
    LANDED_CTES
    + """
SELECT fetched_at, count(*) AS accepted_rows,
       count(*) FILTER (WHERE (epoch_us(fetched_at) - epoch_us(full_received_datetime)) / 1e6 > 86400) AS late_rows,
       max((epoch_us(fetched_at) - epoch_us(full_received_datetime)) / 1e6) AS max_lateness_seconds
FROM flat GROUP BY fetched_at
"""
)

UNKNOWN_FOLDER_LANDINGS_SQL = """
SELECT folder_id, count(*) AS landed_rows, count(DISTINCT id) AS distinct_ids,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM mail_messages m
WHERE NOT EXISTS (SELECT 1 FROM mail_folders f WHERE f.id = m.folder_id)
GROUP BY folder_id
"""

TOUCHED_THREAD_REFRESH_SQL = (
    LANDED_CTES
    + f"""
, upto AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY email_id ORDER BY fetched_at, folder_rank, page_no, pos) AS rn
        FROM flat WHERE fetched_at <= TIMESTAMPTZ '2025-03-03 02:00:00+00') WHERE rn = 1
), table_then AS (
    SELECT {EMAIL_COLS} FROM email_store
    UNION ALL
    SELECT {EMAIL_COLS} FROM upto u WHERE NOT EXISTS (SELECT 1 FROM email_store s WHERE s.email_id = u.email_id)
), touched AS (
    SELECT DISTINCT thread_id FROM flat
    WHERE fetched_at = TIMESTAMPTZ '2025-03-03 02:00:00+00' AND thread_id IS NOT NULL
), fresh AS ({fresh_times('table_then')})
SELECT f.* FROM fresh f JOIN touched t ON f.thread_id = t.thread_id
"""
)

FOLDER_MOVES_SQL = (
    LANDED_CTES
    + """
, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY email_id
                                     ORDER BY fetched_at DESC, folder_rank, page_no, pos) AS rn
        FROM flat) WHERE rn = 1
)
SELECT f.folder AS first_folder, l.folder AS latest_folder, count(*) AS messages
FROM firsts f JOIN latest l ON f.email_id = l.email_id
WHERE f.folder IS DISTINCT FROM l.folder
GROUP BY 1, 2
"""
)

# The response table after loading the landings fetch by fetch, refreshing the threads each
# fetch touches: seconds come from the final email table; a thread first added by a fetch keeps
# the sender and folder of its first message as of that fetch (the arrival of its second
# message, or its first touch if it already had two stored messages).
INCREMENTAL_RESPONSE_TABLE_SQL = (
    LANDED_CTES
    + f"""
, arrivals AS (SELECT email_id, fetched_at AS arrival FROM appended),
touches AS (SELECT DISTINCT thread_id, fetched_at FROM flat WHERE thread_id IS NOT NULL),
touched AS (SELECT DISTINCT thread_id FROM touches),
unstored AS (
    SELECT t.thread_id, min(t.fetched_at) AS t_min FROM touches t
    WHERE NOT EXISTS (SELECT 1 FROM response_store r WHERE r.thread_id = t.thread_id)
    GROUP BY t.thread_id
),
msgs AS (
    SELECT e.*, a.arrival FROM next_emails e
    JOIN unstored u ON e.thread_id = u.thread_id
    LEFT JOIN arrivals a ON a.email_id = e.email_id
),
second_arrival AS (
    SELECT thread_id, arrival AS a2 FROM (
        SELECT thread_id, arrival,
               row_number() OVER (PARTITION BY thread_id ORDER BY arrival ASC NULLS FIRST, email_id) AS rn
        FROM msgs) WHERE rn = 2
),
added AS (
    SELECT s.thread_id, coalesce(s.a2, u.t_min) AS added_at
    FROM second_arrival s JOIN unstored u ON s.thread_id = u.thread_id
),
at_add AS (
    SELECT thread_id, from_email, folder FROM (
        SELECT m.thread_id, m.from_email, m.folder,
               row_number() OVER (PARTITION BY m.thread_id
                                  ORDER BY m.full_received_datetime ASC NULLS LAST, m.email_id) AS rn
        FROM msgs m JOIN added a ON m.thread_id = a.thread_id
        WHERE m.arrival IS NULL OR m.arrival <= a.added_at) WHERE rn = 1
),
fresh_all AS ({fresh_times('next_emails')}),
fresh AS (
    SELECT f.thread_id,
           CASE WHEN aa.thread_id IS NOT NULL THEN aa.from_email ELSE f.from_email END AS from_email,
           CASE WHEN aa.thread_id IS NOT NULL THEN aa.folder ELSE f.folder END AS folder,
           f.response_time_seconds
    FROM fresh_all f JOIN touched t ON f.thread_id = t.thread_id
    LEFT JOIN at_add aa ON aa.thread_id = f.thread_id
)
"""
    + upserted("fresh")
)

# The same load as a feed: per fetch, the threads it touches are timed over the messages that had
# arrived by then, and compared with the time before.
RESPONSE_CHANGES_BY_FETCH_SQL = (
    LANDED_CTES
    + """
, arrivals AS (
    SELECT thread_id, email_id, full_received_datetime AS inst, from_email, folder, TIMESTAMPTZ '1900-01-01' AS arrival
    FROM email_store
    UNION ALL
    SELECT thread_id, email_id, full_received_datetime, from_email, folder, fetched_at FROM appended
),
touches AS (SELECT DISTINCT thread_id, fetched_at FROM flat WHERE thread_id IS NOT NULL),
ordered AS (
    SELECT t.thread_id, t.fetched_at, a.inst, a.from_email, a.folder,
           row_number() OVER (PARTITION BY t.thread_id, t.fetched_at ORDER BY a.inst ASC NULLS LAST, a.email_id) AS rn
    FROM touches t JOIN arrivals a ON a.thread_id = t.thread_id AND a.arrival <= t.fetched_at
),
times AS (
    SELECT thread_id, fetched_at, max(CASE WHEN rn = 1 THEN from_email END) AS from_email,
           max(CASE WHEN rn = 1 THEN folder END) AS folder,
           (epoch_us(max(CASE WHEN rn = 2 THEN inst END)) - epoch_us(max(CASE WHEN rn = 1 THEN inst END))) / 1e6 AS secs
    FROM ordered WHERE rn <= 2 GROUP BY thread_id, fetched_at HAVING count(*) = 2
),
steps AS (
    SELECT t.*, r.thread_id IS NOT NULL AS stored, r.from_email AS r_from, r.folder AS r_folder,
           row_number() OVER w AS n, first_value(t.from_email) OVER w AS first_from, first_value(t.folder) OVER w AS first_folder,
           CASE WHEN row_number() OVER w = 1 THEN CAST(r.response_time_seconds AS DOUBLE) ELSE lag(t.secs) OVER w END AS old_secs
    FROM times t LEFT JOIN response_store r ON r.thread_id = t.thread_id
    WINDOW w AS (PARTITION BY t.thread_id ORDER BY t.fetched_at)
)
SELECT fetched_at, thread_id, CASE WHEN n = 1 AND NOT stored THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN stored THEN r_from ELSE first_from END AS from_email,
       CASE WHEN stored THEN r_folder ELSE first_folder END AS folder, old_secs AS old_seconds, secs AS new_seconds
FROM steps WHERE (n = 1 AND NOT stored) OR old_secs IS DISTINCT FROM secs
"""
)

# Daily report totals over the tables that the ingest leaves behind.
REPORT_TOTALS_SQL = f"""
SELECT e.folder, e.received_date, count(*) AS total_emails, count(r.thread_id) AS responded_emails,
       count(r.response_time_seconds) AS timed_emails, 
       coalesce(sum(r.response_time_seconds::DECIMAL(20, 6)), 0)::DOUBLE AS response_seconds
FROM ({NEXT_EMAIL_TABLE_SQL}) e LEFT JOIN ({INCREMENTAL_RESPONSE_TABLE_SQL}) r ON e.thread_id = r.thread_id
GROUP BY ALL
"""

# Unicode white space around a text
_OUTER_SPACE = r"'^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'"

REPAIR_MISSING_THREADS_SQL = (
    LANDED_CTES
    + rf"""
, landed_threads AS (
    SELECT id AS email_id,
           first(conversationId ORDER BY fetched_at DESC, folder_id, page_no, pos) AS thread_id
    FROM mail_messages WHERE conversationId IS NOT NULL AND id IS NOT NULL GROUP BY id
), lost AS (
    SELECT e.email_id, e.full_received_datetime AS received, l.thread_id AS landed_thread,
           regexp_replace(lower(e.from_email), {_OUTER_SPACE}) AS sender,
           nullif(regexp_replace(regexp_replace(lower(e.subject), '^([\s\p{{Z}}]*(re|aw|fwd):)+', ''), {_OUTER_SPACE}), '') AS bare
    FROM next_emails e LEFT JOIN landed_threads l USING (email_id) WHERE e.thread_id IS NULL
), stepped AS (
    SELECT *, sender IS NULL OR bare IS NULL OR received IS NULL AS alone,
           lag(received) OVER (PARTITION BY sender, bare ORDER BY received NULLS LAST, email_id) AS before_at
    FROM lost WHERE landed_thread IS NULL
), marked AS (
    SELECT *, CASE WHEN alone OR before_at IS NULL OR received > before_at + INTERVAL 7 DAY THEN email_id END AS opener FROM stepped
), found AS (
    SELECT email_id, landed_thread AS thread_id, 'landed' AS source FROM lost WHERE landed_thread IS NOT NULL
    UNION ALL
    SELECT email_id,
           CASE WHEN alone THEN email_id
                ELSE last_value(opener IGNORE NULLS) OVER (PARTITION BY sender, bare ORDER BY received NULLS LAST, email_id) END,
           'grouped'
    FROM marked
), filled AS (
    SELECT e.* REPLACE (coalesce(e.thread_id, f.thread_id) AS thread_id) FROM next_emails e LEFT JOIN found f USING (email_id)
)
SELECT f.email_id, f.thread_id, f.source, t.response_time_seconds
FROM found f LEFT JOIN ({fresh_times('filled')}) t USING (thread_id)
"""
)

# The mail domains of one customer, made up like all data of the mailbox tables.
EXAMPLE_CUSTOMER = ["ventrix.example.com", "ventrix.example.net", "ventrix.example.org", "ventrix.test", "ventrix.example"]

# Rows per table and id that go when the example customer's mail is erased.
ERASED_ROWS_SQL = rf"""
WITH landed AS (
    SELECT id, lower(regexp_extract(regexp_replace("from".emailAddress.address, '\s+$', ''), '@([^@]+)$', 1)) IN {tuple(EXAMPLE_CUSTOMER)} AS own
    FROM mail_messages
), stored AS (
    SELECT email_id, lower(regexp_extract(regexp_replace(from_email, '\s+$', ''), '@([^@]+)$', 1)) IN {tuple(EXAMPLE_CUSTOMER)} AS own
    FROM email_store
), ids AS (SELECT id FROM landed WHERE own UNION SELECT email_id FROM stored WHERE own), removed AS (
    SELECT 'mail_messages' AS table_name, id FROM landed WHERE id IN (FROM ids WHERE id IS NOT NULL) OR (id IS NULL AND own)
    UNION ALL SELECT 'email_store', email_id FROM stored WHERE email_id IN (FROM ids WHERE id IS NOT NULL)
    UNION ALL SELECT 'triage_log', message_id FROM triage_log WHERE message_id IN (FROM ids WHERE id IS NOT NULL)
    UNION ALL SELECT 'domain_reviews', message_id FROM domain_reviews WHERE message_id IN (FROM ids WHERE id IS NOT NULL)
    UNION ALL SELECT 'model_outputs', message_id FROM model_outputs WHERE message_id IN (FROM ids WHERE id IS NOT NULL)
    UNION ALL SELECT 'response_store', thread_id FROM response_store
    WHERE lower(regexp_extract(regexp_replace(from_email, '\s+$', ''), '@([^@]+)$', 1)) IN {tuple(EXAMPLE_CUSTOMER)}
)
SELECT table_name, id, count(*) AS removed_rows FROM removed GROUP BY ALL
"""
