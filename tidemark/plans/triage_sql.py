"""Reference SQL (DuckDB dialect) stating what the mailbox-state and triage queries return."""

UNREAD_CTES = r"""
WITH root AS (
    SELECT arg_min(id, position) AS root_id FROM mail_folders WHERE is_root
),
latest AS (
    SELECT id, max(fetched_at) AS last_fetched FROM mail_messages WHERE id IS NOT NULL GROUP BY id
),
unread_raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.*, row_number() OVER (PARTITION BY m.id ORDER BY m.page_no, m.pos) AS rn
        FROM mail_messages m JOIN latest l ON m.id = l.id AND m.fetched_at = l.last_fetched
        WHERE m.folder_id = (SELECT root_id FROM root) AND m.isRead = false)
    WHERE rn = 1
),
unread AS (
    SELECT id, "from".emailAddress.address AS "from", subject, body.content AS body,
           body.contentType AS contentType
    FROM unread_raw
),
sheet_index AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT upper(ID) AS id_key, *, row_number() OVER (PARTITION BY upper(ID) ORDER BY row_no) AS rn
        FROM shipment_sheet WHERE ID IS NOT NULL AND ID <> '')
    WHERE rn = 1
),
labelled AS (
    SELECT *,
           CASE WHEN contains(lower(body), 'track') OR contains(lower(body), 'container') THEN 'Track and Trace'
                WHEN contains(lower(body), 'vessel') OR contains(lower(body), 'schedule') THEN 'Vessel Schedule'
                WHEN contains(lower(body), 'customs') THEN 'Customs'
                WHEN contains(lower(body), 'invoice') THEN 'Invoice'
                ELSE 'Other' END AS domain,
           coalesce(
               nullif(regexp_extract(body, '(?:^|[^A-Za-z0-9])([A-Za-z]{3,4}[0-9]{3,7})(?:[^A-Za-z0-9]|$)', 1), ''),
               nullif(regexp_extract(body, '(?:^|[^A-Za-z0-9])([A-Z]{3,} [0-9]{1,4})(?:[^A-Za-z0-9]|$)', 1), '')
           ) AS pattern_entity
    FROM unread
),
decided AS (
    SELECT l.id, l."from", l.subject, l.body, l.domain,
           CASE WHEN l.domain IN ('Track and Trace', 'Vessel Schedule') THEN l.pattern_entity END AS entity_id,
           s.row_no AS matched_row_no,
           'Latest details - ' || concat_ws('; ', 'ID: ' || coalesce(s.ID, ''), 'eta: ' || coalesce(s.eta, ''),
               'last_update: ' || coalesce(s.last_update, ''), 'notes: ' || coalesce(s.notes, ''),
               'port: ' || coalesce(s.port, ''), 'status: ' || coalesce(s.status, ''),
               'vessel: ' || coalesce(s.vessel, '')) AS template_reply
    FROM labelled l
    LEFT JOIN sheet_index s
      ON l.domain IN ('Track and Trace', 'Vessel Schedule') AND upper(l.pattern_entity) = s.id_key
),
decisions AS (
    SELECT id, "from", subject, body, domain, entity_id,
           CASE WHEN domain IN ('Track and Trace', 'Vessel Schedule') AND entity_id IS NOT NULL
                     AND matched_row_no IS NOT NULL THEN matched_row_no END AS sheet_row_no,
           CASE WHEN domain NOT IN ('Track and Trace', 'Vessel Schedule') THEN 'forwarded'
                WHEN entity_id IS NULL THEN 'forwarded'
                WHEN matched_row_no IS NULL THEN 'forwarded'
                ELSE 'automated' END AS action,
           CASE WHEN domain NOT IN ('Track and Trace', 'Vessel Schedule') THEN 'domain_not_allowed'
                WHEN entity_id IS NULL THEN 'no_entity'
                WHEN matched_row_no IS NULL THEN 'not_found'
                ELSE 'matched' END AS reason,
           template_reply
    FROM decided
),
new_decisions AS (
    SELECT * FROM decisions d WHERE NOT EXISTS (SELECT 1 FROM triage_log t WHERE t.message_id = d.id)
),
outbox AS (
    SELECT id,
           CASE WHEN action = 'automated' THEN "from" ELSE 'agent.desk@support.harbourline.example' END AS to_address,
           CASE WHEN action = 'automated' THEN 'Re: ' || coalesce(subject, '')
                ELSE 'FWD: ' || coalesce(subject, '') END AS subject,
           'Text' AS content_type,
           CASE WHEN action = 'automated' THEN template_reply ELSE body END AS content
    FROM new_decisions
),
flags AS (
    SELECT l.id, l.last_fetched AS last_fetched_at, bool_or(m.isRead) AS is_read
    FROM latest l JOIN mail_messages m ON m.id = l.id AND m.fetched_at = l.last_fetched
    GROUP BY l.id, l.last_fetched
)
"""

DECISION_COLS = 'id, "from", subject, domain, entity_id, sheet_row_no, action, reason'

LATEST_MESSAGE_STATE_SQL = """
WITH root AS (SELECT arg_min(id, position) AS root_id FROM mail_folders WHERE is_root),
latest AS (
    SELECT id, count(*) AS landings, max(fetched_at) AS last_fetched_at FROM mail_messages
    WHERE id IS NOT NULL GROUP BY id
)
SELECT l.id, l.landings, l.last_fetched_at,
       bool_or(m.isRead) AS is_read,
       bool_or(m.folder_id = (SELECT root_id FROM root)) AS in_inbox
FROM latest l JOIN mail_messages m ON m.id = l.id AND m.fetched_at = l.last_fetched_at
GROUP BY l.id, l.landings, l.last_fetched_at
"""

BACKLOG_UNREAD_BY_FOLDER_SQL = """
WITH latest AS (
    SELECT id, max(fetched_at) AS last_fetched FROM mail_messages WHERE id IS NOT NULL GROUP BY id
), unread AS (
    SELECT m.* FROM mail_messages m JOIN latest l ON m.id = l.id AND m.fetched_at = l.last_fetched
    WHERE m.isRead = false
)
SELECT u.folder_id, any_value(f.displayName) AS display_name, count(DISTINCT u.id) AS unread_messages,
       min(u.receivedDateTime) AS oldest_received_text
FROM unread u LEFT JOIN mail_folders f ON f.id = u.folder_id GROUP BY u.folder_id
"""

SCAN_UNREAD_SQL = UNREAD_CTES + 'SELECT id, conversationId, subject, receivedDateTime, fetched_at, "from", body FROM unread_raw'

PROJECT_TRIAGE_INPUT_SQL = UNREAD_CTES + "SELECT * FROM unread"

CLASSIFY_DOMAIN_RULES_SQL = UNREAD_CTES + "SELECT id, domain FROM labelled"

EXTRACT_ENTITY_RULES_SQL = UNREAD_CTES + "SELECT id, pattern_entity AS entity_id FROM labelled"

READ_REFERENCE_SHEET_SQL = (
    "SELECT CAST(row_no AS BIGINT) AS row_no, CAST(ID AS VARCHAR) AS ID, status, eta, port, vessel, "
    "last_update, notes FROM shipment_sheet"
)

SHEET_LOOKUP_INDEX_SQL = (
    UNREAD_CTES + "SELECT id_key, row_no, ID, status, eta, port, vessel, last_update, notes FROM sheet_index"
)

SHEET_DUPLICATE_IDS_SQL = """
SELECT upper(ID) AS id_key, count(*) AS rows, min(row_no) AS first_row_no, count(DISTINCT ID) AS spellings
FROM shipment_sheet WHERE ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LOOKUP_ENTITIES_SQL = (
    UNREAD_CTES
    + """
SELECT l.id, l.pattern_entity AS entity_id, s.row_no AS sheet_row_no
FROM labelled l LEFT JOIN sheet_index s ON upper(l.pattern_entity) = s.id_key
WHERE l.pattern_entity IS NOT NULL
"""
)

GENERATE_REPLY_TEMPLATE_SQL = (
    UNREAD_CTES
    + """
SELECT l.id, s.row_no AS sheet_row_no,
       'Latest details - ' || concat_ws('; ', 'ID: ' || coalesce(s.ID, ''), 'eta: ' || coalesce(s.eta, ''),
           'last_update: ' || coalesce(s.last_update, ''), 'notes: ' || coalesce(s.notes, ''),
           'port: ' || coalesce(s.port, ''), 'status: ' || coalesce(s.status, ''),
           'vessel: ' || coalesce(s.vessel, '')) AS reply
FROM labelled l JOIN sheet_index s ON upper(l.pattern_entity) = s.id_key
"""
)

ROUTE_MESSAGES_SQL = UNREAD_CTES + f"SELECT {DECISION_COLS} FROM decisions"

NEW_DECISIONS_SQL = UNREAD_CTES + f"SELECT {DECISION_COLS} FROM new_decisions"

BUILD_OUTBOX_SQL = UNREAD_CTES + "SELECT * FROM outbox"

MARK_READ_SQL = (
    UNREAD_CTES
    + """
SELECT f.id, CASE WHEN f.id IN (SELECT id FROM decisions UNION SELECT message_id FROM triage_log)
                  THEN true ELSE f.is_read END AS is_read
FROM flags f
"""
)

AUTOMATION_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE action = 'automated') AS automated,
       count(*) FILTER (WHERE action = 'forwarded') AS forwarded
FROM triage_log
"""

DOMAIN_BREAKDOWN_SQL = "SELECT domain, count(*) AS email_count FROM triage_log GROUP BY domain"

AUTOMATION_RATE_BY_DAY_SQL = """
SELECT CAST(decided_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE action = 'automated') AS automated,
       count(*) FILTER (WHERE action = 'forwarded') AS forwarded,
       CASE WHEN count(*) FILTER (WHERE action IN ('automated', 'forwarded')) > 0
            THEN CAST(count(*) FILTER (WHERE action = 'automated') AS DOUBLE)
                 / count(*) FILTER (WHERE action IN ('automated', 'forwarded')) * 100 END AS automation_rate_pct
FROM triage_log GROUP BY 1
"""

REASON_BREAKDOWN_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', CAST(decided_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start, reason,
       count(*) AS decisions, count(DISTINCT message_id) AS messages
FROM triage_log GROUP BY 1, 2
"""

REPEAT_DECISIONS_SQL = """
SELECT message_id, count(*) AS decisions, min(decided_at) AS first_decided_at, max(decided_at) AS last_decided_at,
       count(DISTINCT action) AS actions, count(*) - 1 AS extra_sends
FROM triage_log GROUP BY message_id HAVING count(*) >= 2
"""

DECIDED_STILL_UNREAD_SQL = (
    UNREAD_CTES
    + """
SELECT t.message_id, max(t.decided_at) AS last_decided_at, any_value(f.last_fetched_at) AS last_fetched_at,
       count(*) AS decisions
FROM triage_log t JOIN flags f ON f.id = t.message_id
WHERE f.is_read = false GROUP BY t.message_id
"""
)

SHEET_COVERAGE_BY_DOMAIN_SQL = (
    UNREAD_CTES
    + """
SELECT domain, count(*) AS messages, count(entity_id) AS with_entity,
       count(*) FILTER (WHERE reason = 'matched') AS matched,
       CAST(count(*) FILTER (WHERE reason = 'matched') AS DOUBLE) / count(*) * 100 AS match_rate_pct
FROM decisions GROUP BY domain
"""
)

ENTITY_MENTIONS_TOP_SQL = r"""
WITH firsts AS (
    SELECT id, body.content AS body FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, folder_id, page_no, pos) AS rn
        FROM mail_messages WHERE id IS NOT NULL) WHERE rn = 1
), entities AS (
    SELECT id, upper(coalesce(
               nullif(regexp_extract(body, '(?:^|[^A-Za-z0-9])([A-Za-z]{3,4}[0-9]{3,7})(?:[^A-Za-z0-9]|$)', 1), ''),
               nullif(regexp_extract(body, '(?:^|[^A-Za-z0-9])([A-Z]{3,} [0-9]{1,4})(?:[^A-Za-z0-9]|$)', 1), '')
           )) AS entity
    FROM firsts
), counts AS (
    SELECT entity, count(*) AS messages FROM entities WHERE entity IS NOT NULL GROUP BY entity
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY messages DESC, entity) AS INTEGER) AS rank, entity, messages
    FROM counts ORDER BY messages DESC, entity LIMIT 20
)
SELECT rank, entity, messages,
       EXISTS (SELECT 1 FROM shipment_sheet s WHERE upper(s.ID) = top.entity) AS in_sheet
FROM top
"""

SCAN_UNREAD_CAPPED_SQL = r"""
WITH root AS (
    SELECT arg_min(id, position) AS root_id FROM mail_folders WHERE is_root
),
latest AS (
    SELECT id, max(fetched_at) AS last_fetched FROM mail_messages WHERE id IS NOT NULL GROUP BY id
),
unread_raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.*, row_number() OVER (PARTITION BY m.id ORDER BY m.page_no, m.pos) AS rn
        FROM mail_messages m JOIN latest l ON m.id = l.id AND m.fetched_at = l.last_fetched
        WHERE m.folder_id = (SELECT root_id FROM root) AND m.isRead = false)
    WHERE rn = 1
),
ranked AS (
    SELECT *,
           CASE WHEN regexp_matches(receivedDateTime,
                    '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
           THEN (try_cast(replace(substr(receivedDateTime, 1, 19), 'T', ' ') AS TIMESTAMP)
                 + to_microseconds(CAST(rpad(substr(regexp_extract(receivedDateTime, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT))
                 - to_seconds(CASE WHEN receivedDateTime LIKE '%Z' THEN 0
                                   ELSE (CASE WHEN substr(receivedDateTime, -6, 1) = '-' THEN -1 ELSE 1 END)
                                        * (CAST(substr(receivedDateTime, -5, 2) AS BIGINT) * 3600
                                           + CAST(substr(receivedDateTime, -2, 2) AS BIGINT) * 60)
                              END))
           END AS inst
    FROM unread_raw
)
SELECT CAST(row_number() OVER (ORDER BY inst DESC NULLS LAST, id) AS INTEGER) AS rank, id, receivedDateTime,
       subject, "from".emailAddress.address AS "from"
FROM ranked ORDER BY inst DESC NULLS LAST, id LIMIT 10
"""

# Continuous triage decides each id once, from its first unread Inbox landing.
FIRST_CANDIDATE_CTES = UNREAD_CTES.replace(
    """unread_raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.*, row_number() OVER (PARTITION BY m.id ORDER BY m.page_no, m.pos) AS rn
        FROM mail_messages m JOIN latest l ON m.id = l.id AND m.fetched_at = l.last_fetched
        WHERE m.folder_id = (SELECT root_id FROM root) AND m.isRead = false)
    WHERE rn = 1
),
""",
    """unread_raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.*, row_number() OVER (PARTITION BY m.id ORDER BY m.fetched_at, m.page_no, m.pos) AS rn
        FROM mail_messages m
        WHERE m.id IS NOT NULL AND m.folder_id = (SELECT root_id FROM root) AND m.isRead = false)
    WHERE rn = 1
),
""",
)

STREAM_DECISIONS_SQL = FIRST_CANDIDATE_CTES + f"SELECT {DECISION_COLS} FROM new_decisions"

DOMAIN_ACTION_COUNTS_SQL = (
    "SELECT domain, action, count(*) AS email_count FROM triage_log GROUP BY domain, action"
)

_RANKED_UNREAD = SCAN_UNREAD_CAPPED_SQL[: SCAN_UNREAD_CAPPED_SQL.index("\nSELECT CAST(row_number()")]

UNREAD_AGE_BUCKETS_SQL = (
    _RANKED_UNREAD
    + """
, aged AS (
    SELECT receivedDateTime,
           (epoch_us((SELECT max(fetched_at) FROM mail_messages)) - epoch_us(inst)) / 86400e6 AS age
    FROM ranked
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 1 THEN 'under_1d' WHEN age < 3 THEN '1d_to_3d'
            WHEN age < 7 THEN '3d_to_7d' ELSE '7d_or_more' END AS age_bucket,
       count(*) AS messages, min(receivedDateTime) AS oldest_received_text
FROM aged GROUP BY 1
"""
)

OUTBOX_PAYLOADS_SQL = (
    UNREAD_CTES
    + """
SELECT id,
       CAST(json_object('message', json_object(
           'subject', subject,
           'body', json_object('contentType', content_type, 'content', content),
           'toRecipients', json_array(json_object('emailAddress', json_object('address', to_address)))
       )) AS VARCHAR) AS payload
FROM outbox
"""
)

TRIAGE_DASHBOARD_SQL = (
    UNREAD_CTES
    + """
SELECT domain, domain IN ('Track and Trace', 'Vessel Schedule') AS allowed,
       count(*) FILTER (WHERE action = 'automated') AS automated,
       count(*) FILTER (WHERE action = 'forwarded') AS forwarded, count(*) AS email_count
FROM (SELECT domain, action FROM triage_log UNION ALL SELECT domain, action FROM new_decisions) GROUP BY domain
"""
)

REPLY_DRAFTS_SQL = (
    UNREAD_CTES
    + """
SELECT sheet_row_no, any_value(template_reply) AS reply, count(*) AS messages
FROM new_decisions WHERE action = 'automated' GROUP BY sheet_row_no
"""
)

# The rules of UNREAD_CTES over the first landings of logged messages, with customs mail answered too.
REPLAY_DECISIONS_SQL = (
    UNREAD_CTES.replace(
        """unread AS (
    SELECT id,""",
        """first_logged AS (
    SELECT * FROM mail_messages m WHERE id IN (SELECT message_id FROM triage_log)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, folder_id, page_no, pos) = 1
),
unread AS (
    SELECT id,""",
    )
    .replace("FROM unread_raw\n)", "FROM first_logged\n)")
    .replace("'Vessel Schedule')", "'Vessel Schedule', 'Customs')")
    + """
SELECT d.id AS message_id, t.action AS logged_action, t.reason AS logged_reason, d.domain, d.entity_id,
       d.sheet_row_no, d.action, d.reason
FROM decisions d
JOIN (SELECT * FROM triage_log
      QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY decided_at DESC, log_id DESC) = 1) t
  ON t.message_id = d.id
"""
)

FORWARDED_FOLLOW_UP_SQL = r"""
WITH parsed AS (
    SELECT id, conversationId, fetched_at, folder_id, page_no, pos,
           CASE WHEN regexp_matches(receivedDateTime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
           THEN try_cast(regexp_replace(receivedDateTime, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS inst
    FROM mail_messages WHERE id IS NOT NULL
),
forwarded AS (
    SELECT message_id, min(decided_at) AS forwarded_at FROM triage_log WHERE action = 'forwarded' GROUP BY message_id
),
placed AS (
    SELECT f.*, p.conversationId AS thread_id
    FROM forwarded f
    LEFT JOIN (SELECT * FROM parsed
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, folder_id, page_no, pos) = 1) p
      ON p.id = f.message_id
)
SELECT message_id, any_value(thread_id) AS thread_id, any_value(forwarded_at) AS forwarded_at, min(p.inst) AS next_received_at,
       (epoch_us(min(p.inst)) - epoch_us(any_value(forwarded_at))) / 1e6 AS wait_seconds
FROM placed f
LEFT JOIN parsed p ON p.conversationId = f.thread_id AND p.id <> f.message_id AND p.inst > f.forwarded_at
GROUP BY message_id
"""

# The latest text that a language model returned per message and task, cleaned.
MODEL_TEXT_CTES = r"""
texts AS (
    SELECT message_id, task,
           regexp_replace(arg_max(output, (returned_at, output_id)), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS text
    FROM model_outputs WHERE output IS NOT NULL GROUP BY ALL
), answers AS (
    SELECT message_id,
           max(CASE WHEN task = 'domain' THEN CASE WHEN text IN ('Track and Trace', 'Vessel Schedule', 'Customs', 'Invoice')
                                                   THEN text ELSE 'Other' END END) AS domain,
           bool_or(task = 'entity') AS entity_known,
           max(CASE WHEN task = 'entity' AND text <> '' AND upper(text) <> 'NONE' THEN text END) AS entity_id
    FROM texts GROUP BY message_id
)
"""

TRIAGE_FROM_MODEL_OUTPUTS_SQL = (
    UNREAD_CTES
    + ", "
    + MODEL_TEXT_CTES
    + """
, asked AS (
    SELECT u.id, u."from", u.subject, a.domain, a.domain IN ('Track and Trace', 'Vessel Schedule') AS allowed, a.entity_id,
           CASE WHEN a.domain IS NULL THEN 'domain'
                WHEN a.domain IN ('Track and Trace', 'Vessel Schedule') AND NOT coalesce(a.entity_known, false) THEN 'entity' END AS ask
    FROM unread u LEFT JOIN answers a ON a.message_id = u.id
    WHERE u.id NOT IN (SELECT message_id FROM triage_log)
)
SELECT a.id, a."from", a.subject, a.domain,
       CASE WHEN a.allowed AND ask IS NULL THEN a.entity_id END AS entity_id,
       CASE WHEN a.allowed AND ask IS NULL THEN s.row_no END AS sheet_row_no,
       CASE WHEN ask IS NOT NULL THEN NULL WHEN a.allowed AND s.row_no IS NOT NULL THEN 'automated' ELSE 'forwarded' END AS action,
       CASE WHEN ask IS NOT NULL THEN NULL WHEN NOT a.allowed THEN 'domain_not_allowed' WHEN a.entity_id IS NULL THEN 'no_entity'
            WHEN s.row_no IS NULL THEN 'not_found' ELSE 'matched' END AS reason,
       a.ask
FROM asked a LEFT JOIN sheet_index s ON upper(a.entity_id) = s.id_key
"""
)

SUGGEST_SHEET_ROWS_SQL = (
    "WITH "
    + MODEL_TEXT_CTES
    + """
, missing AS (
    SELECT message_id, entity_id, upper(entity_id) AS entity FROM answers
    WHERE entity_id IS NOT NULL AND upper(entity_id) NOT IN (SELECT upper(ID) FROM shipment_sheet WHERE ID IS NOT NULL)
), near AS (
    SELECT e.entity, count(DISTINCT upper(s.ID)) AS candidates, min(s.row_no) AS row_no, arg_min(s.ID, s.row_no) AS id
    FROM (SELECT DISTINCT entity FROM missing) e JOIN shipment_sheet s
      ON abs(length(s.ID) - length(e.entity)) <= 1 AND damerau_levenshtein(upper(s.ID), e.entity) = 1
    GROUP BY e.entity
)
SELECT m.message_id, m.entity_id, coalesce(n.candidates, 0) AS candidates, n.row_no AS suggested_row_no, n.id AS suggested_id
FROM missing m LEFT JOIN near n USING (entity)
"""
)

UPDATE_NOTICES_SQL = r"""
WITH sheet AS (
    SELECT row_no,
           CASE WHEN regexp_full_match(last_update, '\d{4}-\d\d-\d\d \d\d:\d\d')
           THEN try_strptime(last_update, '%Y-%m-%d %H:%M') END::TIMESTAMPTZ AS updated_at,
           'Latest details - ' || concat_ws('; ', 'ID: ' || coalesce(ID, ''), 'eta: ' || coalesce(eta, ''),
               'last_update: ' || coalesce(last_update, ''), 'notes: ' || coalesce(notes, ''), 'port: ' || coalesce(port, ''),
               'status: ' || coalesce(status, ''), 'vessel: ' || coalesce(vessel, '')) AS content
    FROM shipment_sheet
), senders AS (
    SELECT id, lower("from".emailAddress.address) AS address FROM mail_messages WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, folder_id, page_no, pos) = 1
)
SELECT address AS to_address, sheet_row_no, max(decided_at) AS answered_at, any_value(updated_at) AS updated_at,
       count(DISTINCT message_id) AS messages, any_value(content) AS content
FROM triage_log t JOIN sheet s ON s.row_no = t.sheet_row_no JOIN senders m ON m.id = t.message_id
WHERE action = 'automated' AND address <> ''
GROUP BY address, sheet_row_no HAVING max(decided_at) < any_value(updated_at)
"""
