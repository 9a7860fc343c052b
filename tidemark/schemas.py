"""Table schemas, triage labels and defaults."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENDER = StructType(
    [
        StructField(
            "emailAddress",
            StructType(
                [
                    StructField("name", StringType()),
                    StructField("address", StringType()),
                ]
            ),
        )
    ]
)

BODY = StructType(
    [
        StructField("contentType", StringType()),
        StructField("content", StringType()),
    ]
)

# One row per landed message: a page slot of one daily fetch of one folder.
LANDED = StructType(
    [
        StructField("folder_id", StringType()),
        StructField("page_no", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("id", StringType()),
        StructField("conversationId", StringType()),
        StructField("internetMessageId", StringType()),
        StructField("subject", StringType()),
        StructField("receivedDateTime", StringType()),
        StructField("isRead", BooleanType()),
        StructField("from", SENDER),
        StructField("body", BODY),
    ]
)

# The stored email table, one row per email_id.
EMAIL = StructType(
    [
        StructField("email_id", StringType()),
        StructField("thread_id", StringType()),
        StructField("from_name", StringType()),
        StructField("from_email", StringType()),
        StructField("subject", StringType()),
        StructField("received_date", DateType()),
        StructField("received_time", StringType()),
        StructField("full_received_datetime", TimestampType()),
        StructField("folder", StringType()),
    ]
)
EMAIL_COLUMNS = [f.name for f in EMAIL.fields]

# The stored response table, one row per thread_id.
RESPONSE = StructType(
    [
        StructField("thread_id", StringType()),
        StructField("from_email", StringType()),
        StructField("folder", StringType()),
        StructField("response_time_seconds", DoubleType()),
    ]
)
RESPONSE_COLUMNS = [f.name for f in RESPONSE.fields]

# Stored triage decisions: what was decided and what was (or will be) sent.
DECISION = StructType(
    [
        StructField("id", StringType()),
        StructField("from", StringType()),
        StructField("subject", StringType()),
        StructField("domain", StringType()),
        StructField("entity_id", StringType()),
        StructField("sheet_row_no", LongType()),
        StructField("action", StringType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
        StructField("reply", StringType()),
        StructField("decided_at", TimestampType()),
    ]
)
DECISION_COLUMNS = ["id", "from", "subject", "domain", "entity_id", "sheet_row_no", "action", "reason"]

OUTBOX = StructType(
    [
        StructField("id", StringType()),
        StructField("to_address", StringType()),
        StructField("subject", StringType()),
        StructField("content_type", StringType()),
        StructField("content", StringType()),
    ]
)

FOLDER_MAP = StructType(
    [
        StructField("folder", StringType()),
        StructField("folder_id", StringType()),
        StructField("folder_rank", IntegerType()),
    ]
)

# The five support domains a message can be labelled with.
DOMAIN_LABELS = ["Track and Trace", "Vessel Schedule", "Customs", "Invoice", "Other"]

# Domains answered automatically unless configured otherwise.
DEFAULT_ALLOWED_DOMAINS = ["Track and Trace", "Vessel Schedule"]

# Length of the report's default date window, ending at the latest stored date.
REPORT_WINDOW_DAYS = 14

# Folder names watched when none are configured.
DEFAULT_WATCHED = ["Inbox"]
