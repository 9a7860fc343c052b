"""Reads of the mailbox tables.

Tables are Parquet, one folder or file per table name under a tables folder.
Reads keep the planner free to prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.schemas import BODY, EMAIL, EMAIL_COLUMNS, LANDED, RESPONSE, SENDER


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed mailbox messages (one row per fetched page slot) with the landing schema."""
    return spark.read.schema(LANDED).parquet(path)


# A page document as text plus the partition directories it lives under:
# fetched_at=<ts>/folder_id=<id>/page_no=<n>/page.json
PAGE_TEXT = StructType(
    [
        StructField("value", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("folder_id", StringType()),
        StructField("page_no", IntegerType()),
    ]
)

SENDER_TYPE = "struct<emailAddress:struct<name:string,address:string>>"
BODY_TYPE = "struct<contentType:string,content:string>"


def explode_pages(pages: DataFrame) -> DataFrame:
    """Page documents (text) to landings: one row per message with its position on the page.

    Pages are parsed as Variant, which keeps an absent field apart from a
    JSON ``null``: an absent ``subject`` becomes ``''`` while an explicit
    null stays NULL.  A page that is not valid JSON yields no rows.
    """
    doc = F.try_parse_json(F.col("value"))
    exploded = pages.select(
        "folder_id",
        "page_no",
        "fetched_at",
        F.posexplode(F.try_variant_get(doc, "$.value", "array<variant>")).alias("pos", "m"),
    )
    m = F.col("m")
    subject = F.try_variant_get(m, "$.subject", "variant")
    return exploded.select(
        "folder_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        F.try_variant_get(m, "$.id", "string").alias("id"),
        F.try_variant_get(m, "$.conversationId", "string").alias("conversationId"),
        F.try_variant_get(m, "$.internetMessageId", "string").alias("internetMessageId"),
        F.when(subject.isNull(), F.lit(""))
        .when(F.is_variant_null(subject), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(m, "$.subject", "string"))
        .alias("subject"),
        F.try_variant_get(m, "$.receivedDateTime", "string").alias("receivedDateTime"),
        F.try_variant_get(m, "$.isRead", "boolean").alias("isRead"),
        F.try_variant_get(m, "$.from", SENDER_TYPE).alias("from"),
        F.try_variant_get(m, "$.body", BODY_TYPE).alias("body"),
    )


def read_message_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read mailbox page documents as exported by the mail service.

    Each file holds one JSON page ``{"value": [message, ...], "@odata.nextLink": ...}``
    under ``fetched_at=<ts>/folder_id=<id>/page_no=<n>/``.  The result has the
    landing schema, with ``pos`` the position on the page.
    """
    return explode_pages(spark.read.option("wholetext", "true").schema(PAGE_TEXT).text(path))


def scan_emails(emails: DataFrame, folder: str | None = None) -> DataFrame:
    """The stored email table, optionally one folder by exact name.

    ``None`` and ``''`` both mean every folder; otherwise the name must match
    exactly, case and white space included, so the filter reaches the scan.
    """
    out = emails.select(*EMAIL_COLUMNS)
    if folder is None or folder == "":
        return out
    return out.where(F.col("folder") == F.lit(folder))


def scan_responses(responses: DataFrame) -> DataFrame:
    """The stored response table with response times as doubles."""
    return responses.select(
        "thread_id",
        "from_email",
        "folder",
        F.col("response_time_seconds").cast("double").alias("response_time_seconds"),
    )


def read_reference_sheet(sheet: DataFrame) -> DataFrame:
    """The shipment reference sheet as ordered records with string values.

    ``row_no`` keeps the sheet's row order; every other column, ``ID`` included,
    is text so that all-digit IDs are never turned into numbers.
    """
    return sheet.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in sheet.columns if c != "row_no"],
    )


def read_sheet_csv(
    spark: SparkSession, path: str, first_row_no: int = 1, multi_line: bool = True
) -> DataFrame:
    """Read a spreadsheet exported as CSV: header row for names, every value as text.

    ``row_no`` numbers the data rows consecutively in file order, starting at
    ``first_row_no``.  ``monotonically_increasing_id`` holds the input split
    in its upper bits and the row's index inside the split in its lower 33
    bits; adding the row counts of the earlier splits (one small aggregate,
    one row per split) gives the global position without moving any row.
    IDs are never parsed as numbers.  ``multi_line`` allows quoted values
    with line breaks (each file is then read whole); without it large files
    are split across tasks.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    names = raw.columns
    tagged = raw.select(
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
        *[F.col(f"`{c}`") for c in names],
    )
    counts = sorted((r._split, r.n) for r in tagged.groupBy("_split").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], first_row_no
    for split, n in counts:
        offsets.append((split, running))
        running += n
    starts = spark.createDataFrame(offsets, "_split int, _start bigint")
    index_in_split = F.col("_mid") - F.shiftleft(F.col("_split").cast("bigint"), 33)
    return tagged.join(F.broadcast(starts), "_split").select(
        (F.col("_start") + index_in_split).alias("row_no"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in names],
    )


__all__ = [
    "BODY",
    "EMAIL",
    "RESPONSE",
    "SENDER",
    "read_landed",
    "read_message_page_files",
    "read_reference_sheet",
    "read_sheet_csv",
    "read_table",
    "scan_emails",
    "scan_responses",
    "table_path",
]
