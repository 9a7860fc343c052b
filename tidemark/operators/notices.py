"""Notices to customers whose answer has been overtaken by a newer sheet row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import reply_from_sheet_row
from tidemark.operators.keys import keep_keys
from tidemark.operators.mailbox import first_landings_of
from tidemark.operators.triage import AUTOMATED


def update_notices(log: DataFrame, landed: DataFrame, sheet: DataFrame) -> DataFrame:
    """One row per customer and sheet row that was updated after the customer's latest answer from it.

    The customer is the sender of a message's first landing, lower-cased; answers to
    unknown senders are left out.  ``last_update`` counts only as ``YYYY-MM-DD HH:MM``.
    Answers are reduced to one row per message before landings are read, so repeated
    decisions and landings add nothing.
    """
    written = F.when(F.col("last_update").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"), F.col("last_update"))
    rows = sheet.select(
        F.col("row_no").cast("bigint").alias("sheet_row_no"),
        F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH:mm")).alias("updated_at"),
        reply_from_sheet_row(F.struct("*"), [c for c in sheet.columns if c != "row_no"]).alias("content"),
    ).where(F.col("updated_at").isNotNull())
    answers = (
        keep_keys(log.where(F.col("action") == AUTOMATED), rows, "sheet_row_no")
        .groupBy(F.col("message_id").alias("id"), "sheet_row_no")
        .agg(F.max("decided_at").alias("answered_at"))
    )
    customers = first_landings_of(landed, answers).select("id", F.lower("from.emailAddress.address").alias("to_address"))
    latest = (
        answers.join(customers.where(F.col("to_address") != ""), "id")
        .groupBy("to_address", "sheet_row_no")
        .agg(F.max("answered_at").alias("answered_at"), F.count(F.lit(1)).alias("messages"))
    )
    return (
        latest.join(rows, "sheet_row_no")
        .where(F.col("updated_at") > F.col("answered_at"))
        .select("to_address", "sheet_row_no", "answered_at", "updated_at", "messages", "content")
    )
