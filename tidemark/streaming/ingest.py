"""Incremental ingest: landed pages arrive as a stream of files.

The unit of work is a complete fetch, however its files are spread over triggers.  Each
loads its unseen accepted messages into the email table and refreshes the response times
of every thread its accepted rows name.  State lives in the tables, not in a state store,
because late mail of any age must be accepted (a watermark would drop it).

Several fetches may be loaded at once.  The result equals processing them one by one in
time order: every change of a response row is found for the fetch that makes it, without
replaying fetches, and appended to a change table for jobs that follow the response table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import history as hist
from tidemark.operators import landing as ld
from tidemark.operators.keys import keep_keys
from tidemark.operators.threads import HEAD_COLUMNS
from tidemark.plans.jobs import load_validated, refresh_report_totals, watched_folder_rows
from tidemark.schemas import LANDED
from tidemark.session import use_utc
from tidemark.sources.store import MailStore, stage_once, stream_run_name, stream_source_path
from tidemark.sources.tables import PAGE_TEXT, explode_pages
from tidemark.streaming.fetches import complete_fetches, held_fetch

KIND = "mail"


def refresh_touched(spark: SparkSession, store: MailStore, flat: DataFrame, new_rows: DataFrame, run_id: str) -> None:
    """Log and store the response rows that one load changes (see the module notes).

    What was stored before counts through the first messages of its threads alone.
    """
    touches = flat.select("thread_id", "fetched_at").distinct()
    earlier = store.read_thread_heads(spark).join(new_rows.select("email_id"), "email_id", "left_anti")
    messages = keep_keys(earlier, touches, "thread_id").unionByName(
        new_rows.select(*HEAD_COLUMNS, "fetched_at"), allowMissingColumns=True
    )
    feed = hist.response_feed(messages, store.read_responses(spark), touches)
    feed = stage_once(feed, f"{store.response_feed}/batch={run_id}")
    store.write_responses(hist.latest_changes(feed), run_id=run_id)


def load_fetches(
    validated: DataFrame, run_id: str, store: MailStore, refresh_responses: bool = True, keep_totals: bool = False
) -> None:
    """Load the landings of complete fetches and refresh what depends on them."""
    spark = validated.sparkSession
    _, new_rows = load_validated(spark, validated, store, run_id)
    if refresh_responses:
        refresh_touched(spark, store, ld.flatten_messages(validated), new_rows, run_id)
    if keep_totals:
        refresh_report_totals(spark, store)


def validated_landings(landed: DataFrame, rows: list[Row]) -> DataFrame:
    """Landings of the watched folders, checked; bodies are not loaded, so they are not kept."""
    return ld.validate(ld.read_message_pages(landed, rows)).drop("body")


def ingest_batch(batch: DataFrame, run_id: str, rows: list[Row], store: MailStore, **refresh: bool) -> None:
    """Take in one micro-batch of landings and load the fetches that it completes."""
    use_utc(batch.sparkSession)
    closed = complete_fetches(validated_landings(batch, rows), batch, store, KIND, run_id)
    if not closed.isEmpty():
        load_fetches(closed, run_id, store, **refresh)


def close_last_fetch(
    spark: SparkSession, store: MailStore, refresh_responses: bool = True, keep_totals: bool = False
) -> None:
    """Load the newest fetch, which the ingest stream holds back while more of it may come.

    Call it when the export of that fetch has ended and the stream is idle, for example
    at the end of a one-off run.
    """
    use_utc(spark)
    like = validated_landings(spark.createDataFrame([], LANDED), [Row(folder="", folder_id="", folder_rank=0)])
    held = held_fetch(store, like, KIND)
    if held is not None and not held[1].isEmpty():
        load_fetches(held[1], held[0], store, refresh_responses, keep_totals)
        store.write_snapshot(like.limit(0), store.open_fetch(KIND))


def start_mail_ingest(
    spark: SparkSession,
    landing_path: str,
    directory: DataFrame,
    watched: DataFrame,
    store: MailStore,
    checkpoint: str,
    refresh_responses: bool = True,
    available_now: bool = True,
    page_files: bool = False,
    keep_totals: bool = False,
) -> StreamingQuery:
    """Start the ingest stream over landing files.

    Landing files are Parquet with the landing schema, or, with
    ``page_files``, the mail service's JSON page documents under
    ``fetched_at=<ts>/folder_id=<id>/page_no=<n>/`` directories.

    The newest fetch is loaded once a newer one begins to arrive, or by
    ``close_last_fetch``.  ``keep_totals`` keeps the report's daily totals current too.

    Progress is kept in ``checkpoint``; a restart resumes after the last
    committed batch, and a batch retried after a failure finds its staged
    change set and publishes only what is missing.
    """
    use_utc(spark)
    rows = watched_folder_rows(directory, watched)
    if page_files:
        reader = spark.readStream.schema(PAGE_TEXT).option("wholetext", "true")
    else:
        reader = spark.readStream.schema(LANDED)
    if page_files:
        stream = explode_pages(reader.text(landing_path))
    else:
        stream = reader.parquet(stream_source_path(spark, landing_path))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = stream_run_name(spark, checkpoint, batch_id)
        ingest_batch(batch, run_id, rows, store, refresh_responses=refresh_responses, keep_totals=keep_totals)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
