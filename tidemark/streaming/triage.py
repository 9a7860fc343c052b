"""Continuous triage and running triage counters as Structured Streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators import mailbox as mb
from tidemark.operators import triage as tr
from tidemark.operators.folders import root_folder_id
from tidemark.operators.model import Model
from tidemark.plans.jobs import decide, mark_handled_read, publish_decisions, queue_outbox
from tidemark.schemas import DEFAULT_ALLOWED_DOMAINS, LANDED
from tidemark.session import use_utc
from tidemark.sources.store import MailStore, stream_run_name, stream_source_path
from tidemark.sources.tables import read_reference_sheet
from tidemark.streaming.fetches import complete_fetches, held_fetch

KIND = "triage"


def triage_batch(
    batch: DataFrame,
    run_id: str,
    root_id: str,
    sheet_path: str,
    log: DataFrame,
    store: MailStore,
    forward_to: str,
    allowed_domains: Sequence[str],
    model: Model | None,
) -> None:
    """Decide the batch's new unread Inbox landings once, store, then queue mail and flags.

    The sheet is read again for every batch, so edits to it take effect at
    the next batch.  Decisions are staged under the batch's run name before anything
    is sent; a retried batch reuses them.
    """
    spark = batch.sparkSession
    use_utc(spark)
    candidates = mb.project_triage_input(tr.first_candidate_landings(batch, root_id))
    decided = log.select(F.col("message_id").alias("id")).unionByName(store.read_decisions(spark).select("id"))
    todo = tr.not_yet_decided(candidates, decided)
    sheet = read_reference_sheet(spark.read.parquet(sheet_path))
    staged = decide(todo, sheet, allowed_domains, model, store, run_id)
    publish_decisions(spark, staged, store)
    queue_outbox(spark, staged, store, forward_to)
    mark_handled_read(spark, batch, staged.select("id"), store, run_id)


def triage_landings(landed: DataFrame, root_id: str) -> DataFrame:
    """Landings with the bodies of triage candidates only; the others just tell read flags."""
    return landed.withColumn("body", F.when(tr.is_candidate(root_id), F.col("body")))


def close_last_triage_fetch(
    spark: SparkSession,
    directory: DataFrame,
    sheet_path: str,
    log: DataFrame,
    store: MailStore,
    forward_to: str,
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS,
    model: Model | None = None,
) -> None:
    """Decide the newest fetch, which the triage stream holds back while more of it may come."""
    like = spark.createDataFrame([], LANDED)
    held = held_fetch(store, like, KIND)
    if held is not None and not held[1].isEmpty():
        triage_batch(held[1], held[0], root_folder_id(directory), sheet_path, log, store, forward_to, allowed_domains, model)
        store.write_snapshot(like, store.open_fetch(KIND))


def start_triage_stream(
    spark: SparkSession,
    landing_path: str,
    directory: DataFrame,
    sheet_path: str,
    log: DataFrame,
    store: MailStore,
    checkpoint: str,
    forward_to: str,
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS,
    model: Model | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start continuous triage over landing files; progress is kept in ``checkpoint``.

    The unit of work is a complete fetch: the newest one is decided once a newer one
    begins to arrive, or by ``close_last_triage_fetch``.
    Decisions that an interrupted run stored but never queued are queued first.
    """
    use_utc(spark)
    queue_outbox(spark, store.read_decisions(spark), store, forward_to)
    root = root_folder_id(directory)
    stream = spark.readStream.schema(LANDED).parquet(stream_source_path(spark, landing_path))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = stream_run_name(spark, checkpoint, batch_id)
        closed = complete_fetches(triage_landings(batch, root), batch, store, KIND, run_id)
        if not closed.isEmpty():
            triage_batch(closed, run_id, root, sheet_path, log, store, forward_to, allowed_domains, model)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_counter_stream(
    spark: SparkSession,
    decisions_path: str,
    schema: StructType,
    store: MailStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running totals of handled messages by domain and action, kept in the checkpoint's state store.

    The aggregate is partial per micro-batch and merged with the stored state,
    so a restart neither loses nor doubles counts; each batch publishes the
    complete totals as a new snapshot.
    """
    use_utc(spark)
    counts = tr.domain_action_counts(spark.readStream.schema(schema).parquet(stream_source_path(spark, decisions_path)))

    def per_batch(totals: DataFrame, batch_id: int) -> None:
        store.write_snapshot(totals, store.counters)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
