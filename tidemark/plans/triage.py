"""Mailbox-state and triage queries (read-only; the writing run is in ``jobs``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import domain_model as dm
from tidemark.operators import follow_up as fu
from tidemark.operators import mailbox as mb
from tidemark.operators import model_outputs as mo
from tidemark.operators import sheet as sh
from tidemark.operators import triage as tr
from tidemark.operators.model import Model
from tidemark.plans.tables import MailTables
from tidemark.schemas import DEFAULT_ALLOWED_DOMAINS
from tidemark.session import shared_work_dir
from tidemark.sources.tables import read_reference_sheet as _read_sheet

# The human desk that receives forwarded mail.
FORWARD_TO = "agent.desk@support.harbourline.example"


def _input(t: MailTables) -> DataFrame:
    return mb.project_triage_input(mb.unread_inbox(t.landed, t.root_id))


def _decisions(t: MailTables, exclude_logged: bool) -> DataFrame:
    messages = _input(t)
    if exclude_logged:
        messages = tr.not_yet_decided(messages, t.log.select(F.col("message_id").alias("id")))
    return tr.triage_decisions(messages, _read_sheet(t.sheet), DEFAULT_ALLOWED_DOMAINS)


def latest_message_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed message: landings, last fetch, read flag and Inbox location from its latest fetch."""
    t = MailTables(spark, tables_dir)
    return mb.latest_message_state(t.landed, t.root_id)


def backlog_unread_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread messages per folder by latest landing, with the oldest received text."""
    t = MailTables(spark, tables_dir)
    return mb.backlog_unread_by_folder(t.landed, t.directory)


def scan_unread(spark: SparkSession, tables_dir: str, max_messages: int | None = None) -> DataFrame:
    """Unread Inbox messages as raw rows, from each message's latest landing; all, or only the newest."""
    t = MailTables(spark, tables_dir)
    return mb.scan_unread(t.landed, t.root_id, max_messages)


def scan_unread_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest unread Inbox messages, ranked."""
    t = MailTables(spark, tables_dir)
    return mb.scan_unread_capped(t.landed, t.root_id, 10)


def project_triage_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread Inbox messages flattened to id, sender, subject, body and content type."""
    return _input(MailTables(spark, tables_dir))


def classify_domain_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support domain of each unread Inbox message by keyword rules."""
    return tr.classify_domain(_input(MailTables(spark, tables_dir))).select("id", "domain")


def extract_entity_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container id or vessel name of each unread Inbox message by patterns."""
    return tr.extract_entity(_input(MailTables(spark, tables_dir))).select("id", "entity_id")


def read_reference_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipment reference sheet with text values, in row order."""
    return _read_sheet(MailTables(spark, tables_dir).sheet)


def sheet_lookup_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sheet row per upper-cased ID, the first row winning."""
    return sh.sheet_lookup_index(_read_sheet(MailTables(spark, tables_dir).sheet))


def sheet_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet IDs (case ignored) that occur on more than one row."""
    return sh.sheet_duplicate_ids(_read_sheet(MailTables(spark, tables_dir).sheet))


def lookup_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first matching sheet row for each unread message's extracted entity."""
    t = MailTables(spark, tables_dir)
    with_entity = tr.extract_entity(_input(t)).where(F.col("entity_id").isNotNull())
    return tr.lookup_entities(with_entity, _read_sheet(t.sheet)).select(
        "id", "entity_id", F.col("sheet_row.row_no").alias("sheet_row_no")
    )


def generate_reply_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text for each matched unread message, written from its sheet row."""
    t = MailTables(spark, tables_dir)
    sheet = _read_sheet(t.sheet)
    with_entity = tr.extract_entity(_input(t)).where(F.col("entity_id").isNotNull())
    matched = tr.lookup_entities(with_entity, sheet).where(F.col("sheet_row").isNotNull())
    return tr.generate_reply(matched, sheet.columns).select(
        "id", F.col("sheet_row.row_no").alias("sheet_row_no"), "reply"
    )


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decision for every unread Inbox message (earlier decisions not excluded)."""
    return tr.route_messages(_decisions(MailTables(spark, tables_dir), exclude_logged=False))


def new_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions for unread Inbox messages that have no logged decision yet."""
    return tr.route_messages(_decisions(MailTables(spark, tables_dir), exclude_logged=True))


def build_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outgoing message per new decision: a reply to the sender or a forward to the desk."""
    return tr.build_outbox(_decisions(MailTables(spark, tables_dir), exclude_logged=True), FORWARD_TO)


def outbox_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outgoing message as the mail service's JSON send request."""
    outbox = tr.build_outbox(_decisions(MailTables(spark, tables_dir), exclude_logged=True), FORWARD_TO)
    return tr.outbox_payloads(outbox)


def mark_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next read flags: messages handled now or in earlier runs become read.

    Every unread Inbox message not yet logged gets a decision in this run, so
    the handled ids are the unread set plus the logged ids; the routing itself
    does not change which messages are handled.
    """
    t = MailTables(spark, tables_dir)
    flags = mb.read_flags(t.landed)
    handled = mb.unread_inbox(t.landed, t.root_id).select("id").unionByName(
        t.log.select(F.col("message_id").alias("id"))
    )
    return tr.next_read_flags(flags, handled)


def automation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automated and forwarded counts over the stored decisions."""
    return tr.automation_totals(MailTables(spark, tables_dir).log)


def domain_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handled messages per domain over the stored decisions."""
    return tr.domain_breakdown(MailTables(spark, tables_dir).log)


def automation_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily automation rate over the stored decisions."""
    return tr.automation_rate_by_day(MailTables(spark, tables_dir).log)


def reason_breakdown_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly decisions and messages per triage reason."""
    return tr.reason_breakdown_by_week(MailTables(spark, tables_dir).log)


def repeat_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages decided more than once (each extra decision sent mail twice)."""
    return tr.repeat_decisions(MailTables(spark, tables_dir).log)


def decided_still_unread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided messages whose latest landing is still unread."""
    t = MailTables(spark, tables_dir)
    return tr.decided_still_unread(t.log, mb.read_flags(t.landed))


def sheet_coverage_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain of the unread Inbox: messages, entities found and sheet matches."""
    return tr.sheet_coverage_by_domain(_decisions(MailTables(spark, tables_dir), exclude_logged=False))


def entity_mentions_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 entities mentioned by the most messages, and whether the sheet knows them."""
    t = MailTables(spark, tables_dir)
    return tr.entity_mentions_top(t.landed, _read_sheet(t.sheet))


def unread_age_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread Inbox messages by age at the latest fetch."""
    t = MailTables(spark, tables_dir)
    return mb.unread_age_buckets(t.landed, t.root_id)


REPLAY_DOMAINS = ("Track and Trace", "Vessel Schedule", "Customs")


def replay_decisions(
    spark: SparkSession, tables_dir: str, allowed_domains: Sequence[str] = REPLAY_DOMAINS
) -> DataFrame:
    """What triage would decide for every logged message if customs mail were answered too."""
    t = MailTables(spark, tables_dir)
    return tr.replay_decisions(t.landed, _read_sheet(t.sheet), t.log, allowed_domains)


def reply_drafts(spark: SparkSession, tables_dir: str, model: Model | None = None) -> DataFrame:
    """One reply per sheet row that new decisions answer from, with the messages it answers."""
    t = MailTables(spark, tables_dir)
    return tr.reply_drafts(_decisions(t, exclude_logged=True), _read_sheet(t.sheet), model)


def forwarded_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next message in the thread after each forward to the human desk, and the wait for it."""
    t = MailTables(spark, tables_dir)
    return fu.forwarded_follow_up(t.log, t.landed)


def domain_model_holdout(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Labels of logged messages by a model trained on reviews of all other messages.

    The model (``run_triage`` takes its folder as ``labeller``) and its accuracy (per domain and overall, against logged and reviewed
    domains) are kept under ``model_dir``, by default a new folder on shared storage.
    """
    t = MailTables(spark, tables_dir)
    model_dir = model_dir or shared_work_dir(spark)
    reviews = dm.latest_reviews(t.reviews)
    logged = tr.latest_decisions(t.log).select(F.col("message_id").alias("id"), "logged_domain")
    bodies = t.landed.where(F.col("body.content").isNotNull())
    to_learn = reviews.join(logged, "id", "left_anti")
    model = dm.fit_domain_model(dm.reviewed_bodies(t.landed, to_learn))
    dm.save_domain_model(model, f"{model_dir}/model")
    held_out = mb.project_triage_input(mb.first_landings_of(bodies, logged)).select("id", "body")
    labelled = (
        dm.label_domains(held_out, model)
        .join(logged, "id")
        .join(reviews.withColumnRenamed("domain", "reviewed_domain"), "id", "left")
        .select("id", "domain", "logged_domain", "reviewed_domain")
    )
    labelled.write.parquet(f"{model_dir}/held_out")
    labelled = spark.read.schema(labelled.schema).parquet(f"{model_dir}/held_out")
    report = dm.accuracy(labelled, "logged_domain").unionByName(dm.accuracy(labelled, "reviewed_domain"))
    report.write.parquet(f"{model_dir}/accuracy")
    return labelled


def suggest_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet row one typing error away, for messages whose shipment id is not in the sheet."""
    t = MailTables(spark, tables_dir)
    return mo.suggest_sheet_rows(t.outputs, t.sheet)
