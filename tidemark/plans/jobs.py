"""Jobs that write the stored tables: daily load, response refresh, triage run.

Each job stages its change set once under the store's ``runs/`` folder, then
publishes it.  Publishing is guarded by anti joins on the table keys, so a
job retried with the same ``run_id`` (or simply rerun after a failure) neither
loses nor duplicates rows, and a replay of the same landings adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import domain_model as dm
from tidemark.operators import landing as ld
from tidemark.operators import mailbox as mb
from tidemark.operators import model_outputs as mo
from tidemark.operators import notices as nt
from tidemark.operators import threads as th
from tidemark.operators import totals as tot
from tidemark.operators import triage as tr
from tidemark.operators.folders import require_resolved, resolve_folders, root_folder_id
from tidemark.operators.keys import keep_keys
from tidemark.operators.model import Model
from tidemark.schemas import DECISION, DECISION_COLUMNS, DEFAULT_ALLOWED_DOMAINS, EMAIL_COLUMNS
from tidemark.session import use_utc
from tidemark.sources.parts import replaced_parts
from tidemark.sources.store import MailStore, stage
from tidemark.sources.tables import read_reference_sheet


def new_run_id() -> str:
    """A unique id for one job run."""
    return uuid.uuid4().hex


@dataclass
class LoadResult:
    appended: DataFrame
    rejected: DataFrame
    emails: DataFrame


@dataclass
class RefreshResult:
    changes: DataFrame
    responses: DataFrame


@dataclass
class TriageResult:
    """What a run decided, queued and marked; the counters cover all logged and stored decisions."""

    decisions: DataFrame
    outbox: DataFrame
    flags: DataFrame
    counters: DataFrame


def watched_folder_rows(directory: DataFrame, watched: DataFrame) -> list[Row]:
    """Resolve the watched folder names; raises before any write on an unknown name."""
    return require_resolved(resolve_folders(directory, watched))


def load_validated(
    spark: SparkSession, validated: DataFrame, store: MailStore, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rejected landings and append unseen accepted messages.

    Returns the staged rejected rows and the staged new rows (email columns
    plus the ``fetched_at`` of each message's first landing).
    """
    rejected = stage(
        ld.quarantine_invalid(validated), f"{store.quarantine}/load={run_id}"
    )
    stored = store.read_emails(spark)
    new_rows = ld.new_first_landings(ld.flatten_messages(validated), stored).select(
        *EMAIL_COLUMNS, "fetched_at"
    )
    staged = stage(new_rows, store.run_path("loads", run_id), "email_id")
    # an earlier attempt may have published part of it already
    store.append_emails(staged.join(store.read_emails(spark).select("email_id"), "email_id", "left_anti"))
    return rejected, staged


def load_landed_mail(
    spark: SparkSession,
    landed: DataFrame,
    directory: DataFrame,
    watched: DataFrame,
    store: MailStore,
    run_id: str | None = None,
) -> LoadResult:
    """Daily load: landings of the watched folders -> quarantine and email table."""
    use_utc(spark)
    rows = watched_folder_rows(directory, watched)
    run_id = run_id or new_run_id()
    # read twice (quarantine, new rows); bodies are not loaded, so they are not kept
    validated = ld.validate(ld.read_message_pages(landed, rows)).drop("body").persist()
    try:
        rejected, staged = load_validated(spark, validated, store, run_id)
    finally:
        validated.unpersist()
    return LoadResult(
        appended=staged.select(*EMAIL_COLUMNS), rejected=rejected, emails=store.read_emails(spark)
    )


def refresh_response_times(spark: SparkSession, store: MailStore) -> RefreshResult:
    """Recompute every thread's response time and publish the next response table.

    It replaces the parts read here, so rows that a stream changes meanwhile stay.
    """
    use_utc(spark)
    parts = store.response_parts(spark)
    stored = store.read_responses(spark, parts)
    fresh = stage(th.thread_response_times(store.read_emails(spark)), store.run_path("fresh", new_run_id()))
    changes = th.response_changes(stored, fresh)
    path = store.write_responses(th.upsert_responses(stored, fresh), replaces=parts)
    return RefreshResult(changes=changes, responses=store.read_responses(spark, [path]))


def compact_mail_tables(spark: SparkSession, store: MailStore) -> list[str]:
    """Merge the parts of the email table and of the response table.

    Each received date gets few files again.  Readers and running ingest batches see
    every row once throughout, and a stopped run changes nothing.  Returns the folders
    that new readers no longer open; they may go once running readers are done.
    """
    use_utc(spark)
    emails, responses = store.email_parts(spark), store.response_parts(spark)
    if len(emails) > 1:
        store.append_emails(store.read_emails(spark, emails), replaces=emails)
    if len(responses) > 1:
        store.write_responses(store.read_responses(spark, responses), replaces=responses)
    return [path for table in (store.emails, store.responses) for path in replaced_parts(spark, table)]


def refresh_report_totals(spark: SparkSession, store: MailStore) -> DataFrame:
    """Bring the report's daily totals up to date with the email and response tables.

    Only mail and response rows that came since the last totals are counted, with the
    other messages of their threads.  If stored parts were replaced meanwhile, all
    summaries are counted again.
    """
    use_utc(spark)
    emails, responses = store.email_parts(spark), store.response_parts(spark)
    known = store.snapshot_sources(spark, store.report_totals)
    if not known <= {*emails, *responses}:
        known = set()

    def days(email_parts: list[str]) -> DataFrame:
        return store.email_summary(spark, "thread_days", tot.thread_days, tot.THREAD_DAYS, email_parts)

    if known:
        old_emails, new_emails = ([p for p in emails if (p in known) == old] for old in (True, False))
        old_responses, new_responses = ([p for p in responses if (p in known) == old] for old in (True, False))
        changed = store.read_responses(spark, new_responses).select("thread_id")
        before = store.read_report_totals(spark)
        mail = tot.with_times(days(new_emails), store.read_responses(spark, responses))
        # only the changed threads' days are summed and joined
        altered = keep_keys(days(old_emails), changed, "thread_id")
        moved, gone = (tot.with_times(altered, store.read_responses(spark, parts)) for parts in (responses, old_responses))
        totals = tot.add_totals(before, tot.sum_days(mail), tot.sum_days(moved), tot.negated(tot.sum_days(gone)))
    else:
        totals = tot.sum_days(tot.with_times(days(emails), store.read_responses(spark, responses)))
    store.write_snapshot(totals, store.report_totals, made_from=[*emails, *responses])
    return store.read_report_totals(spark)


def daily_mail_etl(
    spark: SparkSession,
    landed: DataFrame,
    directory: DataFrame,
    watched: DataFrame,
    store: MailStore,
    run_id: str | None = None,
) -> tuple[LoadResult, RefreshResult]:
    """The whole daily job: load, then (only after the load succeeded) refresh response times."""
    run_id = run_id or new_run_id()
    loaded = load_landed_mail(spark, landed, directory, watched, store, run_id)
    refreshed = refresh_response_times(spark, store)
    return loaded, refreshed


def decide(
    todo: DataFrame, sheet: DataFrame, allowed_domains: Sequence[str], model: Model | None, store: MailStore, run_id: str
) -> DataFrame:
    """Stage a decision for every message of ``todo``.

    A model's other answers are staged before it writes replies, one per sheet row.
    """
    now = F.current_timestamp()
    decisions = tr.triage_decisions(todo, sheet, allowed_domains, model, write_replies=model is None)
    if model is not None:
        routed = stage(decisions, store.run_path("routed", run_id), "id")
        drafts = stage(tr.reply_drafts(routed, sheet, model), store.run_path("replies", run_id), "sheet_row_no")
        decisions = tr.attach_replies(routed, drafts)
    return stage(decisions.withColumn("decided_at", now), store.run_path("decisions", run_id), "id")


def publish_decisions(spark: SparkSession, staged: DataFrame, store: MailStore) -> None:
    """Append staged decisions whose id is not stored yet (exactly one decision per id)."""
    staged = staged.join(store.read_decisions(spark).select("id"), "id", "left_anti")
    staged.select(*[f.name for f in DECISION.fields]).write.mode("append").parquet(store.decisions)


def queue_outbox(spark: SparkSession, decisions: DataFrame, store: MailStore, forward_to: str) -> DataFrame:
    """Append one outbox message for each of ``decisions`` that has none yet; return the new ones."""
    pending = decisions.join(store.read_outbox(spark).select("id"), "id", "left_anti")
    queued = tr.build_outbox(pending, forward_to)
    run_id = new_run_id()
    staged = stage(queued, store.run_path("outbox", run_id))
    staged.write.mode("append").parquet(store.outbox)
    return staged


def send_update_notices(spark: SparkSession, landed: DataFrame, sheet: DataFrame, log: DataFrame, store: MailStore) -> DataFrame:
    """Queue one message for each notice of a newer sheet row that the outbox lacks; return the new notices.

    A message is named after its customer, sheet row and update, so a rerun on an
    unchanged sheet queues nothing.
    """
    use_utc(spark)
    name = F.sha2(F.to_json(F.struct("to_address", "sheet_row_no", "updated_at")), 256)
    notices = nt.update_notices(log, landed, read_reference_sheet(sheet)).withColumn("id", F.concat(F.lit("notice-"), name))
    pending = notices.join(store.read_outbox(spark).select("id"), "id", "left_anti")
    staged = stage(pending, store.run_path("notices", new_run_id()))
    subject, kind = F.lit("Shipment update").alias("subject"), F.lit("Text").alias("content_type")
    staged.select("id", "to_address", subject, kind, "content").write.mode("append").parquet(store.outbox)
    return staged.drop("id")


def triage_todo(
    spark: SparkSession, landed: DataFrame, directory: DataFrame, log: DataFrame, store: MailStore, max_messages: int | None = None
) -> DataFrame:
    """Unread Inbox messages that no logged or stored decision covers."""
    messages = mb.project_triage_input(mb.scan_unread(landed, root_folder_id(directory), max_messages))
    decided = log.select(F.col("message_id").alias("id")).unionByName(store.read_decisions(spark).select("id"))
    return tr.not_yet_decided(messages, decided)


def run_triage(
    spark: SparkSession,
    landed: DataFrame,
    directory: DataFrame,
    sheet: DataFrame,
    log: DataFrame,
    store: MailStore,
    forward_to: str,
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS,
    model: Model | None = None,
    max_messages: int | None = None,
    run_id: str | None = None,
    labeller: str | None = None,
) -> TriageResult:
    """Decide every unread Inbox message not decided before, then queue mail and mark messages read.

    Decisions are staged before anything is sent, so a model is asked once
    per message, and a rerun after a crash skips what was already decided and
    queues only what was not queued.  ``labeller`` names the folder of a stored
    classifier (``train_labeller``) that takes the place of the keyword rules.
    """
    use_utc(spark)
    run_id = run_id or new_run_id()
    todo = triage_todo(spark, landed, directory, log, store, max_messages)
    if labeller is not None:
        todo = dm.label_domains(todo, dm.load_domain_model(spark, labeller))
    staged = decide(todo, read_reference_sheet(sheet), allowed_domains, model, store, run_id)
    return publish_triage(spark, landed, log, staged, store, forward_to, allowed_domains, run_id)


def publish_triage(
    spark: SparkSession,
    landed: DataFrame,
    log: DataFrame,
    staged: DataFrame,
    store: MailStore,
    forward_to: str,
    allowed_domains: Sequence[str],
    run_id: str,
) -> TriageResult:
    """Store staged decisions, then queue mail, mark messages read and count."""
    publish_decisions(spark, staged, store)
    outbox = queue_outbox(spark, store.read_decisions(spark), store, forward_to)
    handled = store.read_decisions(spark).select("id").unionByName(log.select(F.col("message_id").alias("id")))
    flags = mark_handled_read(spark, landed, handled, store, run_id)
    stored = log.select("domain", "action").unionByName(store.read_decisions(spark).select("domain", "action"))
    counters = tr.dashboard_counters(stored, allowed_domains)
    return TriageResult(decisions=staged.select(*DECISION_COLUMNS), outbox=outbox, flags=flags, counters=counters)


def train_labeller(spark: SparkSession, landed: DataFrame, reviews: DataFrame, todo: DataFrame, folder: str) -> None:
    """Train a domain classifier on the desk's reviews and store it in a new ``folder``.

    Reviews of the messages in ``todo``, which it will label, are left out.
    """
    to_learn = dm.latest_reviews(reviews).join(todo.select("id"), "id", "left_anti")
    dm.save_domain_model(dm.fit_domain_model(dm.reviewed_bodies(landed, to_learn)), folder)


def run_triage_from_outputs(
    spark: SparkSession,
    landed: DataFrame,
    directory: DataFrame,
    sheet: DataFrame,
    log: DataFrame,
    outputs: DataFrame,
    store: MailStore,
    forward_to: str,
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS,
    run_id: str | None = None,
) -> DataFrame:
    """Triage on texts that a language model returned earlier, and requests for those still missing.

    Returns one row per message to decide: the decision columns, or in ``ask`` the task
    that lacks an output.  Requests are kept once per message and task.
    """
    use_utc(spark)
    run_id = run_id or new_run_id()
    answered = mo.answered_messages(triage_todo(spark, landed, directory, log, store), outputs, allowed_domains)
    answered = stage(answered, store.run_path("answered", run_id), "id")
    ready = answered.where("ask IS NULL").drop("ask")
    decisions = tr.decide_labelled(ready, read_reference_sheet(sheet), allowed_domains).withColumn("decided_at", F.current_timestamp())
    staged = stage(decisions, store.run_path("decisions", run_id), "id")
    publish_triage(spark, landed, log, staged, store, forward_to, allowed_domains, run_id)
    requests = mo.model_requests(answered.where("ask IS NOT NULL"))
    requests.join(store.read_model_requests(spark), ["id", "task"], "left_anti").write.mode("append").parquet(store.model_requests)
    asked = answered.where("ask IS NOT NULL").select("id", "from", "subject", "domain", "ask")
    return staged.select(*DECISION_COLUMNS).unionByName(asked, allowMissingColumns=True)


def mark_handled_read(
    spark: SparkSession, landed: DataFrame, handled: DataFrame, store: MailStore, run_id: str
) -> DataFrame:
    """Append read-flag updates for handled messages whose latest landing is not read yet.

    Only the handled messages' landings are aggregated (a semi join on their
    ids), not the whole mailbox; the updates are what the mail service must
    apply, and a rerun finds nothing left to mark.
    """
    current = mb.read_flags(keep_keys(landed, handled, "id"))
    updates = current.where(~F.coalesce(F.col("is_read"), F.lit(False))).select(
        "id", F.lit(True).alias("is_read"), F.current_timestamp().alias("marked_at")
    )
    queued = store.read_flag_updates(spark).select("id")
    staged = stage(updates.join(queued, "id", "left_anti"), store.run_path("read_flags", run_id), "id")
    # an earlier attempt may have published part of it already
    staged.join(store.read_flag_updates(spark).select("id"), "id", "left_anti").write.mode("append").parquet(store.read_flags)
    return staged
