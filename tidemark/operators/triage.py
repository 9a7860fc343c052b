"""Bulk triage of unread Inbox mail.

Each unread message is labelled with a support domain; messages of an allowed
domain get a shipment entity extracted and looked up in the reference sheet.
The first matching rule decides:

1. domain not allowed            -> forwarded / domain_not_allowed (no entity)
2. no entity                     -> forwarded / no_entity
3. entity not in the sheet       -> forwarded / not_found
4. otherwise                     -> automated / matched (reply from the sheet row)

Decisions are stored once; the outbox, the read flags and the counters are all
derived from stored decisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import percent
from tidemark.functions.text import (
    domain_by_keywords,
    domain_from_answer,
    entity_by_patterns,
    entity_from_answer,
    reply_from_answer,
    reply_from_sheet_row,
)
from tidemark.operators.mailbox import first_landings_of, project_triage_input
from tidemark.operators.model import (
    Model,
    ask_model,
    classify_prompt,
    extract_prompt,
    reply_prompt,
)
from tidemark.operators.report import ranked_top
from tidemark.operators.sheet import sheet_lookup_index
from tidemark.schemas import DECISION_COLUMNS, DEFAULT_ALLOWED_DOMAINS

AUTOMATED = "automated"
FORWARDED = "forwarded"


def classify_domain(messages: DataFrame, model: Model | None = None) -> DataFrame:
    """Add ``domain``: keyword rules, or the model's answer restricted to the five labels."""
    if model is None:
        return messages.withColumn("domain", domain_by_keywords(F.col("body")))
    asked = ask_model(messages, classify_prompt(F.col("body")), model, "_domain_answer")
    return asked.withColumn("domain", domain_from_answer(F.col("_domain_answer"))).drop("_domain_answer")


def extract_entity(messages: DataFrame, model: Model | None = None, only_when: Column | None = None) -> DataFrame:
    """Add ``entity_id``: the pattern rules, or the model's answer (``NONE`` -> NULL).

    ``only_when`` limits extraction to rows that need it; other rows get NULL
    and are never sent to the model.
    """
    gate = F.lit(True) if only_when is None else only_when
    if model is None:
        return messages.withColumn("entity_id", F.when(gate, entity_by_patterns(F.col("body"))))
    prompt = F.when(gate, extract_prompt(F.col("body")))
    asked = ask_model(messages, prompt, model, "_entity_answer")
    return asked.withColumn("entity_id", entity_from_answer(F.col("_entity_answer"))).drop("_entity_answer")


def lookup_entities(messages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add ``sheet_row`` (the first sheet row whose upper-cased ID equals the entity) or NULL.

    The sheet is reduced to one row per key first; the join then cannot
    multiply messages.  Spark broadcasts the index when its size allows; when it
    does not, messages without an entity are spread by their own id.
    """
    index = sheet_lookup_index(sheet)
    packed = index.select(
        "id_key", F.struct(*[F.col(f"`{c}`") for c in index.columns if c != "id_key"]).alias("sheet_row")
    )
    key = F.coalesce(F.upper("entity_id"), F.concat(F.lit("\0"), "id"))
    found = (F.col("_key") == F.col("id_key")) & F.col("entity_id").isNotNull()
    return messages.withColumn("_key", key).join(packed, found, "left").drop("_key", "id_key")


def generate_reply(matched: DataFrame, sheet_columns: Sequence[str], model: Model | None = None) -> DataFrame:
    """Add ``reply`` for rows with a ``sheet_row``: a template over the row, or the model's text.

    The reply is written from the sheet row alone; the customer's text is not an input.
    """
    value_cols = [c for c in sheet_columns if c != "row_no"]
    has_row = F.col("sheet_row").isNotNull()
    if model is None:
        return matched.withColumn(
            "reply", F.when(has_row, reply_from_sheet_row(F.col("sheet_row"), value_cols))
        )
    row_values = F.struct(*[F.col("sheet_row").getField(c).alias(c) for c in value_cols])
    asked = ask_model(matched, F.when(has_row, reply_prompt(row_values)), model, "_reply_answer")
    return asked.withColumn("reply", reply_from_answer(F.col("_reply_answer"))).drop("_reply_answer")


def reply_drafts(decisions: DataFrame, sheet: DataFrame, model: Model | None = None) -> DataFrame:
    """One reply per sheet row that automated ``decisions`` answer from, and how many messages it answers.

    Decisions are counted before the sheet is joined, so a model is asked once per
    row, however many customers ask about the same shipment.
    """
    used = decisions.where(F.col("action") == AUTOMATED).groupBy("sheet_row_no").agg(F.count(F.lit(1)).alias("messages"))
    rows = sheet.select(F.col("row_no").cast("bigint").alias("sheet_row_no"), F.struct("*").alias("sheet_row"))
    return generate_reply(used.join(rows, "sheet_row_no"), sheet.columns, model).select("sheet_row_no", "reply", "messages")


def attach_replies(decisions: DataFrame, drafts: DataFrame) -> DataFrame:
    """Give every automated decision the reply drafted for its sheet row."""
    # forwarded messages have no sheet row; their own id keeps them apart in the join
    row = F.coalesce(F.col("sheet_row_no").cast("string"), F.concat(F.lit("-"), "id"))
    replies = drafts.select(F.col("sheet_row_no").cast("string").alias("_row"), "reply")
    columns = decisions.columns
    return decisions.drop("reply").withColumn("_row", row).join(replies, "_row", "left").select(*columns)


def triage_decisions(
    messages: DataFrame,
    sheet: DataFrame,
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS,
    model: Model | None = None,
    write_replies: bool = True,
) -> DataFrame:
    """Decide every message of ``messages`` (the triage input: id, from, subject, body, contentType).

    Messages that already have a ``domain`` keep it.
    Output: the decision columns plus ``body`` and ``reply``, which the outbox needs;
    ``write_replies=False`` leaves ``reply`` NULL for ``reply_drafts``.
    """
    labelled = messages if "domain" in messages.columns else classify_domain(messages, model)
    with_entity = extract_entity(labelled, model, only_when=is_allowed(allowed_domains))
    return decide_labelled(with_entity, sheet, allowed_domains, model, write_replies)


def is_allowed(domains: Sequence[str]) -> Column:
    """True for messages whose ``domain`` may be answered automatically."""
    return F.col("domain").isin(list(domains)) if domains else F.lit(False)


def decide_labelled(
    messages: DataFrame,
    sheet: DataFrame,
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS,
    model: Model | None = None,
    write_replies: bool = True,
) -> DataFrame:
    """Decide messages that have their ``domain`` and ``entity_id``; output as for ``triage_decisions``."""
    looked_up = lookup_entities(messages, sheet)
    rule = (
        F.when(~is_allowed(allowed_domains), F.struct(F.lit(FORWARDED).alias("a"), F.lit("domain_not_allowed").alias("r")))
        .when(F.col("entity_id").isNull(), F.struct(F.lit(FORWARDED).alias("a"), F.lit("no_entity").alias("r")))
        .when(F.col("sheet_row").isNull(), F.struct(F.lit(FORWARDED).alias("a"), F.lit("not_found").alias("r")))
        .otherwise(F.struct(F.lit(AUTOMATED).alias("a"), F.lit("matched").alias("r")))
    )
    decided = (
        looked_up.withColumn("_rule", rule)
        .withColumn("action", F.col("_rule.a"))
        .withColumn("reason", F.col("_rule.r"))
        .withColumn(
            "sheet_row",
            F.when(F.col("reason") == "matched", F.col("sheet_row")),
        )
    )
    with_reply = (
        generate_reply(decided, sheet.columns, model)
        if write_replies
        else decided.withColumn("reply", F.lit(None).cast("string"))
    )
    return with_reply.select(
        "id",
        "from",
        "subject",
        "domain",
        "entity_id",
        F.col("sheet_row.row_no").cast("bigint").alias("sheet_row_no"),
        "action",
        "reason",
        "body",
        "reply",
    )


def route_messages(decisions: DataFrame) -> DataFrame:
    """The decision columns only."""
    return decisions.select(*DECISION_COLUMNS)


def not_yet_decided(messages: DataFrame, decided_ids: DataFrame) -> DataFrame:
    """Messages whose id has no stored decision yet (``decided_ids`` has an ``id`` column)."""
    return messages.join(decided_ids.select("id").distinct(), "id", "left_anti")


def build_outbox(decisions: DataFrame, forward_to: str) -> DataFrame:
    """One plain-text message per decision: a reply to the sender or a forward to the desk.

    A NULL subject counts as ''.  A forward carries the original body.
    """
    automated = F.col("action") == AUTOMATED
    subject = F.coalesce(F.col("subject"), F.lit(""))
    return decisions.select(
        "id",
        F.when(automated, F.col("from")).otherwise(F.lit(forward_to)).alias("to_address"),
        F.when(automated, F.concat(F.lit("Re: "), subject))
        .otherwise(F.concat(F.lit("FWD: "), subject))
        .alias("subject"),
        F.lit("Text").alias("content_type"),
        F.when(automated, F.col("reply")).otherwise(F.col("body")).alias("content"),
    )


def outbox_payloads(outbox: DataFrame) -> DataFrame:
    """Each outbox message as the compact JSON send request of the mail service."""
    message = F.struct(
        F.col("subject").alias("subject"),
        F.struct(F.col("content_type").alias("contentType"), F.col("content").alias("content")).alias("body"),
        F.array(F.struct(F.struct(F.col("to_address").alias("address")).alias("emailAddress"))).alias(
            "toRecipients"
        ),
    )
    return outbox.select(
        "id",
        F.to_json(F.struct(message.alias("message")), {"ignoreNullFields": "false"}).alias("payload"),
    )


def next_read_flags(flags: DataFrame, handled_ids: DataFrame) -> DataFrame:
    """Every handled message becomes read; the others keep their flag (NULL included)."""
    handled = handled_ids.select("id").distinct().withColumn("_handled", F.lit(True))
    return flags.join(handled, "id", "left").select(
        "id",
        F.when(F.col("_handled"), F.lit(True)).otherwise(F.col("is_read")).alias("is_read"),
    )


# -- counters and reports over stored decisions --------------------------------


def automation_totals(decisions: DataFrame) -> DataFrame:
    """Automated and forwarded counts; every handling counts, both start at 0."""
    return decisions.agg(
        F.count_if(F.col("action") == AUTOMATED).alias("automated"),
        F.count_if(F.col("action") == FORWARDED).alias("forwarded"),
    )


def domain_breakdown(decisions: DataFrame) -> DataFrame:
    """Handled messages per domain (every decision counts)."""
    return decisions.groupBy("domain").agg(F.count(F.lit(1)).alias("email_count"))


def domain_action_counts(decisions: DataFrame) -> DataFrame:
    """Handled messages per domain and action (every decision counts)."""
    return decisions.groupBy("domain", "action").agg(F.count(F.lit(1)).alias("email_count"))


def dashboard_counters(decisions: DataFrame, allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS) -> DataFrame:
    """Per domain: whether it is answered automatically, and its automated, forwarded and all decisions."""
    allowed = F.col("domain").isin(list(allowed_domains)) if allowed_domains else F.lit(False)
    return (
        decisions.groupBy("domain")
        .agg(
            F.count_if(F.col("action") == AUTOMATED).alias("automated"),
            F.count_if(F.col("action") == FORWARDED).alias("forwarded"),
            F.count(F.lit(1)).alias("email_count"),
        )
        .select("domain", F.coalesce(allowed, F.lit(False)).alias("allowed"), "automated", "forwarded", "email_count")
    )


def latest_decisions(log: DataFrame) -> DataFrame:
    """Each logged message's latest decision (the later log row on a tie)."""
    last = F.max_by(F.struct("domain", "action", "reason"), F.struct("decided_at", "log_id"))
    return log.groupBy("message_id").agg(last.alias("_d")).select(
        "message_id",
        F.col("_d.domain").alias("logged_domain"),
        F.col("_d.action").alias("logged_action"),
        F.col("_d.reason").alias("logged_reason"),
    )


def replay_decisions(landed: DataFrame, sheet: DataFrame, log: DataFrame, allowed_domains: Sequence[str]) -> DataFrame:
    """Decide every logged message anew, next to what was decided; nothing is stored or sent."""
    logged = latest_decisions(log)
    messages = project_triage_input(first_landings_of(landed, logged.select(F.col("message_id").alias("id"))))
    anew = triage_decisions(messages, sheet, allowed_domains).withColumnRenamed("id", "message_id")
    return anew.join(logged, "message_id").select(
        "message_id", "logged_action", "logged_reason", "domain", "entity_id", "sheet_row_no", "action", "reason"
    )


def automation_rate_by_day(log: DataFrame) -> DataFrame:
    """Per UTC day of decision: automated, forwarded and the automation rate."""
    g = log.groupBy(F.to_date("decided_at").alias("day")).agg(
        F.count_if(F.col("action") == AUTOMATED).alias("automated"),
        F.count_if(F.col("action") == FORWARDED).alias("forwarded"),
    )
    return g.withColumn(
        "automation_rate_pct", percent(F.col("automated"), F.col("automated") + F.col("forwarded"))
    )


def reason_breakdown_by_week(log: DataFrame) -> DataFrame:
    """Per week (Monday start) and reason: decisions and distinct messages."""
    week = F.to_date(F.date_trunc("week", F.to_date("decided_at")))
    return log.groupBy(week.alias("week_start"), "reason").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.countDistinct("message_id").alias("messages"),
    )


def repeat_decisions(log: DataFrame) -> DataFrame:
    """Messages decided more than once (each extra decision sent a second message)."""
    return (
        log.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.min("decided_at").alias("first_decided_at"),
            F.max("decided_at").alias("last_decided_at"),
            F.countDistinct("action").alias("actions"),
        )
        .where(F.col("decisions") >= 2)
        .withColumn("extra_sends", F.col("decisions") - F.lit(1))
    )


def decided_still_unread(log: DataFrame, flags: DataFrame) -> DataFrame:
    """Decided messages whose latest landing is still unread (sent, then not marked read)."""
    per_message = log.groupBy("message_id").agg(
        F.max("decided_at").alias("last_decided_at"),
        F.count(F.lit(1)).alias("decisions"),
    )
    unread = flags.where(F.col("is_read") == F.lit(False)).select(
        F.col("id").alias("message_id"), "last_fetched_at"
    )
    return per_message.join(unread, "message_id").select(
        "message_id", "last_decided_at", "last_fetched_at", "decisions"
    )


def sheet_coverage_by_domain(decisions: DataFrame) -> DataFrame:
    """Per domain: messages, how many had an entity and how many matched a sheet row."""
    return (
        decisions.groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("entity_id").alias("with_entity"),
            F.count_if(F.col("reason") == "matched").alias("matched"),
        )
        .withColumn("match_rate_pct", percent(F.col("matched"), F.col("messages")))
    )


def entity_mentions_top(landed: DataFrame, sheet: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` entities mentioned by the most distinct messages, and whether the sheet knows them.

    Each message uses the body of its first landing.  The entity is extracted
    on every landing before the shuffle, so only (id, order, entity) crosses
    the network, never bodies.
    """
    first = (
        landed.where(F.col("id").isNotNull())
        .select(
            "id",
            F.struct("fetched_at", "folder_id", "page_no", "pos").alias("_order"),
            entity_by_patterns(F.col("body.content")).alias("entity"),
        )
        .groupBy("id")
        .agg(F.min_by(F.col("entity"), F.col("_order")).alias("entity"))
    )
    counts = (
        first.where(F.col("entity").isNotNull())
        .groupBy(F.upper("entity").alias("entity"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    top = ranked_top(counts, [F.col("messages").desc(), F.col("entity").asc()], n)
    known = (
        sheet.where(F.col("ID").isNotNull())
        .select(F.upper("ID").alias("entity"))
        .distinct()
        .withColumn("in_sheet", F.lit(True))
    )
    return top.join(known, "entity", "left").select(
        "rank", "entity", "messages", F.coalesce(F.col("in_sheet"), F.lit(False)).alias("in_sheet")
    )


def is_candidate(root_id: str) -> Column:
    """True for unread Inbox landings of known messages, which triage decides."""
    return F.col("id").isNotNull() & (F.col("folder_id") == F.lit(root_id)) & (F.col("isRead") == F.lit(False))


def first_candidate_landings(landed: DataFrame, root_id: str) -> DataFrame:
    """Per id, its first unread Inbox landing (fetch, page, slot): the stream's triage candidates."""
    w = Window.partitionBy("id").orderBy("fetched_at", "page_no", "pos")
    return (
        landed.where(is_candidate(root_id))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
