"""Texts that a language model returned in earlier batches, cleaned and used in triage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.model import classify_prompt, extract_prompt
from tidemark.operators.triage import is_allowed
from tidemark.schemas import DEFAULT_ALLOWED_DOMAINS, DOMAIN_LABELS

DOMAIN, ENTITY = "domain", "entity"


def trimmed(text: Column) -> Column:
    """``text`` without outer Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """Per message, the latest returned text of each task: id, ``domain_text`` and ``entity_text``.

    A text is NULL when no call for its task returned one.
    """
    returned = outputs.where(F.col("output").isNotNull())
    latest = {task: F.max_by(F.when(F.col("task") == task, F.col("output")), F.when(F.col("task") == task, F.struct("returned_at", "output_id"))) for task in (DOMAIN, ENTITY)}
    return returned.groupBy(F.col("message_id").alias("id")).agg(*[trimmed(c).alias(f"{task}_text") for task, c in latest.items()])


def domain_of(text: Column) -> Column:
    """One of the five domains; any other text counts as ``Other``."""
    return F.when(text.isin(DOMAIN_LABELS), text).when(text.isNotNull(), F.lit(DOMAIN_LABELS[-1]))


def entity_of(text: Column) -> Column:
    """The whole text as a shipment id; NULL when it is empty or says that there is none."""
    return F.when((text != "") & (F.upper(text) != "NONE"), text)


def answered_messages(messages: DataFrame, outputs: DataFrame, allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS) -> DataFrame:
    """``messages`` with ``domain`` and ``entity_id`` from the model's texts.

    ``ask`` names the task whose text a decision still needs: the domain, or the entity of
    a message that may be answered automatically.
    """
    joined = messages.join(latest_outputs(outputs), "id", "left").withColumn("domain", domain_of(F.col("domain_text")))
    ask = F.when(F.col("domain").isNull(), DOMAIN).when(is_allowed(allowed_domains) & F.col("entity_text").isNull(), ENTITY)
    entity = F.when(is_allowed(allowed_domains), entity_of(F.col("entity_text")))
    return joined.withColumns({"ask": ask, "entity_id": entity}).drop("domain_text", "entity_text")


def model_requests(unanswered: DataFrame) -> DataFrame:
    """The question to ask for each message that lacks an output: id, task and prompt."""
    prompt = F.when(F.col("ask") == DOMAIN, classify_prompt(F.col("body"))).otherwise(extract_prompt(F.col("body")))
    return unanswered.select("id", F.col("ask").alias("task"), prompt.alias("prompt"))


def _neighbours(key: str) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    text = F.col(key)
    length = F.char_length(text)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length))))
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(length > 0, shorter).otherwise(F.array().cast("array<long>")))))


def one_error_apart(a: Column, b: Column) -> Column:
    """True if one character added, dropped or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    length = F.char_length(a)
    part = F.substring
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))),
        lambda i: F.concat(part(a, F.lit(1), i - 1), part(a, i + 1, F.lit(1)), part(a, i, F.lit(1)), part(a, i + 2, length)) == b,
    )
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (length == F.char_length(b)) & swapped)


def suggest_sheet_rows(outputs: DataFrame, sheet: DataFrame) -> DataFrame:
    """For each message whose entity is not in the sheet, the first row whose ID is one typing error away.

    Texts one error apart share a text that lacks one character of either, so they meet in
    an equal join on those.  Each distinct entity and ID is compared once, case ignored.
    """
    asked = latest_outputs(outputs).select(F.col("id").alias("message_id"), entity_of(F.col("entity_text")).alias("entity_id"))
    asked = asked.where(F.col("entity_id").isNotNull()).withColumn("entity", F.upper("entity_id"))
    ids = sheet.where(F.col("ID").isNotNull()).groupBy(F.upper("ID").alias("sheet_id"))
    ids = ids.agg(F.min(F.struct(F.col("row_no").cast("bigint").alias("row_no"), F.col("ID").alias("id"))).alias("row"))
    missing = asked.join(ids, F.col("entity") == F.col("sheet_id"), "left_anti")
    entities = missing.select("entity").distinct()
    pairs = entities.select("entity", _neighbours("entity").alias("near")).join(ids.select("sheet_id", "row", _neighbours("sheet_id").alias("near")), "near")
    found = (
        pairs.select("entity", "sheet_id", "row")
        .where(one_error_apart(F.col("entity"), F.col("sheet_id")))
        .distinct()
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("row").alias("row"))
    )
    return missing.join(found, "entity", "left").select(
        "message_id", "entity_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), F.col("row.row_no").alias("suggested_row_no"), F.col("row.id").alias("suggested_id")
    )
