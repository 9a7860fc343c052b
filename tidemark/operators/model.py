"""Running a language model over a column, batch by batch.

A model is any picklable callable ``list[str] -> list[str]`` (one answer per
prompt).  Only prompts travel to Python, in Arrow batches; each task calls the
model once per batch, with equal prompts asked once.  Rows whose prompt is
NULL are not sent, which is how callers skip costly calls for rows an earlier
rule already decided.  Models may answer differently on a recomputation, so
jobs stage model answers once and read them back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = Callable[[list[str]], list[str]]


def ask_model(df: DataFrame, prompt: Column, model: Model, answer_col: str) -> DataFrame:
    """Add ``answer_col`` holding the model's answer to ``prompt`` (NULL prompt -> NULL answer)."""

    @F.pandas_udf("string")
    def answer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in batches:
            asked = prompts.dropna().unique().tolist()
            got = list(model(asked)) if asked else []
            if len(got) != len(asked):
                raise ValueError(f"model returned {len(got)} answers for {len(asked)} prompts")
            answers = dict(zip(asked, got, strict=True))
            yield prompts.map(answers.get).astype(object)

    # not deterministic: Spark then never evaluates the column twice
    return df.withColumn(answer_col, answer.asNondeterministic()(prompt))


# Prompt wording for the three triage questions.
CLASSIFY_PROMPT = (
    "You sort customer e-mails of a freight forwarder. Reply with exactly one of these labels "
    "and nothing else: Track and Trace, Vessel Schedule, Customs, Invoice, Other.\n\nE-mail:\n%s"
)
EXTRACT_PROMPT = (
    "Find the shipment this e-mail is about: one container number (letters then digits) or one "
    "vessel name with its number. Reply with that text only, or NONE if there is none.\n\nE-mail:\n%s"
)
REPLY_PROMPT = (
    "Write a short, friendly reply to a customer who asked about a shipment, using only these "
    "shipment details (JSON):\n%s"
)


def classify_prompt(body: Column) -> Column:
    """The question asking a model for the support domain of a body."""
    return F.format_string(CLASSIFY_PROMPT, F.coalesce(body, F.lit("")))


def extract_prompt(body: Column) -> Column:
    """The question asking a model for the shipment entity of a body."""
    return F.format_string(EXTRACT_PROMPT, F.coalesce(body, F.lit("")))


def reply_prompt(sheet_row: Column) -> Column:
    """The request asking a model for a reply written from a sheet row."""
    return F.format_string(REPLY_PROMPT, F.to_json(sheet_row, {"ignoreNullFields": "false"}))
