"""Which stored rows belong to the mail of given customer domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip_outer_space

# Tables with customer mail: the column that identifies a row's message (thread, for responses) and the sender's, if any.
MAIL_KEYS = {
    "mail_messages": ("id", "from.emailAddress.address"),
    "email_store": ("email_id", "from_email"),
    "response_store": ("thread_id", "from_email"),
    "triage_log": ("message_id", None),
    "domain_reviews": ("message_id", None),
    "model_outputs": ("message_id", None),
}


def sent_from(address: Column, domains: Sequence[str]) -> Column:
    """True if the text after the address's last ``@`` is one of ``domains``, whatever its case; subdomains differ."""
    domain = F.lower(F.regexp_extract(strip_outer_space(address), r"@([^@]+)\z", 1))
    return F.coalesce(domain.isin([d.strip().lower() for d in domains]), F.lit(False))


def customer_messages(emails: DataFrame, landed: DataFrame, domains: Sequence[str]) -> DataFrame:
    """The ids (``id``) of all messages that any stored or landed row attributes to the domains."""
    found = [
        table.where(sent_from(F.col(sender), domains)).select(F.col(key).alias("id"))
        for table, (key, sender) in ((emails, MAIL_KEYS["email_store"]), (landed, MAIL_KEYS["mail_messages"]))
    ]
    return found[0].unionByName(found[1]).where(F.col("id").isNotNull()).distinct()


def split_rows(name: str, table: DataFrame, messages: DataFrame, domains: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of the table ``name`` that stay, and how many go per id (table_name, id, removed_rows).

    Rows go by their message's id or their own sender, so landed rows without an id go
    too.  Responses are kept per thread and go by their sender alone.
    """
    key, sender = MAIL_KEYS[name]
    gone = sent_from(F.col(sender), domains) if sender else F.lit(False)
    marked = table
    if name != "response_store":
        marked = table.join(messages.select(F.col("id").alias("_message")), F.col(key) == F.col("_message"), "left")
        gone = gone | F.col("_message").isNotNull()
    removed = marked.where(gone).groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("removed_rows"))
    return marked.where(~gone).select(*table.columns), removed.select(F.lit(name).alias("table_name"), "id", "removed_rows")
