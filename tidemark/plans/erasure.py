"""The job behind a customer's request to have their mail erased."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tidemark.operators.erasure import MAIL_KEYS, customer_messages, split_rows
from tidemark.sources.store import stage_once


@dataclass
class Erasure:
    removed: DataFrame
    tables: dict[str, DataFrame]


def erase_customer_mail(tables: Mapping[str, DataFrame], domains: Sequence[str], run_dir: str) -> Erasure:
    """Write every table of ``MAIL_KEYS`` anew under ``run_dir`` without the mail of the customer's ``domains``.

    Returns the new tables and the list of what they lack: table_name, id, removed_rows.
    A run that was stopped goes on when started again with the same ``run_dir``: finished
    tables are kept, the others written.  The given tables are not changed; whoever owns
    them puts the new ones in their place and deletes the old files.
    """
    messages = stage_once(customer_messages(tables["email_store"], tables["mail_messages"], domains), f"{run_dir}/messages")
    split = {name: split_rows(name, tables[name], messages, domains) for name in MAIL_KEYS}
    removed = stage_once(reduce(DataFrame.unionByName, [gone for _, gone in split.values()]), f"{run_dir}/removed")
    return Erasure(removed, {name: stage_once(kept, f"{run_dir}/{name}") for name, (kept, _) in split.items()})
