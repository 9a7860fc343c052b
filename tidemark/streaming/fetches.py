"""Whole mailbox fetches as the unit of streaming work.

Files of one fetch may arrive in any number of triggers.  The newest fetch is open: its
rows are held back until a row of a newer fetch arrives, or until the last fetch is
closed by hand.  Rows that come for a fetch already loaded are passed on at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.parts import unique_name, write_compact, written_by
from tidemark.sources.store import MailStore


def complete_fetches(rows: DataFrame, arrived: DataFrame, store: MailStore, kind: str, run_id: str) -> DataFrame:
    """Rows of complete fetches among ``rows`` and those held back before; the rest is held.

    ``arrived`` are all rows of the batch, as a fetch may bring nothing that is in
    ``rows``.  A batch retried under the same ``run_id`` gets the same rows again: what it
    held back itself is left out, so nothing but the open fetch needs to be kept.
    """
    spark, table = rows.sparkSession, store.open_fetch(kind)
    own = written_by(spark, table, run_id)
    held = store.read_snapshot(spark, table, rows.schema, before=own[0] if own else None)
    fetches = arrived.select("fetched_at").unionByName(held.select("fetched_at"))
    newest = F.timestamp_micros(F.lit(fetches.agg(F.unix_micros(F.max("fetched_at"))).first()[0]).cast("long"))
    known = held.unionByName(rows)
    if not own:
        write_compact(known.where(F.col("fetched_at") == newest), f"{table}/{unique_name('snapshot', run_id)}")
    return known.where(F.col("fetched_at") < newest)


def held_fetch(store: MailStore, like: DataFrame, kind: str) -> tuple[str, DataFrame] | None:
    """The fetch held back, with a name for the run that loads it."""
    latest = store.latest_snapshot(like.sparkSession, store.open_fetch(kind))
    if latest is None:
        return None
    return f"close-{latest.rpartition('=')[2]}", like.sparkSession.read.schema(like.schema).parquet(latest)
