"""The writable table store of the ingest and triage jobs.

A job may not overwrite what it reads, so the store keeps three kinds of tables:

* tables of parts (emails, responses), to which runs add parts and in which
  a maintenance run or refresh puts one part in place of others;
* append-only tables (quarantine, decisions, outbox, read-flag updates);
* snapshot tables (counters), where each run writes a complete new snapshot folder and
  readers take the newest committed one.

Every job stages its change set under ``runs/`` before publishing it, which
cuts the lineage, makes the result re-readable without recomputation and lets
a rerun after a failure find what was already done.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.threads import HEAD_COLUMNS, first_two_messages
from tidemark.operators.totals import TOTALS
from tidemark.schemas import DECISION, EMAIL, EMAIL_COLUMNS, OUTBOX, RESPONSE, RESPONSE_COLUMNS
from tidemark.sources.parts import _jvm_fs, add_part, committed, current_parts, list_children, path_exists, unique_name, write_compact, written_by

THREAD_HEAD = StructType([f for f in EMAIL.fields if f.name in HEAD_COLUMNS])
RESPONSE_VERSION = StructType([*RESPONSE.fields, StructField("version", LongType())])


RESPONSE_FEED = (
    "fetched_at timestamp, thread_id string, change string, from_email string, folder string, "
    "old_seconds double, new_seconds double"
)


@dataclass(frozen=True)
class MailStore:
    """Paths of the stored tables under one root folder on shared storage."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def emails(self) -> str:
        return self._p("email_group")

    @property
    def responses(self) -> str:
        return self._p("email_response")

    @property
    def response_feed(self) -> str:
        return self._p("response_feed")

    @property
    def report_totals(self) -> str:
        return self._p("report_totals")

    def open_fetch(self, kind: str) -> str:
        return self._p(f"open_fetch/{kind}")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def decisions(self) -> str:
        return self._p("triage_decisions")

    @property
    def model_requests(self) -> str:
        return self._p("model_requests")

    @property
    def outbox(self) -> str:
        return self._p("outbox")

    @property
    def read_flags(self) -> str:
        return self._p("read_flags")

    @property
    def counters(self) -> str:
        return self._p("triage_counters")

    def run_path(self, kind: str, run_id: str) -> str:
        return self._p(f"runs/{kind}/{run_id}")

    # -- email table, partitioned by received_date, and what is kept of each part
    def email_parts(self, spark: SparkSession) -> list[str]:
        return current_parts(spark, self.emails)

    def read_emails(self, spark: SparkSession, parts: Sequence[str] | None = None) -> DataFrame:
        """All stored messages, or those of some of the table's parts."""
        parts = self.email_parts(spark) if parts is None else parts
        if not parts:
            return spark.createDataFrame([], EMAIL)
        return spark.read.schema(EMAIL).option("basePath", self.emails).parquet(*parts).select(*EMAIL_COLUMNS)

    def append_emails(self, rows: DataFrame, replaces: Sequence[str] = ()) -> None:
        """Add rows, partitioned by ``received_date``, in place of the parts in ``replaces``.

        The rebalance hint lets adaptive execution write few files per date:
        small dates are coalesced and a date hot with mail is split, so
        neither tiny files nor one oversized task appear.
        """
        add_part(rows.select(*EMAIL_COLUMNS).hint("rebalance", "received_date"), self.emails, replaces, ["received_date"])

    def email_summary(
        self, spark: SparkSession, kind: str, summarise: Callable[[DataFrame], DataFrame], schema: StructType, parts: Sequence[str]
    ) -> DataFrame:
        """``summarise`` of each given part of the email table, all together.

        A part never changes, so its summary is written once and kept: after a load only
        the new part is read.
        """
        kept = []
        for part in parts:
            path = f"{self._p(kind)}/{part.rpartition('/')[2]}"
            kept += committed_attempts(spark, path)[:1] or [_write_attempt(summarise(self.read_emails(spark, [part])), path)]
        return spark.read.schema(schema).parquet(*kept) if kept else spark.createDataFrame([], schema)

    def read_thread_heads(self, spark: SparkSession) -> DataFrame:
        """The first two messages per thread of every part of the email table, the thread's own first two among them."""
        def heads(emails: DataFrame) -> DataFrame:
            return first_two_messages(emails).select(*HEAD_COLUMNS)

        return self.email_summary(spark, "thread_heads", heads, THREAD_HEAD, self.email_parts(spark))

    # -- snapshot tables ---------------------------------------------------

    def latest_snapshot(self, spark: SparkSession, table: str, before: str | None = None) -> str | None:
        """The newest finished snapshot, or the newest one older than the snapshot ``before``."""
        names = sorted(
            n for n in list_children(spark, table) if n.startswith("snapshot=") and (before is None or n < before.rpartition("/")[2])
        )
        for name in reversed(names):
            candidate = f"{table}/{name}"
            if committed(spark, candidate):
                return candidate
        return None

    def read_snapshot(self, spark: SparkSession, table: str, schema: StructType, before: str | None = None) -> DataFrame:
        latest = self.latest_snapshot(spark, table, before)
        if latest is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(latest)

    def write_snapshot(self, df: DataFrame, table: str, made_from: Sequence[str] = ()) -> str:
        """Write ``df`` as a new snapshot, with the names of the parts it was ``made_from``."""
        path = f"{table}/{unique_name('snapshot')}"
        if made_from:
            names = df.sparkSession.createDataFrame([(n,) for n in made_from], "path string")
            names.coalesce(1).write.parquet(self._sources_of(path))
        write_compact(df, path)
        return path

    def _sources_of(self, snapshot: str) -> str:
        table, _, name = snapshot.rpartition("/")
        return f"{table}_sources/{name}"

    def snapshot_sources(self, spark: SparkSession, table: str) -> set[str]:
        """Parts that the latest snapshot of ``table`` was made from."""
        latest = self.latest_snapshot(spark, table)
        if latest is None or not path_exists(spark, self._sources_of(latest)):
            return set()
        return {r["path"] for r in spark.read.parquet(self._sources_of(latest)).collect()}

    def read_report_totals(self, spark: SparkSession) -> DataFrame:
        """Messages, responded messages and response seconds per folder and day."""
        return self.read_snapshot(spark, self.report_totals, TOTALS)

    # -- response table ----------------------------------------------------

    def response_parts(self, spark: SparkSession) -> list[str]:
        return current_parts(spark, self.responses)

    def read_responses(self, spark: SparkSession, parts: Sequence[str] | None = None) -> DataFrame:
        """The newest version of each response row, over all ``parts`` or those given."""
        base, *later = (self.response_parts(spark) if parts is None else parts) or [None]
        if base is None:
            return spark.createDataFrame([], RESPONSE)
        rows = spark.read.schema(RESPONSE).parquet(base)
        if not later:
            return rows
        changes = spark.read.schema(RESPONSE_VERSION).parquet(*later)
        newest = changes.groupBy("thread_id").agg(F.max_by(F.struct(*RESPONSE_COLUMNS), "version").alias("row"))
        return rows.join(newest, "thread_id", "left_anti").unionByName(newest.select("row.*"))

    def write_responses(self, rows: DataFrame, replaces: Sequence[str] = (), run_id: str = "") -> str:
        """Add new versions of response rows, or the whole table in place of the parts it was made from.

        A run with a ``run_id`` adds its rows once: a retry must not bring them back over newer ones.
        """
        done = written_by(rows.sparkSession, self.responses, run_id) if run_id else []
        versions = rows.select(*RESPONSE_COLUMNS, F.lit(time.time_ns()).alias("version"))
        return done[0] if done else add_part(versions, self.responses, replaces, run_id=run_id)

    def read_response_feed(self, spark: SparkSession) -> DataFrame:
        """Every response row that a fetch of the ingest stream added or changed."""
        if not path_exists(spark, self.response_feed):
            return spark.createDataFrame([], RESPONSE_FEED)
        return spark.read.schema(RESPONSE_FEED).parquet(self.response_feed).drop("batch", "attempt")

    # -- triage tables -----------------------------------------------------

    def read_decisions(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.decisions):
            return spark.createDataFrame([], DECISION)
        return spark.read.schema(DECISION).parquet(self.decisions)

    def read_flag_updates(self, spark: SparkSession) -> DataFrame:
        """Read-flag updates queued for the mail service (id, is_read, marked_at)."""
        if not path_exists(spark, self.read_flags):
            return spark.createDataFrame([], "id string, is_read boolean, marked_at timestamp")
        return spark.read.schema("id string, is_read boolean, marked_at timestamp").parquet(self.read_flags)

    def read_model_requests(self, spark: SparkSession) -> DataFrame:
        """Questions for a language model that triage still waits for."""
        if not path_exists(spark, self.model_requests):
            return spark.createDataFrame([], "id string, task string, prompt string")
        return spark.read.schema("id string, task string, prompt string").parquet(self.model_requests)

    def read_outbox(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.outbox):
            return spark.createDataFrame([], OUTBOX)
        return spark.read.schema(OUTBOX).parquet(self.outbox)


def committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """Finished writes of one step, oldest first."""
    attempts = [f"{path}/{name}" for name in sorted(list_children(spark, path)) if name.startswith("attempt=")]
    return [a for a in attempts if committed(spark, a)]


def _write_attempt(df: DataFrame, path: str) -> str:
    target = f"{path}/{unique_name('attempt')}"
    write_compact(df, target)
    return target


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """Keep ``df`` under ``path``, or return what a finished earlier attempt kept there.

    For steps whose input is fixed but whose result depends on tables that the step
    itself then changes.
    """
    done = committed_attempts(df.sparkSession, path) or [_write_attempt(df, path)]
    return df.sparkSession.read.schema(df.schema).parquet(done[0])


def stage(df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Keep the rows of ``df`` under ``path`` and return all rows kept there (a lineage cut).

    A step that runs again under the same path first recalls what earlier
    attempts kept, then adds only rows they lack: those with a new ``key``, or
    without a key those that differ.  A retried step thus sees the change set
    it had, and a reused name never hides new rows.  Nothing is deleted.
    """
    spark = df.sparkSession
    attempts = committed_attempts(spark, path)
    if attempts:
        kept = spark.read.schema(df.schema).parquet(*attempts)
        df = df.join(kept.select(key), key, "left_anti").select(*df.columns) if key else df.exceptAll(kept)
    return spark.read.schema(df.schema).parquet(*attempts, _write_attempt(df, path))


def stream_run_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for one micro-batch that no stream with another checkpoint shares."""
    query = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"stream-{query}-{batch_id:010d}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: folders and globs as given, a single file as a glob.

    File streams list a folder (or glob) for new files; a plain file path is
    rewritten to a glob that matches exactly that file.
    """
    fs, p = _jvm_fs(spark, path)
    if any(ch in path for ch in "*?[{") or not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"
