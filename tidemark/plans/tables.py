"""Lazy access to the mailbox tables of one tables folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.operators.folders import require_resolved, resolve_folders, root_folder_id
from tidemark.session import use_utc
from tidemark.sources.tables import read_landed, read_table, table_path


class MailTables:
    """The mailbox tables under ``tables_dir`` (Parquet, one per name)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @property
    def landed(self) -> DataFrame:
        return read_landed(self.spark, self.path("mail_messages"))

    @property
    def directory(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "mail_folders")

    @property
    def watched(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "watched_folders")

    @property
    def emails(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "email_store")

    @property
    def responses(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "response_store")

    @property
    def sheet(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "shipment_sheet")

    @property
    def log(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "triage_log")

    @property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "domain_reviews")

    @property
    def outputs(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "model_outputs")

    @cached_property
    def folder_rows(self) -> list[Row]:
        """The resolved watched folders (configuration-sized); raises on unknown names."""
        return require_resolved(resolve_folders(self.directory, self.watched))

    @cached_property
    def root_id(self) -> str:
        return root_folder_id(self.directory)
