"""Scans of the mailbox's tables and the writable table store."""

from tidemark.sources.store import MailStore
from tidemark.sources.tables import (
    read_landed,
    read_message_page_files,
    read_reference_sheet,
    read_table,
    scan_emails,
    scan_responses,
)

__all__ = [
    "MailStore",
    "read_landed",
    "read_message_page_files",
    "read_reference_sheet",
    "read_table",
    "scan_emails",
    "scan_responses",
]
