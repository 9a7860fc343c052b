"""Structured Streaming jobs: incremental ingest, continuous triage, running counters."""

from tidemark.streaming.ingest import close_last_fetch, start_mail_ingest
from tidemark.streaming.triage import close_last_triage_fetch, start_counter_stream, start_triage_stream

__all__ = ["close_last_fetch", "close_last_triage_fetch", "start_counter_stream", "start_mail_ingest", "start_triage_stream"]
