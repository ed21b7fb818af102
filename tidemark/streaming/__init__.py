"""Structured Streaming: the change-stream ingest and the file-driven bronze and gold loads."""

from tidemark.streaming.bronze import start_bronze_load
from tidemark.streaming.ingest import (
    StreamIngest, close_windows, daily_ledger, fold_late_events, ingest_totals, start_ingest,
)
from tidemark.streaming.late import start_late_rows

__all__ = ["start_late_rows", "start_bronze_load", "StreamIngest", "close_windows", "daily_ledger", "fold_late_events", "ingest_totals", "start_ingest"]
