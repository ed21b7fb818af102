"""Readers with declared schemas (no inference, so no extra pass over the files)."""

from tidemark.sources.tables import (
    table_path, read_messages, read_export_lines, read_raw_events, read_source_orders,
    read_source_customers, read_export_files, read_table,
)

__all__ = ["table_path", "read_messages", "read_export_lines", "read_raw_events",
           "read_source_orders", "read_source_customers", "read_export_files", "read_table"]
