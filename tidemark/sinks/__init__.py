"""Writers: clustered day-partitioned tables, idempotent event loads, dead letters, alerts."""

from tidemark.sinks.events import (
    write_clustered, append_new_events, rebuild_days, table_exists,
)
from tidemark.sinks.records import write_dead_letters, publish_alerts

__all__ = ["write_clustered", "append_new_events", "rebuild_days", "table_exists",
           "write_dead_letters", "publish_alerts"]
