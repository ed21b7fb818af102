"""Record sinks: dead letters and alerts, both as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_dead_letters(dead: DataFrame, prefix: str) -> None:
    """Append ``(raw, error, ts, ...)`` records as JSON-lines files under ``prefix``.

    Extra columns (a file path and line number, say) are written along.
    """
    dead.write.mode("append").json(prefix)


def publish_alerts(alerts: DataFrame, path: str) -> None:
    """Append alert records ``(kind, alert_json, published_at)`` as JSON lines."""
    alerts.select("kind", "alert_json", F.current_timestamp().alias("published_at")) \
        .write.mode("append").json(path)
