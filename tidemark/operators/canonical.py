"""Shape valid envelopes into canonical event rows (the raw table's format)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_date
from tidemark.schemas import RAW_EVENT_COLUMNS


def to_canonical(envelopes: DataFrame, now: Column | None = None) -> DataFrame:
    """Envelope columns -> the ten canonical columns, in table order.

    A missing ingestion time becomes ``now`` (default: the current time),
    ``payload`` / ``payload_before`` become ``payload_json`` /
    ``payload_before_json`` (``{}`` stays ``{}``, null stays null) and
    ``partition_date`` is the UTC date of the event time, whatever offset the
    envelope's text carried.
    """
    filled = now if now is not None else F.current_timestamp()
    return envelopes.select(
        "event_id", "event_timestamp",
        F.coalesce(F.col("ingested_at"), filled).alias("ingested_at"),
        "source_table", "business_key", "operation",
        F.col("payload").alias("payload_json"),
        F.col("payload_before").alias("payload_before_json"),
        F.coalesce(F.col("schema_version"), F.lit(1).cast("bigint")).alias("schema_version"),
        utc_date(F.col("event_timestamp")).alias("partition_date"),
    ).select(*RAW_EVENT_COLUMNS)
