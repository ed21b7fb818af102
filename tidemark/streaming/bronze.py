"""Incremental bronze load driven by the raw table's files.

A file-source stream over the raw table remembers, in its checkpoint, which
raw files it has already loaded; each run therefore reads
only files added since the last one. Rows are shaped as bronze, kept once per
event id (earliest ingestion) and appended unless bronze holds their id under
any day, which a ledger of ids tells. Unlike the batch anti-join, the work per run grows with the
new raw files, not with the whole history on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.dedup import first_arrival
from tidemark.operators.layers import to_bronze
from tidemark.plans.ingest import as_instant
from tidemark.schemas import BRONZE_COLUMNS, BRONZE_EVENT, RAW_EVENT, RAW_EVENT_COLUMNS
from tidemark.sinks.ledger import EventLedger


def start_bronze_load(spark: SparkSession, raw_path: str, bronze_path: str, checkpoint_path: str,
                      *, now=None, available_now: bool = True,
                      max_files_per_trigger: int | None = None, buckets: int = 64) -> StreamingQuery:
    """Load raw files not loaded before into bronze; returns the running query.

    The ledger of bronze's event ids lies beside the table, at ``<bronze_path>_ids``.
    """
    loaded_at = as_instant(now) if now is not None else None
    ledger = EventLedger(spark, f"{bronze_path}_ids", bronze_path, BRONZE_EVENT, buckets=buckets)
    reader = spark.readStream.schema(RAW_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(raw_path)

    def load(batch: DataFrame, epoch_id: int) -> None:
        once = first_arrival(batch.select(*RAW_EVENT_COLUMNS), key="event_id", arrival="ingested_at",
                             tie="event_timestamp", count_col=None)
        ledger.append(to_bronze(once.select(*RAW_EVENT_COLUMNS), loaded_at).select(*BRONZE_COLUMNS))

    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
