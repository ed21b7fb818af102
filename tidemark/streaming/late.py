"""Event-time dedup on a stream that drops rows behind its watermark and counts them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import decode, valid_envelopes
from tidemark.operators.dedup import newest_first
from tidemark.schemas import ENVELOPE_COLUMNS, MESSAGE
from tidemark.streaming.ingest import DEFAULT_KEYS


def start_late_rows(spark: SparkSession, source_path: str, output_path: str,
                    checkpoint_path: str, *, watermark_delay: str = "1 hour",
                    window: str = "600 seconds", max_files_per_trigger: int | None = None
                    ) -> StreamingQuery:
    """Event-time windowed dedup with a watermark on ``event_timestamp``.

    Rows whose window ended before the watermark are dropped by the
    aggregation and counted in the query progress
    (``stateOperators[].numRowsDroppedByWatermark``). A micro-batch judges
    lateness against the watermark of the batch before it, so a row is
    dropped once it arrives two batches after the watermark passed it.
    Winners are written as Parquet with ``window_start``.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    valid = valid_envelopes(decode(reader.parquet(source_path)), keep=("arrival_ts",))
    values = [c for c in ENVELOPE_COLUMNS if c not in DEFAULT_KEYS]
    winners = valid.withWatermark("event_timestamp", watermark_delay) \
        .groupBy(*DEFAULT_KEYS, F.window("event_timestamp", window).alias("w")) \
        .agg(F.max_by(F.struct(*values), newest_first()).alias("_winner"),
             F.count(F.lit(1)).alias("events")) \
        .select(*DEFAULT_KEYS, F.col("w.start").alias("window_start"), "_winner.*", "events")
    return winners.writeStream.outputMode("append").format("parquet") \
        .option("checkpointLocation", checkpoint_path).option("path", output_path) \
        .trigger(availableNow=True).start()
