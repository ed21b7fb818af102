"""The file-driven bronze load reads only new raw files and holds each event id once."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.schemas import BRONZE_EVENT, RAW_EVENT_COLUMNS
from tidemark.session import run_dir
from tidemark.sinks.events import write_clustered
from tidemark.sources.tables import read_raw_events, table_path
from tidemark.streaming import start_bronze_load


def test_two_raw_loads_give_each_event_once(spark, sf001):
    base = run_dir(spark, "test-bronze-stream")
    raw = read_raw_events(spark, table_path(sf001, "raw_events")).select(*RAW_EVENT_COLUMNS)
    cutoff = F.lit(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))
    raw_path, bronze_path, ckpt = f"{base}/raw", f"{base}/bronze", f"{base}/checkpoint"

    def load():
        start_bronze_load(spark, raw_path, bronze_path, ckpt, now="2026-04-01 00:00:00").awaitTermination()
        return spark.read.schema(BRONZE_EVENT).parquet(bronze_path)

    write_clustered(raw.where(F.col("ingested_at") < cutoff), raw_path, partition_col="partition_date")
    first = load().count()
    write_clustered(raw.where(F.col("ingested_at") >= cutoff), raw_path, partition_col="partition_date")
    bronze = load()
    assert bronze.count() == bronze.select("event_id").distinct().count()
    assert bronze.count() == raw.select("event_id").distinct().count() > first > 0
    assert load().count() == bronze.count()
