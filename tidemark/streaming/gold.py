"""A gold mart that follows bronze: each batch corrects only the days that its changes touch.

Per order, a state table keeps the newest change, deletes included, in the partition of
its day. A batch's orders that really changed are written down first, with the day each one leaves. That
list stays as it is when the batch is repeated, so both tables come out the same. Then the listed
days of the state are rewritten, and gold's are summed anew from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timestamps import utc_date
from tidemark.operators.dedup import last_write_wins, newest_first
from tidemark.operators.layers import daily_rollup
from tidemark.plans.ingest import as_instant
from tidemark.schemas import BRONZE_EVENT, ORDERS_DAILY
from tidemark.sinks.batches import publish_batch, read_batches
from tidemark.sinks.events import clear_days, finish_replacing, replace_days, table_exists

STATE = "business_key string, event_id string, operation string, event_timestamp timestamp, payload string, day date"


def changed_orders(state: DataFrame, events: DataFrame) -> DataFrame:
    """The newest change of every key of ``events`` that is newer than the one in ``state``, and the ``old_day`` it leaves.

    Merged, not broadcast: the state would else pass through the driver with every batch.
    """
    columns = [c for c in state.columns if c != "day"]
    newest = last_write_wins(events, ["business_key"]).select(*columns, utc_date(F.col("event_timestamp")).alias("day"))
    held = state.select("business_key", newest_first(ingested=None).alias("held"), F.col("day").alias("old_day"))
    return newest.join(held.hint("merge"), "business_key", "left").where(
        F.col("held").isNull() | (newest_first(ingested=None) > F.col("held"))).drop("held")


def _replace(spark: SparkSession, rows: DataFrame, path: str, staging: str, schema, col: str, cluster: str, days: Sequence) -> None:
    """Make ``rows`` all that the table holds of ``days``."""
    left = {row[0] for row in rows.select(col).distinct().collect()}
    if left:
        replace_days(rows, path, staging, schema=schema, partition_col=col, cluster_cols=(cluster,))
    clear_days(spark, path, [d for d in days if d not in left], schema=schema, partition_col=col)


def start_gold_load(spark: SparkSession, bronze_path: str, gold_path: str, checkpoint_path: str, *, now=None,
                    entity: str = "orders", available_now: bool = True) -> StreamingQuery:
    """Keep the daily mart at ``gold_path`` up to date with bronze; returns the running query.

    Under ``checkpoint_path`` also lie the state and the lists of changed orders. Read gold by its declared schema.
    """
    state_path, changes_path, staging = (f"{checkpoint_path}/{x}" for x in ("state", "changes", "staging"))
    state_schema = spark.createDataFrame([], STATE).schema
    layouts = ((state_path, f"{staging}/state", state_schema, "day", "business_key"),
               (gold_path, f"{staging}/gold", ORDERS_DAILY, "order_date", "region"))

    def state() -> DataFrame:
        if not table_exists(spark, state_path):
            return spark.createDataFrame([], state_schema)
        return spark.read.schema(state_schema).parquet(state_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        for path, stage, schema, col, cluster in layouts:
            finish_replacing(spark, path, stage, schema=schema, partition_col=col, cluster_cols=(cluster,))
        publish_batch(changed_orders(state(), batch.where(F.col("source_table") == entity)), changes_path, batch_id)
        changes = read_batches(spark, changes_path, f"{STATE}, old_day date").where(F.col("batch") == batch_id)
        # one value for each day that orders enter or leave
        days = sorted({d for row in changes.select("day", "old_day").distinct().collect() for d in row if d})
        if not days:
            return
        stay = state().where(F.col("day").isin(days)).join(
            changes.select("business_key").hint("merge"), "business_key", "left_anti")
        _replace(spark, stay.unionByName(changes.drop("old_day", "batch")), *layouts[0], days)
        live = state().where(F.col("day").isin(days) & (F.col("operation") != "delete"))
        gold = daily_rollup(live, date_col="event_timestamp", loaded_at=as_instant(now) if now is not None else None)
        _replace(spark, gold, *layouts[1], days)

    writer = spark.readStream.schema(BRONZE_EVENT).parquet(bronze_path).writeStream.option(
        "checkpointLocation", f"{checkpoint_path}/query").foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
