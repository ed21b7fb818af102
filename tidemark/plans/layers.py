"""Layer refresh: raw -> bronze (incremental) -> silver -> gold, with assertions.

Bronze is loaded incrementally: the first run takes every raw row, later
runs append what is new. Two strategies exist:

* ``anti_join`` (default): every event id bronze does not hold yet, once,
  whatever its event time -- late rows are not lost;
* ``high_water_mark``: only rows strictly newer than bronze's latest event
  time, a cheaper rule that skips late rows for good.

Silver (current orders) and gold (daily mart) are rebuilt whole. After each
layer its unique-key and not-null assertions run and are reported; a failing
assertion does not undo the load.

With ``state_path``, silver is not recomputed from all of bronze: a state
table keeps the newest change of every key, deletes included, and each run
merges only the rows bronze just received into it. Last-write-wins is a max,
so the merge gives exactly the full recomputation (a kept tombstone stops a
late, older insert from reviving a deleted key), while the work per refresh
scales with the number of keys and new rows instead of the whole history.
Beside the state lies the number of bronze rows it covers. A run that died after
its bronze append leaves the two apart, and the next run rebuilds the state from bronze.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_date
from tidemark.operators.assertions import LAYER_ASSERTIONS, assertion_summary
from tidemark.operators.dedup import first_arrival
from tidemark.operators.layers import daily_rollup, entity_current_state, to_bronze
from tidemark.operators.state import newest_change
from tidemark.plans.ingest import as_instant
from tidemark.schemas import BRONZE_COLUMNS, BRONZE_EVENT, CURRENT_STATE, ORDERS_DAILY, RAW_EVENT_COLUMNS
from tidemark.sinks.events import table_exists, write_clustered

EPOCH = "1970-01-01 00:00:00"


def bronze_increment(raw: DataFrame, bronze: DataFrame | None, loaded_at: Column,
                     strategy: str = "anti_join") -> DataFrame:
    """Raw rows a bronze load appends, shaped as bronze rows."""
    if bronze is None:
        return to_bronze(raw, loaded_at)
    if strategy == "high_water_mark":
        mark = bronze.agg(F.coalesce(F.max("event_timestamp"), F.lit(EPOCH).cast("timestamp"))).scalar()
        return to_bronze(raw.where(F.col("event_timestamp") > mark), loaded_at)
    if strategy != "anti_join":
        raise ValueError(f"unknown bronze strategy {strategy!r}")
    unseen = raw.join(bronze.select("event_id"), "event_id", "left_anti")
    once = first_arrival(unseen.select(*RAW_EVENT_COLUMNS), key="event_id", arrival="ingested_at",
                         tie="event_timestamp", count_col=None)
    return to_bronze(once.select(*RAW_EVENT_COLUMNS), loaded_at)


def assertion_report(df: DataFrame, layer: str) -> dict:
    """Run a layer's assertions in one pass; returns the violation count and null counts."""
    keys, required = LAYER_ASSERTIONS[layer]
    row = assertion_summary(df, keys, required).first()
    return {
        "unique_violations": row["unique_violations"],
        "null_counts": {c: row[f"{c}_nulls"] for c in required},
    }


@dataclass
class RefreshResult:
    """The gold table after a refresh, the bronze rows appended and the assertion results."""

    gold: DataFrame
    bronze_appended: int
    assertions: dict = field(default_factory=dict)


_STATE_COLUMNS = ("business_key", "event_id", "operation", "event_timestamp", "payload")


def _rows_covered(spark: SparkSession, state_path: str) -> int | None:
    """Bronze rows that the stored state accounts for, or None without a finished state."""
    path = f"{state_path}_coverage"
    return spark.read.parquet(path).first()[0] if table_exists(spark, path) else None


def merged_state(spark: SparkSession, state_path: str, increment: DataFrame, bronze: DataFrame,
                 entity: str, complete: bool = True) -> DataFrame:
    """Newest change per key (deletes kept) after this run, checkpointed.

    From the stored state plus this run's bronze rows when a state exists and is
    ``complete`` (covers every earlier bronze row), else from all of bronze.
    """
    if complete and table_exists(spark, state_path):
        previous = spark.read.parquet(state_path).select(*_STATE_COLUMNS)
        new_rows = increment.where(F.col("source_table") == F.lit(entity)).select(*_STATE_COLUMNS)
        source = previous.unionByName(new_rows)
    else:
        source = bronze.where(F.col("source_table") == F.lit(entity)).select(*_STATE_COLUMNS)
    # materialised before the state path is overwritten with it
    return newest_change(source, keys=("business_key",),
                         carry=("event_id", "operation", "event_timestamp", "payload")).checkpoint()


def load_bronze(spark: SparkSession, raw: DataFrame, bronze_path: str, loaded_at: Column,
                strategy: str = "anti_join") -> tuple[DataFrame, int]:
    """Append to bronze what it lacks of ``raw``; returns those rows and their number."""
    existing = spark.read.schema(BRONZE_EVENT).parquet(bronze_path) \
        if table_exists(spark, bronze_path) else None
    increment = bronze_increment(raw.select(*RAW_EVENT_COLUMNS), existing, loaded_at, strategy) \
        .select(*BRONZE_COLUMNS)
    if existing is None:
        # first load: nothing depends on bronze's prior state, write straight through
        write_clustered(increment, bronze_path, partition_col="partition_date",
                        cluster_cols=("source_table", "business_key"))
        increment = spark.read.schema(BRONZE_EVENT).parquet(bronze_path).select(*BRONZE_COLUMNS)
        return increment, increment.count()
    # the increment is defined by bronze before this append: materialise it first
    increment = increment.checkpoint()
    appended = increment.count()
    if appended:
        write_clustered(increment, bronze_path, partition_col="partition_date",
                        cluster_cols=("source_table", "business_key"))
    return increment, appended


def refresh_layers(spark: SparkSession, raw: DataFrame, bronze_path: str, silver_path: str,
                   gold_path: str, *, now=None, strategy: str = "anti_join",
                   entity: str = "orders", state_path: str | None = None) -> RefreshResult:
    """Load bronze from ``raw``, rebuild silver and gold, assert after each layer."""
    loaded_at = as_instant(now) if now is not None else F.current_timestamp()
    increment, appended = load_bronze(spark, raw, bronze_path, loaded_at, strategy)
    bronze = spark.read.schema(BRONZE_EVENT).parquet(bronze_path).select(*BRONZE_COLUMNS) \
        if table_exists(spark, bronze_path) else increment
    report = {"bronze": assertion_report(bronze, "bronze")}

    if state_path:
        total = bronze.count()
        complete = _rows_covered(spark, state_path) == total - appended
        state = merged_state(spark, state_path, increment, bronze, entity, complete)
        if appended or not complete:
            write_clustered(state, state_path, partition_col=None, cluster_cols=("business_key",),
                            mode="overwrite")
            spark.range(1).select(F.lit(total).cast("bigint").alias("bronze_rows")) \
                .write.mode("overwrite").parquet(f"{state_path}_coverage")
        silver = state.where(F.col("operation") != "delete").select(
            "business_key", "operation", F.col("event_timestamp").alias("effective_at"),
            "payload", loaded_at.alias("silver_loaded_at"))
    else:
        silver = entity_current_state(bronze, entity, loaded_at, payload_col="payload")
    silver = silver.withColumn("effective_date", utc_date(F.col("effective_at")))
    write_clustered(silver, silver_path, partition_col="effective_date",
                    cluster_cols=("business_key",), mode="overwrite")
    silver_table = spark.read.schema(CURRENT_STATE).parquet(silver_path).select(*CURRENT_STATE.fieldNames())
    report["silver"] = assertion_report(silver_table, "silver")

    gold = daily_rollup(silver_table, loaded_at=loaded_at)
    write_clustered(gold, gold_path, partition_col="order_date", cluster_cols=("region",),
                    mode="overwrite")
    gold_table = spark.read.schema(ORDERS_DAILY).parquet(gold_path).select(*ORDERS_DAILY.fieldNames())
    report["gold"] = assertion_report(gold_table, "gold")
    return RefreshResult(gold_table, appended, report)
