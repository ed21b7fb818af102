"""Reports that run a load into a fresh folder and return what it wrote.

Each run gets its own folder under the session's shared checkpoint folder
(:func:`tidemark.session.run_dir`); its tables stay there for inspection.
Intermediate results that a later write would change are cut from their
lineage with ``checkpoint()`` before the write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.checksums import row_hash
from tidemark.functions.timestamps import utc_date
from tidemark.operators.canonical import to_canonical
from tidemark.operators.decode import dead_letters, decode, valid_envelopes
from tidemark.operators.layers import daily_rollup, entity_current_state, to_bronze
from tidemark.operators.marts import daily_stock
from tidemark.operators.reconcile import SOURCE_MEMBERS, checksum_tree, repair_events, source_rows
from tidemark.operators.service_level import hourly_lags, rolling_service_level
from tidemark.plans.erasure import forget_customers
from tidemark.plans.ingest import DEDUP_WINDOW_SECONDS, as_instant, run_backfill
from tidemark.plans.layers import assertion_report, bronze_increment, load_bronze, refresh_layers
from tidemark.plans.replay import replay_dead_letters
from tidemark.plans.reports import DEFAULT_NOW, current_order_rows, source_order_rows
from tidemark.plans.validation import default_target_date, utc_instant, validation_report, validation_scope
from tidemark.schemas import (
    BRONZE_COLUMNS, BRONZE_EVENT, CURRENT_STATE, ORDERS_DAILY, RAW_EVENT, RAW_EVENT_COLUMNS,
)
from tidemark.sinks.records import publish_alerts
from tidemark.session import run_dir
from tidemark.sinks.events import append_new_events, rebuild_days, write_clustered
from tidemark.sources.tables import (
    read_export_lines, read_messages, read_raw_events, read_source_customers, read_table, table_path,
)


def _read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_EVENT).parquet(path).select(*RAW_EVENT_COLUMNS)


def backfill(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
             window_seconds: int | None = DEDUP_WINDOW_SECONDS, runs: int = 1) -> DataFrame:
    """Backfill the export lines into an empty raw table ``runs`` times; return the table."""
    base = run_dir(spark, "backfill")
    lines = read_export_lines(spark, table_path(tables_dir, "backfill_lines"))
    raw_path, dead_path = f"{base}/raw_events", f"{base}/dead_letters"
    for run in range(runs):
        result = run_backfill(lines, raw_path, dead_path, now=now, window_seconds=window_seconds)
        _record_counters(spark, {**result.counters, "rows_written": result.rows_written, "run": run + 1},
                         f"{base}/counters")
    return _read_raw_table(spark, raw_path)


def _record_counters(spark: SparkSession, counters: dict, path: str) -> None:
    """Append one run's counters as a JSON record (one small row)."""
    spark.createDataFrame([{k: int(v) for k, v in counters.items()}]).write.mode("append").json(path)


def backfill_replay(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The backfill run twice into one table: the second run adds nothing."""
    return backfill(spark, tables_dir, now=now, runs=2)


def backfill_single_window(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The backfill without time windows: one row per (source table, business key)."""
    return backfill(spark, tables_dir, now=now, window_seconds=None)


def backfill_dead_letter_files(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The dead-letter JSON-lines files a backfill writes, read back."""
    base = run_dir(spark, "backfill-dead-letters")
    lines = read_export_lines(spark, table_path(tables_dir, "backfill_lines"))
    run_backfill(lines, f"{base}/raw_events", f"{base}/dead_letters", now=now)
    return spark.read.schema("raw string, error string, ts timestamp").json(f"{base}/dead_letters")


def backfill_to_gold(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Export lines -> raw table -> bronze, silver, gold; return gold."""
    base = run_dir(spark, "backfill-to-gold")
    lines = read_export_lines(spark, table_path(tables_dir, "backfill_lines"))
    raw_path = f"{base}/raw_events"
    run_backfill(lines, raw_path, f"{base}/dead_letters", now=now)
    result = refresh_layers(spark, _read_raw_table(spark, raw_path), f"{base}/bronze",
                            f"{base}/silver", f"{base}/gold", now=now)
    return result.gold


def refresh(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, runs: int = 1,
            first_cutoff=None) -> DataFrame:
    """Refresh bronze, silver (through its key state) and gold from the raw table; return gold.

    ``first_cutoff`` makes the first run see only rows ingested before it, so
    later runs exercise the incremental path.
    """
    base = run_dir(spark, "refresh-layers")
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events"))
    result = None
    for i in range(runs):
        seen = raw.where(F.col("ingested_at") < as_instant(first_cutoff)) \
            if first_cutoff is not None and i == 0 else raw
        result = refresh_layers(spark, seen, f"{base}/bronze", f"{base}/silver", f"{base}/gold",
                                now=now, state_path=f"{base}/orders_state")
        for layer, report in result.assertions.items():
            _assertions_table(spark, report, layer, f"{base}/assertions")
    return result.gold


def refresh_after_interruption(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                               first_cutoff="2026-03-16 00:00:00") -> DataFrame:
    """Gold after a refresh, one that ended right after its bronze append, and a complete one."""
    base = run_dir(spark, "refresh-interrupted")
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events"))
    paths = (f"{base}/bronze", f"{base}/silver", f"{base}/gold")
    early = raw.where(F.col("ingested_at") < as_instant(first_cutoff))
    refresh_layers(spark, early, *paths, now=now, state_path=f"{base}/orders_state")
    load_bronze(spark, raw, paths[0], as_instant(now))
    return refresh_layers(spark, raw, *paths, now=now, state_path=f"{base}/orders_state").gold


def _two_bronze_runs(spark: SparkSession, tables_dir: str, cutoff, now, strategy: str) -> DataFrame:
    base = run_dir(spark, f"bronze-{strategy.replace('_', '-')}")
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events")).select(*RAW_EVENT_COLUMNS)
    loaded_at = as_instant(now)
    bronze_path = f"{base}/bronze"
    first = to_bronze(raw.where(F.col("ingested_at") < as_instant(cutoff)), loaded_at)
    write_clustered(first.select(*BRONZE_COLUMNS), bronze_path, partition_col="partition_date",
                    cluster_cols=("source_table", "business_key"))
    existing = spark.read.schema(BRONZE_EVENT).parquet(bronze_path)
    # materialised before the append: the increment is defined by the table's state before it
    appended = bronze_increment(raw, existing, loaded_at, strategy).select(*BRONZE_COLUMNS).checkpoint()
    write_clustered(appended, bronze_path, partition_col="partition_date",
                    cluster_cols=("source_table", "business_key"))
    return appended


def bronze_high_water_mark(spark: SparkSession, tables_dir: str, cutoff="2026-03-16 00:00:00",
                           now=DEFAULT_NOW) -> DataFrame:
    """Rows the high-water-mark bronze load appends on its second run."""
    return _two_bronze_runs(spark, tables_dir, cutoff, now, "high_water_mark")


def bronze_incremental_anti_join(spark: SparkSession, tables_dir: str,
                                 cutoff="2026-03-16 00:00:00", now=DEFAULT_NOW) -> DataFrame:
    """Rows the anti-join bronze load appends on its second run."""
    return _two_bronze_runs(spark, tables_dir, cutoff, now, "anti_join")


def rebuild_raw_days(spark: SparkSession, tables_dir: str,
                     days: Sequence[str] = ("2026-03-20",)) -> DataFrame:
    """Copy the raw table, rebuild ``days`` with one row per event id; return the table."""
    base = run_dir(spark, "rebuild-days")
    target = f"{base}/raw_events"
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events")).select(*RAW_EVENT_COLUMNS)
    write_clustered(raw, target, partition_col="partition_date",
                    cluster_cols=("source_table", "business_key"))
    chosen = [dt.date.fromisoformat(str(d)) for d in days]
    rebuild_days(spark, target, chosen, f"{base}/staging", schema=RAW_EVENT)
    return _read_raw_table(spark, target)


def repair_from_source(spark: SparkSession, tables_dir: str, snapshot_at="2026-04-01 00:00:00",
                       runs: int = 1) -> DataFrame:
    """Append the changes that bring a copy of the raw table in line with the source snapshots.

    Returns what the last of ``runs`` appended; after the first there is nothing left to repair.
    """
    target, at = f"{run_dir(spark, 'repair')}/raw_events", as_instant(snapshot_at)
    write_clustered(read_raw_events(spark, table_path(tables_dir, "raw_events")).select(*RAW_EVENT_COLUMNS), target,
                    partition_col="partition_date", cluster_cols=("source_table", "business_key"))
    wanted = reduce(DataFrame.unionByName, (
        source_rows(read_table(spark, table_path(tables_dir, f"source_{table}")), table) for table in SOURCE_MEMBERS))
    for _ in range(runs):
        # materialised before the append, which changes the table it is computed from
        repairs = to_canonical(repair_events(_read_raw_table(spark, target), wanted, at)).checkpoint()
        append_new_events(repairs, target, schema=RAW_EVENT)
    return repairs.select("source_table", "business_key", "operation", "event_timestamp", "payload_json")


def reconcile_order_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the orders that drifted from the source by checksums of ever finer groups."""
    columns = [F.col(c) for c in ("order_id", "amount", "status")]
    source, target = (orders(spark, tables_dir).select(F.col("order_id").cast("string").alias("id"), row_hash(*columns).alias(
        "row_hash")) for orders in (source_order_rows, current_order_rows))
    return checksum_tree(source, target, run_dir(spark, "reconcile-tree"))


def rolling_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly summaries of the ingestion lag; return its 95th percentile over every seven days, from them alone."""
    path = f"{run_dir(spark, 'lag-summaries')}/hours"
    hourly_lags(read_raw_events(spark, table_path(tables_dir, "raw_events"))).write.parquet(path)
    return rolling_service_level(spark.read.parquet(path))


def _assertions_table(spark: SparkSession, report: dict, layer: str, path: str) -> None:
    rows = [(layer, "unique_key", None, int(report["unique_violations"]))] + [
        (layer, "not_null", col, int(n)) for col, n in report["null_counts"].items()]
    spark.createDataFrame(rows, "layer string, assertion string, column_name string, violations long") \
        .write.mode("append").json(path)


def bronze_first_load(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Load every raw event into an empty bronze table, assert, return the table."""
    base = run_dir(spark, "bronze-load")
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events")).select(*RAW_EVENT_COLUMNS)
    write_clustered(to_bronze(raw, as_instant(now)).select(*BRONZE_COLUMNS), f"{base}/bronze",
                    partition_col="partition_date", cluster_cols=("source_table", "business_key"))
    bronze = spark.read.schema(BRONZE_EVENT).parquet(f"{base}/bronze").select(*BRONZE_COLUMNS)
    _assertions_table(spark, assertion_report(bronze, "bronze"), "bronze", f"{base}/assertions")
    return bronze


def silver_orders_load(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Full refresh of the silver orders table from the raw table; return it."""
    base = run_dir(spark, "silver-load")
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events"))
    silver = entity_current_state(raw, "orders", as_instant(now)) \
        .withColumn("effective_date", utc_date(F.col("effective_at")))
    write_clustered(silver, f"{base}/silver", partition_col="effective_date",
                    cluster_cols=("business_key",), mode="overwrite")
    table = spark.read.schema(CURRENT_STATE).parquet(f"{base}/silver").select(*CURRENT_STATE.fieldNames())
    _assertions_table(spark, assertion_report(table, "silver"), "silver", f"{base}/assertions")
    return table


def gold_orders_load(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Full refresh of the gold daily mart from the raw table; return it."""
    silver = silver_orders_load(spark, tables_dir, now)
    base = run_dir(spark, "gold-load")
    gold = daily_rollup(silver, loaded_at=as_instant(now))
    write_clustered(gold, f"{base}/gold", partition_col="order_date", cluster_cols=("region",),
                    mode="overwrite")
    table = spark.read.schema(ORDERS_DAILY).parquet(f"{base}/gold").select(*ORDERS_DAILY.fieldNames())
    _assertions_table(spark, assertion_report(table, "gold"), "gold", f"{base}/assertions")
    return table


def _validate(spark: SparkSession, tables_dir: str, now, target_date):
    base = run_dir(spark, "validate-load")
    raw = read_raw_events(spark, table_path(tables_dir, "raw_events"))
    now_ts = utc_instant(now)
    target = dt.date.fromisoformat(str(target_date)) if target_date else default_target_date(now_ts)
    scoped = validation_scope(raw, target, now_ts).persist()
    try:
        report, alerts = validation_report(scoped, now_ts, target)
        report = report.checkpoint()
        alerts = alerts.checkpoint()
        publish_alerts(alerts, f"{base}/alerts")
    finally:
        scoped.unpersist()
    return report, spark.read.schema("kind string, alert_json string").json(f"{base}/alerts")


def validate_load(spark: SparkSession, tables_dir: str, now="2026-03-21 06:00:00",
                  target_date=None) -> DataFrame:
    """Run post-load validation, publish alerts, return the report."""
    report, _ = _validate(spark, tables_dir, now, target_date)
    return report


def validation_alerts(spark: SparkSession, tables_dir: str, now="2026-03-21 06:00:00",
                      target_date=None) -> DataFrame:
    """Run post-load validation and return the alert records it published."""
    _, alerts = _validate(spark, tables_dir, now, target_date)
    return alerts


def stock_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily stock mart, partitioned by day, and return it."""
    target = f"{run_dir(spark, 'stock')}/stock_daily"
    mart = daily_stock(read_raw_events(spark, table_path(tables_dir, "raw_events")))
    write_clustered(mart, target, partition_col="stock_date", cluster_cols=("sku",))
    return spark.read.schema(mart.schema).parquet(target).select(*mart.columns)


def recovered_letters(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, runs: int = 1) -> DataFrame:
    """Replay the message stream's dead letters into a raw table; return what the last of ``runs`` appended."""
    base = run_dir(spark, "replay")
    decoded = decode(read_messages(spark, table_path(tables_dir, "bus_messages")))
    letters = dead_letters(decoded, keep=("value", "arrival_ts")).drop("ts")
    accepted = valid_envelopes(decoded).select("event_id")
    for run in range(runs):
        result = replay_dead_letters(letters, accepted, f"{base}/raw_events", f"{base}/left-{run}", now=now)
    return result.appended


def without_forgotten_customers(spark: SparkSession, tables_dir: str, requests: Sequence[int] = (51000001, 51000005)) -> DataFrame:
    """A copy of the raw table after the personal data of forgotten customers was erased from it.

    Forgotten are the customers in ``requests`` and those that the source no longer has.
    """
    base = run_dir(spark, "erasure")
    target = f"{base}/raw_events"
    write_clustered(read_raw_events(spark, table_path(tables_dir, "raw_events")).select(*RAW_EVENT_COLUMNS), target,
                    partition_col="partition_date", cluster_cols=("source_table", "business_key"))
    forget_customers(spark, target, f"{base}/staging", read_source_customers(spark, table_path(tables_dir, "source_customers")), requests)
    return _read_raw_table(spark, target)
