"""Read-only reports over a folder of tables (``<name>.parquet`` each).

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
their documented defaults and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import parse_json_document, parse_json_value
from tidemark.functions.timestamps import wall_clock_as_utc
from tidemark.operators import audit, checks, marts
from tidemark.operators.assertions import LAYER_ASSERTIONS, not_null_summary, unique_key_violations
from tidemark.operators.canonical import to_canonical
from tidemark.operators.decode import dead_letters as dead_letter_rows
from tidemark.operators.decode import decode, ingest_counters, valid_envelopes
from tidemark.operators.dedup import (
    drop_redeliveries_within, epoch_window_start, first_arrival, first_line_per_event,
    last_write_wins,
)
from tidemark.operators.history import versions
from tidemark.operators.layers import (
    daily_rollup, decimal_member, entity_current_state, payload_members, payload_parse_failures,
    text_member, to_bronze,
)
from tidemark.operators.reconcile import checksum_by_group, hashed, row_differences
from tidemark.operators.state import current_state, deleted_keys, hot_keys, key_collisions, revived_keys
from tidemark.plans.ingest import DEDUP_WINDOW_SECONDS, as_instant, dedup_lines
from tidemark.plans.layers import EPOCH
from tidemark.plans.validation import validation_report
from tidemark.schemas import ENVELOPE_COLUMNS
from tidemark.sources.tables import (
    read_export_lines, read_messages, read_raw_events, read_source_customers,
    read_source_orders, read_source_payments, table_path,
)

#: Load time stamped by the layer reports unless given.
DEFAULT_NOW = "2026-04-01 00:00:00"


def _messages(spark, tables_dir):
    return read_messages(spark, table_path(tables_dir, "bus_messages"))


def _lines(spark, tables_dir):
    return read_export_lines(spark, table_path(tables_dir, "backfill_lines"))


def _raw(spark, tables_dir):
    return read_raw_events(spark, table_path(tables_dir, "raw_events"))


# -- decoding -----------------------------------------------------------------

def decoded_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid message as a typed envelope with its ``arrival_ts``."""
    return valid_envelopes(decode(_messages(spark, tables_dir)), keep=("arrival_ts",))


def message_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that fails decoding or validation: ``raw, error, ts``."""
    return dead_letter_rows(decode(_messages(spark, tables_dir)))


def canonical_backfill_lines(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Each valid export line as a canonical raw-table row (repeats kept)."""
    valid = valid_envelopes(decode(_lines(spark, tables_dir), "value"))
    return to_canonical(valid, as_instant(now))


def ingest_counts(spark: SparkSession, tables_dir: str,
                  window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Decode and windowed-dedup counters over the message stream.

    Groups are (source table, business key, tumbling window of arrival time),
    as the streaming ingest dedups.
    """
    decoded = decode(_messages(spark, tables_dir))
    group = [F.col("source_table"), F.col("business_key"),
             epoch_window_start(F.col("arrival_ts"), window_seconds)]
    return ingest_counters(decoded, group)


def ingest_counts_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of a backfill: decoded lines, and the events it keeps once ids count once."""
    decoded = decode(_lines(spark, tables_dir), "value")
    kept = dedup_lines(valid_envelopes(decoded, keep=("file_path", "line_no"))).agg(
        F.count("*").alias("events_dedup_kept"))
    return ingest_counters(decoded).crossJoin(kept).select(
        "envelopes_decoded_ok", "envelopes_decoded_fail", "events_dedup_kept",
        (F.col("envelopes_decoded_ok") - F.col("events_dedup_kept")).alias("events_dedup_dropped"),
        "events_invalid_timestamp")


def backfill_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line that fails decoding or validation: ``raw, error, ts``."""
    return dead_letter_rows(decode(_lines(spark, tables_dir), "value"))


# -- last write wins and redeliveries ----------------------------------------

def lww_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner per (source table, business key) over the whole message history."""
    valid = decoded_envelopes(spark, tables_dir).select(*ENVELOPE_COLUMNS)
    return last_write_wins(valid, ["source_table", "business_key"], count_col="events") \
        .select(*ENVELOPE_COLUMNS, "events")


def _lww_lines(spark, tables_dir, keys):
    valid = valid_envelopes(decode(_lines(spark, tables_dir), "value"), keep=("file_path", "line_no"))
    once = first_line_per_event(valid).select(*ENVELOPE_COLUMNS)
    return last_write_wins(once, keys, window_seconds=DEDUP_WINDOW_SECONDS, count_col="events")


def lww_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner per (source table, business key, ten-minute event-time window)."""
    return _lww_lines(spark, tables_dir, ["source_table", "business_key"]).select(
        "source_table", "business_key", "window_start", "event_id", "event_timestamp",
        "operation", "payload", "events")


def lww_business_key_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner per (business key, window), ignoring the table: tables sharing a key merge."""
    return _lww_lines(spark, tables_dir, ["business_key"]).select(
        "business_key", "window_start", "source_table", "event_id", "event_timestamp",
        "operation", "payload", "events")


def dedup_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event id once, at its first arrival (ties: smallest body bytes)."""
    valid = valid_envelopes(decode(_messages(spark, tables_dir)), keep=("arrival_ts", "value"))
    firsts = first_arrival(valid.select("event_id", "arrival_ts", "value", "source_table",
                                        "business_key", "event_timestamp", "operation"))
    return firsts.select("event_id", "arrival_ts", "source_table", "business_key",
                         "event_timestamp", "operation", "copies")


def dedup_event_id_within(spark: SparkSession, tables_dir: str, seconds: int = 600) -> DataFrame:
    """Drop copies arriving within ``seconds`` of a kept copy of the same id."""
    valid = valid_envelopes(decode(_messages(spark, tables_dir)), keep=("arrival_ts", "value"))
    kept = drop_redeliveries_within(
        valid.select("event_id", "arrival_ts", "value", "source_table", "business_key",
                     "event_timestamp"), seconds)
    return kept.select("event_id", "arrival_ts", "source_table", "business_key", "event_timestamp")


# -- layers ---------------------------------------------------------------------

def bronze_events(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Every raw event with parsed payloads and a load time (a first load)."""
    return to_bronze(_raw(spark, tables_dir), as_instant(now))


def bronze_payload_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose payload or before-image text is not valid JSON."""
    return payload_parse_failures(_raw(spark, tables_dir))


def bronze_skipped_rows(spark: SparkSession, tables_dir: str,
                        cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Per partition day, the late rows a high-water-mark bronze load skips for good.

    A first load takes the rows ingested before ``cutoff``; a second load
    takes rows strictly newer than the first load's latest event time. Rows
    in neither are skipped.
    """
    raw = _raw(spark, tables_dir)
    first = raw.where(F.col("ingested_at") < as_instant(cutoff))
    mark = first.agg(F.coalesce(F.max("event_timestamp"), F.lit(EPOCH).cast("timestamp"))).scalar()
    skipped = raw.join(first.select("event_id"), "event_id", "left_anti") \
        .where(F.col("event_timestamp") <= mark)
    return skipped.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("skipped_rows"),
        F.count_distinct("event_id").alias("skipped_events"))


def orders_current(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Silver: the current state of every order."""
    return entity_current_state(_raw(spark, tables_dir), "orders", as_instant(now))


def customers_current(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The current state of every customer."""
    return entity_current_state(_raw(spark, tables_dir), "customers", as_instant(now))


def orders_daily(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Gold: orders, total and mean amount per day of the latest change and region."""
    return daily_rollup(orders_current(spark, tables_dir, now), loaded_at=as_instant(now))


def current_state_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every row of every source table."""
    live = current_state(_raw(spark, tables_dir), keys=("source_table", "business_key"),
                         carry=("event_id", "operation", "event_timestamp", "payload_json"))
    return live.select("source_table", "business_key", "event_id", "operation",
                       F.col("event_timestamp").alias("effective_at"),
                       parse_json_value(F.col("payload_json")).alias("payload"))


def tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose newest change is a delete."""
    return deleted_keys(_raw(spark, tables_dir))


def revived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows deleted once and brought back by a newer change."""
    return revived_keys(_raw(spark, tables_dir))


def shared_business_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys used by more than one source table."""
    return key_collisions(_raw(spark, tables_dir))


# -- assertions -------------------------------------------------------------------

def _layer(spark, tables_dir, layer):
    if layer == "bronze":
        return bronze_events(spark, tables_dir)
    if layer == "silver":
        return orders_current(spark, tables_dir)
    return orders_daily(spark, tables_dir)


def unique_key_assertion(spark: SparkSession, tables_dir: str, layer: str) -> DataFrame:
    """Key values held by more than one row of a layer."""
    keys, _ = LAYER_ASSERTIONS[layer]
    return unique_key_violations(_layer(spark, tables_dir, layer), keys)


def not_null_assertion(spark: SparkSession, tables_dir: str, layer: str) -> DataFrame:
    """Null counts of a layer's required columns."""
    _, required = LAYER_ASSERTIONS[layer]
    return not_null_summary(_layer(spark, tables_dir, layer), required)


def assert_unique_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids held by more than one bronze row."""
    return unique_key_assertion(spark, tables_dir, "bronze")


def assert_unique_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys held by more than one current order."""
    return unique_key_assertion(spark, tables_dir, "silver")


def assert_unique_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order_date, region) pairs held by more than one gold row."""
    return unique_key_assertion(spark, tables_dir, "gold")


def assert_not_null_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of bronze's required columns."""
    return not_null_assertion(spark, tables_dir, "bronze")


def assert_not_null_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of silver's required columns."""
    return not_null_assertion(spark, tables_dir, "silver")


def assert_not_null_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of gold's required columns."""
    return not_null_assertion(spark, tables_dir, "gold")


# -- load checks ------------------------------------------------------------------

def row_count_check(spark: SparkSession, tables_dir: str, target_date="2026-03-20",
                    threshold: float = checks.ROW_COUNT_THRESHOLD) -> DataFrame:
    """Daily volume check for one target day against its seven-day baseline."""
    return checks.row_count_check(_raw(spark, tables_dir), target_date, threshold)


def row_count_backtest(spark: SparkSession, tables_dir: str,
                       threshold: float = checks.ROW_COUNT_THRESHOLD) -> DataFrame:
    """The daily volume check for every day of the raw table's history."""
    return checks.row_count_backtest(_raw(spark, tables_dir), threshold)


def table_count_check(spark: SparkSession, tables_dir: str, target_date="2026-03-25",
                      threshold: float = checks.TABLE_COUNT_THRESHOLD) -> DataFrame:
    """Per-source-table volume check for one target day (40% tolerance)."""
    return checks.row_count_check(_raw(spark, tables_dir), target_date, threshold, by="source_table")


def table_count_backtest(spark: SparkSession, tables_dir: str,
                         threshold: float = checks.TABLE_COUNT_THRESHOLD) -> DataFrame:
    """The per-table volume check for every day of the history."""
    return checks.row_count_backtest(_raw(spark, tables_dir), threshold, by="source_table")


def duplicate_check(spark: SparkSession, tables_dir: str, target_date="2026-03-20") -> DataFrame:
    """Number of event ids seen more than once on the target day."""
    return checks.duplicate_check(_raw(spark, tables_dir), target_date)


def duplicate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate check for every day of the history."""
    return checks.duplicate_backtest(_raw(spark, tables_dir))


def freshness_check(spark: SparkSession, tables_dir: str, now="2026-03-14 06:00:00",
                    threshold: int = checks.FRESHNESS_MINUTES, exact: bool = False) -> DataFrame:
    """Approximate (or exact) p95 ingestion lag over the hour up to ``now``."""
    return checks.freshness_check(_raw(spark, tables_dir), now, threshold, exact=exact)


def freshness_check_exact(spark: SparkSession, tables_dir: str, now="2026-03-14 06:00:00",
                          threshold: int = checks.FRESHNESS_MINUTES) -> DataFrame:
    """Exact p95 ingestion lag over the hour up to ``now``."""
    return checks.freshness_check(_raw(spark, tables_dir), now, threshold, exact=True)


def freshness_by_hour(spark: SparkSession, tables_dir: str,
                      threshold: int = checks.FRESHNESS_MINUTES) -> DataFrame:
    """Rows, exact p95 and maximum ingestion lag per UTC hour of ingestion."""
    return checks.freshness_history(_raw(spark, tables_dir), threshold)


def partition_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stored under a day other than their event's UTC date."""
    return checks.partition_date_mismatch(_raw(spark, tables_dir))


def load_validation_report(spark: SparkSession, tables_dir: str, now="2026-03-21 06:00:00",
                           target_date=None) -> DataFrame:
    """Volume, duplicate and freshness checks for one day in one report."""
    report, _ = validation_report(_raw(spark, tables_dir), now, target_date)
    return report


def load_validation_alerts(spark: SparkSession, tables_dir: str, now="2026-03-21 06:00:00",
                           target_date=None) -> DataFrame:
    """The alert records of the failed validation checks."""
    _, alerts = validation_report(_raw(spark, tables_dir), now, target_date)
    return alerts


# -- reconciliation ---------------------------------------------------------------

def current_order_rows(spark, tables_dir):
    live = orders_current(spark, tables_dir) \
        .select("business_key", parse_json_document(F.col("payload")).alias("_doc"))
    doc = F.col("_doc")
    return live.select(
        F.col("business_key").alias("order_id"),
        text_member(doc, "region").alias("region"),
        decimal_member(doc, "amount", "decimal(38,2)", strict=False).cast("decimal(18,2)").alias("amount"),
        text_member(doc, "status").alias("status"),
    )


def source_order_rows(spark, tables_dir):
    src = read_source_orders(spark, table_path(tables_dir, "source_orders"))
    return src.select(F.col("order_id").cast("string").alias("order_id"), "region",
                      F.col("amount").cast("decimal(18,2)").alias("amount"), "status")


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and checksums of current orders against the source, per region."""
    src, tgt = source_order_rows(spark, tables_dir), current_order_rows(spark, tables_dir)
    return checksum_by_group(
        hashed(src, F.col("region"), F.col("order_id"), F.col("amount"), F.col("status")),
        hashed(tgt, F.col("region"), F.col("order_id"), F.col("amount"), F.col("status")))


def reconcile_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and checksums of current customers against the source, per region."""
    src = read_source_customers(spark, table_path(tables_dir, "source_customers"))
    tgt = customers_current(spark, tables_dir) \
        .select("business_key", parse_json_document(F.col("payload")).alias("_doc"))
    doc = F.col("_doc")
    return checksum_by_group(
        hashed(src, F.col("region"), F.col("customer_id").cast("string"), F.col("email"), F.col("tier")),
        hashed(tgt, text_member(doc, "region"), F.col("business_key"),
               text_member(doc, "email"), text_member(doc, "tier")))


def reconcile_payments(spark: SparkSession, tables_dir: str, snapshot="2026-04-01 00:00:00") -> DataFrame:
    """Row counts and checksums of current payments against the source, per payment method."""
    src = read_source_payments(spark, table_path(tables_dir, "source_payments"))
    changes = _raw(spark, tables_dir).where(
        (F.col("source_table") == "payments") & (F.col("event_timestamp") <= as_instant(snapshot)))
    tgt = current_state(changes, carry=("event_id", "operation", "event_timestamp", "payload_json")) \
        .select("business_key", parse_json_document(F.col("payload_json")).alias("_doc"))
    doc = F.col("_doc")
    return checksum_by_group(
        hashed(src, F.col("method"), F.col("payment_id").cast("string"),
               F.col("amount").cast("decimal(18,2)"), F.col("state")),
        hashed(tgt, text_member(doc, "method"), F.col("business_key"),
               decimal_member(doc, "amount", "decimal(38,2)", strict=False).cast("decimal(18,2)"),
               text_member(doc, "state"))).withColumnRenamed("region", "method")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every source row with the time span in which it was valid."""
    return versions(_raw(spark, tables_dir)).select(
        "source_table", "business_key", "valid_from", "valid_to", "event_id", "operation",
        parse_json_value(F.col("payload_json")).alias("payload"))


def field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail: every payload member of every source row that changed, with its old and new value."""
    return audit.field_changes(_raw(spark, tables_dir))


def lost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where a source row's history does not fit together, so that changes never arrived."""
    return audit.history_gaps(_raw(spark, tables_dir))


def settled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's cost against what was authorized, captured and refunded for it."""
    return marts.order_settlement(_raw(spark, tables_dir))


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with their customer's tier and region as they were when the order was placed."""
    raw = _raw(spark, tables_dir)
    placed = raw.where("source_table = 'orders'").groupBy("business_key").agg(
        F.min("event_timestamp").alias("placed_at"))
    doc = F.col("_doc")
    orders = orders_current(spark, tables_dir).join(placed, "business_key").withColumn(
        "_doc", parse_json_document(F.col("payload"))).select(
        "business_key", "placed_at", text_member(doc, "customer_id").alias("customer_id"),
        text_member(doc, "region").alias("region"), text_member(doc, "status").alias("status"),
        decimal_member(doc, "amount").alias("amount"))
    customers = versions(raw.where("source_table = 'customers'")).withColumn(
        "_doc", parse_json_document(F.col("payload_json"))).select(
        F.col("business_key").alias("_customer"), "valid_from", "valid_to",
        text_member(doc, "tier").alias("customer_tier"), text_member(doc, "region").alias("customer_region"))
    valid = (F.col("valid_from") <= F.col("placed_at")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("placed_at")))
    return orders.join(customers, (F.col("customer_id") == F.col("_customer")) & valid, "left").drop(
        "_customer", "valid_from", "valid_to")


def reconcile_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders missing on one side or differing in amount, status or region."""
    return row_differences(source_order_rows(spark, tables_dir), current_order_rows(spark, tables_dir),
                           "order_id", compare=["amount", "status", "region"],
                           report=["amount", "status"]) \
        .select("order_id", "issue", "source_amount", "target_amount", "source_status",
                "target_status")


def event_table_daily_checks(spark: SparkSession, tables_dir: str, table: str = "events",
                             ts_col: str = "ts", id_col: str = "event_id",
                             threshold: float = checks.ROW_COUNT_THRESHOLD) -> DataFrame:
    """Daily volume and duplicate checks over any event table (wall-clock times read as UTC)."""
    events = spark.read.parquet(table_path(tables_dir, table)).select(
        wall_clock_as_utc(F.col(ts_col)).alias("event_timestamp"), F.col(id_col).alias("event_id"))
    return checks.daily_checks_backtest(events, threshold)


def hot_business_keys(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten most-changed business keys of each source table, with their share."""
    return hot_keys(_raw(spark, tables_dir), top)


def late_ingestion_by_day(spark: SparkSession, tables_dir: str, min_delay_hours: int = 24
                          ) -> DataFrame:
    """Per partition day, raw rows ingested a day or more after their event time."""
    return checks.late_ingestion(_raw(spark, tables_dir), min_delay_hours)


def payload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload members per source table and schema version, with their JSON types."""
    return payload_members(_raw(spark, tables_dir))
