"""Reports compared with DuckDB SQL over the same tables."""

import math
import os

import duckdb
import pytest

from tidemark.plans import loads, reports
from tidemark.plans.sql import load

CASES = [
    (reports.row_count_check, "daily_volume_check"),
    (reports.row_count_backtest, "daily_volume_backtest"),
    (reports.table_count_check, "table_volume_check"),
    (reports.table_count_backtest, "table_volume_backtest"),
    (reports.duplicate_check, "duplicate_id_check"),
    (reports.duplicate_backtest, "duplicate_id_backtest"),
    (reports.partition_date_mismatch, "partition_day_mismatches"),
    (reports.tombstones, "tombstoned_rows"),
    (reports.revived, "revived_rows"),
    (reports.shared_business_keys, "shared_business_keys"),
    (reports.assert_unique_bronze, "repeated_event_ids"),
    (reports.assert_not_null_bronze, "bronze_required_nulls"),
    (reports.bronze_skipped_rows, "late_rows_skipped_by_high_water_mark"),
    (reports.freshness_by_hour, "hourly_freshness"),
    (reports.freshness_check_exact, "exact_freshness_check"),
    (reports.hot_business_keys, "most_changed_keys"),
    (reports.late_ingestion_by_day, "late_ingestion_per_day"),
    (reports.orders_daily, "daily_order_mart"),
    (reports.assert_unique_gold, "repeated_gold_keys"),
    (reports.assert_not_null_gold, "gold_required_nulls"),
    (reports.reconcile_orders, "order_checksums_by_region"),
    (reports.reconcile_customers, "customer_checksums_by_region"),
    (reports.reconcile_order_rows, "order_row_differences"),
    (reports.load_validation_report, "load_validation_report"),
    (reports.settled_orders, "order_settlement"),
    (loads.stock_by_day, "stock_at_day_end"),
]
SKIP_COLUMNS = {"checked_at", "hour_start", "gold_loaded_at"}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_events", "bus_messages", "backfill_lines", "source_orders", "source_customers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql_name", CASES, ids=[c[1] for c in CASES])
def test_report_matches_duckdb_sql(spark, data_dir, scale, report, sql_name):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    cols, expected = duck(tables_dir, load(sql_name))
    got = report(spark, tables_dir)
    assert got.columns == cols
    keep = [i for i, c in enumerate(cols) if c not in SKIP_COLUMNS]

    def key(rows):
        return sorted((tuple(normalise(r[i]) for i in keep) for r in rows), key=repr)

    assert key(got.collect()) == key(expected)
