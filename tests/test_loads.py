"""Loads into fresh folders: idempotent backfill, day rebuild, bronze strategies, refresh."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import loads, reports
from tidemark.plans.ingest import run_backfill
from tidemark.schemas import RAW_EVENT
from tidemark.session import run_dir
from tidemark.sources.tables import read_export_lines, read_raw_events, table_path


def _raw(spark, path):
    return spark.read.schema(RAW_EVENT).parquet(path)


def test_backfill_twice_adds_nothing_and_ids_are_unique(spark, sf001):
    base = run_dir(spark, "test-backfill")
    lines = read_export_lines(spark, table_path(sf001, "backfill_lines"))
    first = run_backfill(lines, f"{base}/raw", f"{base}/dead", now="2026-04-01 00:00:00")
    snapshot = _raw(spark, f"{base}/raw").collect()
    second = run_backfill(lines, f"{base}/raw", f"{base}/dead", now="2026-04-01 00:00:00")
    assert first.rows_written == len(snapshot) > 0 and second.rows_written == 0
    table = _raw(spark, f"{base}/raw")
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, snapshot), key=repr)
    assert table.select("event_id").distinct().count() == table.count()
    c = first.counters
    assert c["envelopes_decoded_ok"] + c["envelopes_decoded_fail"] == lines.count()
    assert c["events_dedup_kept"] + c["events_dedup_dropped"] == c["envelopes_decoded_ok"]


def test_backfill_equals_its_definition(spark, sf001):
    from tidemark.plans.ingest import backfill_events
    expected = backfill_events(read_export_lines(spark, table_path(sf001, "backfill_lines")),
                               now="2026-04-01 00:00:00")
    got = loads.backfill(spark, sf001)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0


def test_single_window_keeps_one_row_per_key(spark, sf001):
    out = loads.backfill_single_window(spark, sf001)
    assert out.count() == out.select("source_table", "business_key").distinct().count()


def test_rebuild_days_dedups_chosen_days_only(spark, sf001):
    raw = read_raw_events(spark, table_path(sf001, "raw_events"))
    out = loads.rebuild_raw_days(spark, sf001, days=["2026-03-20"])
    day = F.col("partition_date") == dt.date(2026, 3, 20)
    assert out.where(day).count() == raw.where(day).select("event_id").distinct().count()
    assert out.where(~day).count() == raw.where(~day).count()


def test_bronze_strategies(spark, sf001):
    raw = read_raw_events(spark, table_path(sf001, "raw_events"))
    cutoff = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    first_ids = raw.where(F.col("ingested_at") < F.lit(cutoff)).select("event_id").distinct()
    anti = loads.bronze_incremental_anti_join(spark, sf001)
    assert anti.count() == anti.select("event_id").distinct().count()
    assert anti.select("event_id").intersect(first_ids).count() == 0
    assert anti.count() == raw.select("event_id").distinct().subtract(first_ids).count()
    hwm = loads.bronze_high_water_mark(spark, sf001)
    mark = raw.where(F.col("ingested_at") < F.lit(cutoff)).agg(F.max("event_timestamp")).first()[0]
    assert hwm.where(F.col("event_timestamp") <= F.lit(mark)).count() == 0
    skipped = reports.bronze_skipped_rows(spark, sf001).agg(F.sum("skipped_rows")).first()[0] or 0
    first_rows = raw.join(first_ids, "event_id", "left_semi").count()
    assert first_rows + hwm.count() + skipped == raw.count()


def test_refresh_twice_changes_nothing_but_load_times(spark, sf001):
    gold_once = loads.refresh(spark, sf001).drop("gold_loaded_at")
    gold_twice = loads.refresh(spark, sf001, runs=2).drop("gold_loaded_at")
    assert gold_once.exceptAll(gold_twice).count() == 0 and gold_twice.exceptAll(gold_once).count() == 0
    direct = reports.orders_daily(spark, sf001).drop("gold_loaded_at")
    assert direct.exceptAll(gold_once).count() == 0


def test_validation_report_and_alerts(spark, sf001):
    report = {r.kind: r for r in loads.validate_load(spark, sf001).collect()}
    assert set(report) == {"row_count_deviation", "duplicate_event_ids", "stale_pipeline"}
    assert all(r.target_date == dt.date(2026, 3, 20) and r.scope == "all" for r in report.values())
    alerts = {r.kind for r in loads.validation_alerts(spark, sf001).collect()}
    assert alerts == {k for k, r in report.items() if r.failed}


def test_incremental_silver_state_equals_full_rebuild(spark, sf001):
    direct = reports.orders_daily(spark, sf001).drop("gold_loaded_at")
    staged = loads.refresh(spark, sf001, runs=2, first_cutoff="2026-03-16 00:00:00").drop("gold_loaded_at")
    assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0


def test_rebuilding_the_same_days_twice_changes_nothing(spark, sf001):
    from tidemark.sinks.events import rebuild_days, write_clustered
    base = run_dir(spark, "test-rebuild-twice")
    raw = read_raw_events(spark, table_path(sf001, "raw_events"))
    write_clustered(raw, f"{base}/raw", partition_col="partition_date",
                    cluster_cols=("source_table", "business_key"))
    days = [dt.date(2026, 3, 20), dt.date(2026, 3, 21)]
    rebuild_days(spark, f"{base}/raw", days, f"{base}/staging-1", schema=RAW_EVENT)
    once = sorted(map(tuple, _raw(spark, f"{base}/raw").collect()), key=repr)
    rebuild_days(spark, f"{base}/raw", days, f"{base}/staging-2", schema=RAW_EVENT)
    twice = sorted(map(tuple, _raw(spark, f"{base}/raw").collect()), key=repr)
    assert once == twice
    rebuilt = _raw(spark, f"{base}/raw").where(F.col("partition_date").isin(days))
    assert rebuilt.count() == rebuilt.select("event_id").distinct().count()
