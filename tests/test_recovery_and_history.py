"""Interrupted refreshes, version history and strict parsing, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.json import parse_json_document
from tidemark.functions.timestamps import parse_timestamp_field
from tidemark.operators.history import versions
from tidemark.plans import loads, reports


def test_refresh_after_an_interrupted_one_misses_nothing(spark, sf001):
    got = loads.refresh_after_interruption(spark, sf001).select("order_date", "region", "order_count", "total_amount")
    once = loads.refresh(spark, sf001, runs=2, first_cutoff="2026-03-16 00:00:00").select(*got.columns)
    assert got.exceptAll(once).count() == once.exceptAll(got).count() == 0
    assert got.agg(F.sum("order_count")).first()[0] == reports.orders_current(spark, sf001).count()


def test_versions_end_at_the_next_change(spark):
    def at(minute):
        return dt.datetime(2026, 3, 1, 0, minute)

    rows = [("t", "a", at(1), "e1", "insert", "1"), ("t", "a", at(1), "e1", "insert", "1"),
            ("t", "a", at(1), "e2", "update", "2"), ("t", "a", at(5), "e3", "delete", "{}"),
            ("t", "a", at(7), "e4", "insert", "4"), ("t", "b", at(2), "e5", "delete", "{}")]
    events = spark.createDataFrame(rows, "source_table string, business_key string, event_timestamp timestamp, "
                                         "event_id string, operation string, payload_json string")
    got = [(r.event_id, r.valid_from, r.valid_to) for r in versions(events).orderBy("valid_from").collect()]
    assert got == [("e2", at(1), at(5)), ("e4", at(7), None)]


def test_current_versions_are_the_current_state(spark, sf001):
    history = reports.change_history(spark, sf001)
    now = history.where("valid_to is null").select("source_table", "business_key", "event_id", "payload")
    state = reports.current_state_all_tables(spark, sf001).select(*now.columns)
    assert now.exceptAll(state).count() == state.exceptAll(now).count() == 0
    assert reports.orders_with_customer(spark, sf001).count() == reports.orders_current(spark, sf001).count()


def test_backfill_counters_add_up(spark, sf001):
    got = reports.ingest_counts_backfill(spark, sf001).first()
    assert got.events_dedup_kept == reports.lww_windowed(spark, sf001).count()
    assert got.events_dedup_kept + got.events_dedup_dropped == got.envelopes_decoded_ok


def test_text_after_a_json_value_is_refused(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": 1},"\\u0001tidemark:end-of-body\\u0001"] junk', '[1]\n']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = rows.where(parse_json_document(F.col("t")).isNotNull())
    assert sorted(r.i for r in good.collect()) == [0, 3]


def test_timestamps_out_of_range_or_with_a_line_end_are_null(spark):
    texts = ["9" * 32, "1700000000\\n", "9e31", '2026-03-01T00:00:00Z\\n', "1700000000"]
    rows = spark.createDataFrame([(i, f'"{t}"' if i != 2 else t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", parse_timestamp_field(F.parse_json("t")).alias("at")).where("at is not null").collect()
    assert [r.i for r in got] == [4]
