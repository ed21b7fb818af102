"""Last-write-wins, redelivery removal and current state.

Events below are made up for the tests.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.dedup import drop_redeliveries_within, first_arrival, last_write_wins
from tidemark.operators.state import current_state, deleted_keys, key_collisions, revived_keys

SCHEMA = ("event_id string, event_timestamp timestamp, ingested_at timestamp, source_table string, "
          "business_key string, operation string, payload string")


def T(h, m, s=0, day=1):
    return dt.datetime(2026, 6, day, h, m, s)


def ev(eid, ts, op="update", key="order-1", table="orders", ing=None, payload="{}"):
    return (eid, ts, ing, table, key, op, payload)


def lww(spark, rows, keys=("source_table", "business_key"), window=None):
    df = spark.createDataFrame(rows, SCHEMA)
    return last_write_wins(df, list(keys), window_seconds=window, count_col="events").collect()


def test_latest_event_time_wins(spark):
    out = lww(spark, [ev("a", T(10, 0), "insert", payload='{"v": 1}'),
                      ev("b", T(10, 5), payload='{"v": 2}')], window=600)
    assert [(r.event_id, r.payload, r.events) for r in out] == [("b", '{"v": 2}', 2)]


def test_tie_broken_by_greatest_event_id_binary(spark):
    out = lww(spark, [ev("evt-9", T(10, 0)), ev("evt-10", T(10, 0))])
    assert out[0].event_id == "evt-9"


def test_tie_on_id_broken_by_earliest_ingestion_null_last(spark):
    out = lww(spark, [ev("a", T(10, 0), ing=None, payload="late"),
                      ev("a", T(10, 0), ing=T(10, 3), payload="second"),
                      ev("a", T(10, 0), ing=T(10, 1), payload="first")])
    assert out[0].payload == "first"


def test_window_boundary_splits_and_current_state_keeps_second(spark):
    rows = [ev("a", T(10, 9, 59)), ev("b", T(10, 10, 0))]
    assert len(lww(spark, rows, window=600)) == 2
    df = spark.createDataFrame(rows, SCHEMA)
    live = current_state(df, carry=("event_id", "operation", "event_timestamp")).collect()
    assert [r.event_id for r in live] == ["b"]


def test_delete_wins_window_and_hides_current_row(spark):
    rows = [ev("a", T(10, 0), "insert"), ev("b", T(10, 1), "delete")]
    assert lww(spark, rows, window=600)[0].operation == "delete"
    df = spark.createDataFrame(rows, SCHEMA)
    assert current_state(df).count() == 0
    assert [r.event_id for r in deleted_keys(df).collect()] == ["b"]


def test_insert_after_delete_revives(spark):
    df = spark.createDataFrame([ev("a", T(1, 0), "insert"), ev("b", T(2, 0), "delete"),
                                ev("c", T(3, 0), "insert")], SCHEMA)
    assert [r.event_id for r in current_state(df).collect()] == ["c"]
    r = revived_keys(df).collect()[0]
    assert r.last_deleted_at == T(2, 0) and r.effective_at == T(3, 0) and r.operation == "insert"


def test_keys_shared_by_tables_stay_apart_or_merge(spark):
    rows = [ev("o", T(10, 0), key="51", table="orders"), ev("c", T(10, 1), key="51", table="customers")]
    assert len(lww(spark, rows, window=600)) == 2
    assert len(lww(spark, rows, keys=("business_key",), window=600)) == 1
    df = spark.createDataFrame(rows + [rows[0]], SCHEMA)
    c = key_collisions(df).collect()[0]
    assert c.tables == ["customers", "orders"] and c.rows == 3


def test_deleted_and_live_partition_all_keys(spark, sf001):
    from tidemark.sources.tables import read_raw_events, table_path
    raw = read_raw_events(spark, table_path(sf001, "raw_events"))
    keys = raw.select("source_table", "business_key").distinct()
    live = current_state(raw, carry=("event_id", "operation", "event_timestamp")) \
        .select("source_table", "business_key")
    dead = deleted_keys(raw).select("source_table", "business_key")
    assert live.intersect(dead).count() == 0
    assert live.union(dead).count() == keys.count()


def test_first_arrival_prefers_earliest_then_smallest_bytes(spark):
    df = spark.createDataFrame([("e", T(10, 5), b"a"), ("e", T(10, 0), b"z"), ("e", T(10, 0), b"b")],
                               "event_id string, arrival_ts timestamp, value binary")
    r = first_arrival(df).collect()[0]
    assert r.arrival_ts == T(10, 0) and bytes(r.value) == b"b" and r.copies == 3


def brute_force_within(arrivals, horizon):
    kept = []
    for t in sorted(arrivals):
        if not any(0 <= (t - k).total_seconds() <= horizon for k in kept):
            kept.append(t)
    return kept


def _within(spark, rows):
    df = spark.createDataFrame(rows, "event_id string, arrival_ts timestamp, value binary")
    out = drop_redeliveries_within(df, 600).collect()
    return sorted((r.event_id, r.arrival_ts) for r in out)


def test_within_keeps_first_and_third(spark):
    base = T(10, 0)
    rows = [("e", base + dt.timedelta(seconds=s), b"x") for s in (0, 400, 800)]
    assert _within(spark, rows) == [("e", base), ("e", base + dt.timedelta(seconds=800))]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3000), min_size=1, max_size=8), min_size=1, max_size=5))
def test_within_matches_brute_force(spark, groups):
    base = T(0, 0)
    rows, expected = [], []
    for i, offsets in enumerate(groups):
        times = [base + dt.timedelta(seconds=o) for o in offsets]
        rows += [(f"e{i}", t, bytes([j % 10])) for j, t in enumerate(times)]
        expected += [(f"e{i}", t) for t in brute_force_within(set(times), 600)]
    assert _within(spark, rows) == sorted(expected)
