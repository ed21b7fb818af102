"""Repair events bring the current state in line with the source (made-up rows)."""

import json

from pyspark.sql import functions as F

from tidemark.operators.canonical import to_canonical
from tidemark.operators.reconcile import repair_events, source_rows
from tidemark.plans.ingest import as_instant



def _event(eid, key, payload, op="insert", ts="2026-03-01 00:00:00", table="inventory"):
    return (eid, ts, table, key, op, payload)


def _raw(spark, events):
    rows = spark.createDataFrame(events, "id string, ts string, t string, k string, op string, p string")
    ts = F.col("ts").cast("timestamp")
    return rows.select(F.col("id").alias("event_id"), ts.alias("event_timestamp"), ts.alias("ingested_at"),
                       F.col("t").alias("source_table"), F.col("k").alias("business_key"), F.col("op").alias("operation"),
                       F.col("p").alias("payload_json"), F.lit(None).cast("string").alias("payload_before_json"),
                       F.lit(1).cast("long").alias("schema_version"), ts.cast("date").alias("partition_date"))


def test_repairs_each_kind_of_drift_and_then_finds_none(spark):
    stock = spark.createDataFrame(
        [("same", "w1", 5, 0), ("text", "w1", 5, 0), ("moved", None, 7, 1), ("new", "w2", 1, 1), ("back", "w3", 2, 0),
         ("broken", "w4", 3, 0), ("tied", "w5", 9, 0)], "sku string, warehouse string, on_hand long, reserved long")
    raw = _raw(spark, [
        _event("a", "same", '{"sku":"same","warehouse":"w1","on_hand":5,"reserved":0}'),
        _event("b", "text", '{"warehouse":"w1","on_hand":"5.0","reserved":0}'),
        _event("c", "moved", '{"warehouse":"w1","on_hand":5,"reserved":1,"note":"x"}'),
        _event("d", "back", "{}", op="delete"),
        _event("e", "broken", "not json"),
        _event("f", "gone", '{"warehouse":"w1"}'),
        _event("~~~", "tied", '{"warehouse":"w5","on_hand":8,"reserved":0}', ts="2026-04-01 00:00:00"),
        _event("h", "later", '{"warehouse":"w5"}', ts="2026-04-02 00:00:00"),
        _event("i", "same", '{}', table="other")])
    wanted, at = source_rows(stock, "inventory"), as_instant("2026-04-01 00:00:00")
    repairs = to_canonical(repair_events(raw, wanted, at))
    found = {r.business_key: (r.operation, json.loads(r.payload_json)) for r in repairs.collect()}
    assert found == {
        "moved": ("update", {"warehouse": None, "on_hand": 7, "reserved": 1, "note": "x"}),
        "new": ("insert", {"warehouse": "w2", "on_hand": 1, "reserved": 1}),
        "back": ("insert", {"warehouse": "w3", "on_hand": 2, "reserved": 0}),
        "broken": ("update", {"warehouse": "w4", "on_hand": 3, "reserved": 0}),
        "gone": ("delete", {}),
        "tied": ("update", {"warehouse": "w5", "on_hand": 9, "reserved": 0}),
    }
    assert repair_events(raw.unionByName(repairs), wanted, at).count() == 0
