"""Dead letters are mended and loaded once; forgotten customers leave no personal data (made-up rows)."""

import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators.decode import dead_letters, decode, valid_envelopes
from tidemark.plans import loads
from tidemark.plans.erasure import forget_customers
from tidemark.plans.replay import replay_dead_letters
from tidemark.schemas import RAW_EVENT
from tidemark.sinks.events import write_clustered


def _body(mark="", **members):
    base = {"event_id": "e", "event_timestamp": "2026-03-01T00:00:00Z", "source_table": "orders", "business_key": "1",
            "operation": "insert", "payload": {"n": 1.5}}
    return (mark + json.dumps({**base, **members})).encode()


LETTERS = {  # body: the event id it is recovered under, or None
    _body("﻿", event_id="mark"): "mark", _body("﻿﻿", event_id="two-marks"): None,
    _body(event_id="code", operation="R"): "code", _body(event_id="case", operation="DeLeTe"): "case",
    _body(event_id=12345678901234567890123, business_key=-7): "12345678901234567890123",
    _body(event_id=1.5): None, _body(event_id=7.0): None, _body(event_id="v", schema_version=None): None,
    _body("﻿", event_id="known", operation="u"): None, _body(event_id="other", operation="upsert"): None,
    b"\xff{}": None, b"[]": None, b"": None,
}


def test_replay_mends_three_slips_and_loads_each_event_once(spark, tmp_path):
    rows = [(body, "2026-03-02 00:00:00") for body in LETTERS] + [
        (_body(event_id="known"), "2026-03-01 00:00:00"), (_body(event_id="code", operation="u"), "2026-03-01 00:00:00")]
    decoded = decode(spark.createDataFrame(rows, "value binary, ts string").select("value", F.to_timestamp("ts").alias("arrival_ts")))
    letters = dead_letters(decoded, keep=("value", "arrival_ts")).drop("ts")
    accepted = valid_envelopes(decoded)
    first = replay_dead_letters(letters, accepted, f"{tmp_path}/raw", f"{tmp_path}/left-1", now="2026-04-01")
    found = {r.event_id: r for r in first.appended.collect()}
    assert set(found) == {v for v in LETTERS.values() if v}
    assert found["code"].operation == "update"  # the earlier of its two letters
    assert found["12345678901234567890123"].business_key == "-7" and found["case"].operation == "delete"
    assert (first.recovered, first.already_loaded, first.left) == (5, 1, 8)
    left = spark.read.json(f"{tmp_path}/left-1")
    assert left.count() == 8 and left.where("error is null").count() == 0
    again = replay_dead_letters(letters, accepted, f"{tmp_path}/raw", f"{tmp_path}/left-2", now="2026-04-01")
    assert (again.appended.count(), again.recovered, again.already_loaded) == (0, 0, 6)
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 4


def _event(table, key, payload, before=None, day="2026-03-01"):
    return (f"{table}-{key}", table, key, payload, before, day)


@pytest.fixture
def personal(spark, tmp_path):
    rows = [_event("customers", "1", '{"full_name":"Secret A","email":"secret","tier":"x"}', '{"email":"secret"}'),
            _event("customers", "2", '{"full_name":"Kept B","email":"b"}', day="2026-03-02"),
            _event("customers", "3", 'broken secret', "null"),
            _event("orders", "o1", '{"customer_id":"9","notes":"secret","amount":5}', '{"customer_id":1,"notes":"secret"}'),
            _event("orders", "o1", '{"amount":6,"notes":["secret"]}', day="2026-03-03"),
            _event("orders", "o1", '{"amount":6,"notes":["secret"]}', day="2026-03-03"),
            _event("orders", "o2", '{"customer_id":2,"notes":"kept"}', "broken", day="2026-03-02"),
            _event("payments", "1", '{"email":"kept"}', day="2026-03-02")]
    frame = spark.createDataFrame(rows, "id string, t string, k string, p string, b string, d string")
    at = F.to_timestamp("d")
    raw = frame.select(F.col("id").alias("event_id"), at.alias("event_timestamp"), at.alias("ingested_at"),
                       F.col("t").alias("source_table"), F.col("k").alias("business_key"), F.lit("insert").alias("operation"),
                       F.col("p").alias("payload_json"), F.col("b").alias("payload_before_json"),
                       F.lit(1).cast("long").alias("schema_version"), F.to_date("d").alias("partition_date"))
    write_clustered(raw, f"{tmp_path}/raw", partition_col="partition_date", cluster_cols=("source_table",))
    return f"{tmp_path}/raw"


def test_erasure_rewrites_only_touched_days_and_leaves_no_trace(spark, personal, tmp_path):
    kept_files = set(glob.glob(f"{personal}/partition_date=2026-03-02/*.parquet"))
    source = spark.createDataFrame([(2,)], "customer_id long")
    result = forget_customers(spark, personal, f"{tmp_path}/staging", source, [1])
    assert (result.customers, result.rows, result.days) == (2, 5, 2)
    assert kept_files == set(glob.glob(f"{personal}/partition_date=2026-03-02/*.parquet"))
    for place in (personal, f"{tmp_path}/staging"):
        for file in glob.glob(f"{place}/**/*.parquet", recursive=True):
            assert "secret" not in str(pq.ParquetFile(file).read().to_pylist()).lower()
    rows = spark.read.schema(RAW_EVENT).parquet(personal)
    found = sorted((r.business_key, r.payload_json, r.payload_before_json) for r in rows.where("partition_date <> '2026-03-02'").collect())
    assert found == [("1", '{"tier":"x"}', "{}"), ("3", "{}", "null"), ("o1", '{"amount":5,"customer_id":"9"}', '{"customer_id":1}'),
                     ("o1", '{"amount":6}', None), ("o1", '{"amount":6}', None)]
    again = forget_customers(spark, personal, f"{tmp_path}/staging", source, [1])
    assert (again.rows, again.days) == (0, 0)


def test_registered_jobs_keep_their_laws(spark, sf001):
    assert loads.recovered_letters(spark, sf001).count() > 0
    assert loads.recovered_letters(spark, sf001, runs=2).count() == 0
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    erased = loads.without_forgotten_customers(spark, sf001)
    columns = ["event_id", "event_timestamp", "source_table", "business_key", "operation"]
    assert erased.select(columns).exceptAll(raw.select(columns)).count() == 0 and erased.count() == raw.count()
