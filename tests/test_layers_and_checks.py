"""Bronze/silver/gold transforms and load checks on small made-up tables."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidemark.operators.assertions import assertion_summary, not_null_summary, unique_key_violations
from tidemark.operators.layers import daily_rollup, payload_parse_failures, to_bronze
from tidemark.schemas import RAW_EVENT

UTC = dt.timezone.utc
RAW_COLS = RAW_EVENT.fieldNames()


def raw_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(event_id="e", event_timestamp=dt.datetime(2026, 3, 10, 12), ingested_at=None,
                    source_table="orders", business_key="1", operation="insert", payload_json="{}",
                    payload_before_json=None, schema_version=1, partition_date=None)
        base.update(r)
        base["ingested_at"] = base["ingested_at"] or base["event_timestamp"]
        base["partition_date"] = base["partition_date"] or base["event_timestamp"].date()
        full.append(tuple(base[c] for c in RAW_COLS))
    return spark.createDataFrame(full, RAW_EVENT)


def test_bronze_parses_payloads_and_nulls_invalid_text(spark):
    df = raw_rows(spark, [dict(event_id="a", payload_json='{"b": 1, "a": [1, 2]}'),
                          dict(event_id="b", payload_json='{"a": ', payload_before_json="[1]"),
                          dict(event_id="c", payload_json="{} x")])
    out = {r.event_id: r for r in to_bronze(df, F.lit(dt.datetime(2026, 4, 1, tzinfo=UTC))).collect()}
    assert json.loads(out["a"].payload) == {"a": [1, 2], "b": 1}
    assert out["b"].payload is None and out["b"].payload_before == "[1]"
    assert out["c"].payload is None
    bad = payload_parse_failures(df).collect()
    assert sorted((r.event_id, r.bad_column) for r in bad) == [("b", "payload_json"), ("c", "payload_json")]


def current(spark, payloads):
    rows = [(f"{i}", "update", dt.datetime(2026, 3, 10, 12), p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "business_key string, operation string, effective_at timestamp, "
                                       "payload string, silver_loaded_at timestamp")


def test_rollup_counts_nulls_but_averages_non_null(spark):
    df = current(spark, ['{"region": "n", "amount": 10}', '{"region": "n", "amount": "20"}',
                         '{"region": "n"}'])
    r = daily_rollup(df).collect()[0]
    assert (r.order_count, r.total_amount, r.avg_amount) == (3, Decimal("30.000000000"),
                                                             Decimal("15.000000000"))


def test_rollup_rounds_half_away_from_zero(spark):
    df = current(spark, ['{"region": "n", "amount": 0.000000001}', '{"region": "n", "amount": 0}'])
    assert daily_rollup(df).collect()[0].avg_amount == Decimal("0.000000001")


def test_rollup_null_region_group_and_assertion(spark):
    df = current(spark, ['{"amount": 1}', '{"region": {"x": 1}, "amount": 2}', '{"region": "Norte"}',
                         '{"region": "norte", "amount": 3}'])
    gold = daily_rollup(df)
    groups = {r.region: r.order_count for r in gold.collect()}
    assert groups == {None: 2, "Norte": 1, "norte": 1}
    nulls = {r.column_name: r.null_rows for r in not_null_summary(gold, ["region", "total_amount"]).collect()}
    assert nulls == {"region": 1, "total_amount": 1}
    assert unique_key_violations(gold, ["order_date", "region"]).count() == 0


def test_rollup_fails_on_non_numeric_amount_text(spark):
    df = current(spark, ['{"region": "n", "amount": "abc"}'])
    with pytest.raises(Exception):
        daily_rollup(df).collect()


def days(spark, counts, start=dt.date(2026, 3, 1), table="orders"):
    rows = []
    for i, n in enumerate(counts):
        ts = dt.datetime.combine(start + dt.timedelta(days=i), dt.time(12), UTC)
        rows += [dict(event_id=f"{table}-{i}-{j}", event_timestamp=ts, source_table=table) for j in range(n)]
    return raw_rows(spark, rows)


def test_one_pass_assertions_agree_with_separate_ones(spark, sf001):
    from tidemark.sources.tables import read_raw_events, table_path
    raw = read_raw_events(spark, table_path(sf001, "raw_events"))
    cols = ["event_id", "payload_before_json", "business_key"]
    row = assertion_summary(raw, ["event_id"], cols).first()
    assert row.unique_violations == unique_key_violations(raw, ["event_id"]).count() > 0
    nulls = {r.column_name: r.null_rows for r in not_null_summary(raw, cols).collect()}
    assert {c: row[f"{c}_nulls"] for c in cols} == nulls
