"""Dedup reports compared with plain-Python versions of their rules over whole tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from test_decode_brute_force import plain_decode, text_of
from tidemark.plans import reports
from tidemark.sources.tables import table_path

FIELDS = ("event_id", "event_timestamp", "ingested_at", "source_table", "business_key", "operation",
          "payload", "payload_before", "schema_version")
WINDOW = dt.timedelta(seconds=600)
EPOCH = dt.datetime(1970, 1, 1)


def newest(envs):
    far = dt.datetime.max
    return max(envs, key=lambda e: (e["event_timestamp"], e["event_id"].encode("utf-8"),
                                    -((e["ingested_at"] or far) - EPOCH).total_seconds()))


def window_start(ts):
    return EPOCH + ((ts - EPOCH) // WINDOW) * WINDOW


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def messages(tables_dir):
    t = pq.read_table(table_path(tables_dir, "bus_messages")).to_pylist()
    return [(r["value"], _naive(r["arrival_ts"])) for r in t]


def envelopes(rows):
    out = []
    for body, extra in rows:
        e = plain_decode(body)
        if e is not None:
            out.append((dict(zip(FIELDS, e)), body, extra))
    return out


def as_text(value):
    return None if value is None else text_of(json.loads(value))


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_lww_global_matches(spark, tables):
    groups = defaultdict(list)
    for env, _, _ in envelopes(messages(tables)):
        groups[(env["source_table"], env["business_key"])].append(env)
    expected = Counter()
    for envs in groups.values():
        w = newest(envs)
        expected[tuple(w[f] for f in FIELDS) + (len(envs),)] += 1
    got = Counter()
    for r in reports.lww_global(spark, tables).collect():
        d = r.asDict()
        d["payload"], d["payload_before"] = as_text(d["payload"]), as_text(d["payload_before"])
        got[tuple(d[f] for f in FIELDS) + (d["events"],)] += 1
    assert got == expected


def _lines(tables):
    t = pq.read_table(table_path(tables, "backfill_lines")).to_pylist()
    return [(r["value"].encode("utf-8"), (r["file_path"], r["line_no"])) for r in t]


def _windowed(tables, with_table):
    first = {}
    for env, _, pos in envelopes(_lines(tables)):
        if env["event_id"] not in first or pos < first[env["event_id"]][1]:
            first[env["event_id"]] = (env, pos)
    groups = defaultdict(list)
    for env, _ in first.values():
        key = (env["source_table"],) if with_table else ()
        groups[key + (env["business_key"], window_start(env["event_timestamp"]))].append(env)
    return groups


@pytest.mark.parametrize("with_table", [True, False])
def test_lww_windowed_matches(spark, tables, with_table):
    expected = Counter()
    for key, envs in _windowed(tables, with_table).items():
        w = newest(envs)
        expected[(w["source_table"], w["business_key"], key[-1], w["event_id"], w["event_timestamp"],
                  w["operation"], w["payload"], len(envs))] += 1
    report = reports.lww_windowed if with_table else reports.lww_business_key_only
    got = Counter((r.source_table, r.business_key, r.window_start, r.event_id, r.event_timestamp,
                   r.operation, as_text(r.payload), r.events) for r in report(spark, tables).collect())
    assert got == expected


def test_dedup_event_id_matches(spark, tables):
    per_id = defaultdict(list)
    for env, body, arrival in envelopes(messages(tables)):
        per_id[env["event_id"]].append((arrival, body, env))
    expected = Counter()
    for eid, copies in per_id.items():
        arrival, _, env = min(copies, key=lambda c: (c[0], c[1]))
        expected[(eid, arrival, env["source_table"], env["business_key"], env["event_timestamp"],
                  env["operation"], len(copies))] += 1
    got = Counter((r.event_id, r.arrival_ts, r.source_table, r.business_key, r.event_timestamp,
                   r.operation, r.copies) for r in reports.dedup_event_id(spark, tables).collect())
    assert got == expected


def test_ingest_counts_match(spark, tables):
    rows = messages(tables)
    valid = envelopes(rows)
    groups = {(e["source_table"], e["business_key"], window_start(arrival)) for e, _, arrival in valid}
    r = reports.ingest_counts(spark, tables).first()
    assert r.envelopes_decoded_ok == len(valid)
    assert r.envelopes_decoded_fail == len(rows) - len(valid)
    assert r.events_dedup_kept == len(groups)
    assert r.events_dedup_dropped == len(valid) - len(groups)
    assert 0 <= r.events_invalid_timestamp <= r.envelopes_decoded_fail


NOW = dt.datetime(2026, 4, 1)
CANONICAL = ("event_id", "event_timestamp", "ingested_at", "source_table", "business_key", "operation",
             "payload_json", "payload_before_json", "schema_version", "partition_date")


def canonical_row(env):
    return (env["event_id"], env["event_timestamp"], env["ingested_at"] or NOW, env["source_table"],
            env["business_key"], env["operation"], env["payload"], env["payload_before"],
            env["schema_version"], env["event_timestamp"].date())


def spark_canonical(df):
    out = Counter()
    for r in df.collect():
        d = r.asDict()
        d["payload_json"], d["payload_before_json"] = as_text(d["payload_json"]), as_text(d["payload_before_json"])
        out[tuple(d[c] for c in CANONICAL)] += 1
    return out


def test_canonical_lines_match(spark, tables):
    expected = Counter(canonical_row(env) for env, _, _ in envelopes(_lines(tables)))
    assert spark_canonical(reports.canonical_backfill_lines(spark, tables)) == expected


def test_backfill_table_matches(spark, tables):
    from tidemark.plans import loads
    expected = Counter(canonical_row(newest(envs)) for envs in _windowed(tables, True).values())
    assert spark_canonical(loads.backfill(spark, tables)) == expected


def test_current_state_all_tables_matches(spark, tables):
    raw = pq.read_table(table_path(tables, "raw_events")).to_pylist()
    groups = defaultdict(list)
    for r in raw:
        groups[(r["source_table"], r["business_key"])].append(r)
    expected = Counter()
    for (table, key), rows in groups.items():
        w = max(rows, key=lambda r: (r["event_timestamp"], r["event_id"].encode("utf-8")))
        if w["operation"] == "delete":
            continue
        try:
            payload = text_of(json.loads(w["payload_json"]))
        except ValueError:
            payload = None
        expected[(table, key, w["event_id"], w["operation"], _naive(w["event_timestamp"]), payload)] += 1
    got = Counter((r.source_table, r.business_key, r.event_id, r.operation, r.effective_at, as_text(r.payload))
                  for r in reports.current_state_all_tables(spark, tables).collect())
    assert got == expected


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def test_payload_drift_matches(spark, tables):
    raw = pq.read_table(table_path(tables, "raw_events")).to_pylist()
    objects, rows, kinds = Counter(), Counter(), defaultdict(set)
    for r in raw:
        try:
            doc = json.loads(r["payload_json"], object_pairs_hook=dict)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        group = (r["source_table"], r["schema_version"])
        objects[group] += 1
        for k, v in doc.items():
            rows[group + (k,)] += 1
            kinds[group + (k,)].add(_kind(v))
    expected = {k: (n, sorted(kinds[k]), n / objects[k[:2]]) for k, n in rows.items()}
    got = {(r.source_table, r.schema_version, r.member): (r.rows, r.kinds, r.share)
           for r in reports.payload_drift(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for k, (n, ks, share) in expected.items():
        assert got[k][0] == n and got[k][1] == ks and abs(got[k][2] - share) < 1e-12


def test_dedup_event_id_within_matches(spark, tables):
    per_id = defaultdict(list)
    for env, body, arrival in envelopes(messages(tables)):
        per_id[env["event_id"]].append((arrival, body, env))
    expected = Counter()
    for eid, copies in per_id.items():
        kept = []
        for arrival, _, env in sorted(copies, key=lambda c: (c[0], c[1])):
            if any(0 <= (arrival - k).total_seconds() <= 600 for k in kept):
                continue
            kept.append(arrival)
            expected[(eid, arrival, env["source_table"], env["business_key"], env["event_timestamp"])] += 1
    got = Counter((r.event_id, r.arrival_ts, r.source_table, r.business_key, r.event_timestamp)
                  for r in reports.dedup_event_id_within(spark, tables).collect())
    assert got == expected
