"""The audit trail and the gaps in the change log against plain-Python versions, and on made-up rows."""

import json
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators.audit import field_changes, history_gaps
from tidemark.sources.tables import read_raw_events, table_path


def _number(text):
    return Decimal(text).normalize()


def _object(text):
    try:
        value = json.loads(text, parse_float=_number, parse_int=_number) if text is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _equal(a, b):
    if isinstance(a, Decimal) and isinstance(b, str) or isinstance(b, Decimal) and isinstance(a, str):
        try:
            return Decimal(a) == Decimal(b)
        except ArithmeticError:
            return False
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def _histories(raw):
    keys = defaultdict(dict)
    for r in raw.collect():
        rank = (r.event_id.encode(), _object(r.payload_before_json) is not None)
        held = keys[r.source_table, r.business_key].get(r.event_timestamp)
        if held is None or rank > held[0]:
            keys[r.source_table, r.business_key][r.event_timestamp] = (rank, r)
    return {key: [found[at][1] for at in sorted(found)] for key, found in keys.items()}


def _plain_field_changes(raw):
    for key, changes in _histories(raw).items():
        readable = [c for c in changes if c.operation == "delete" or _object(c.payload_json) is not None]
        for before, after in zip(readable, readable[1:]):
            if "delete" not in (before.operation, after.operation):
                old, new = _object(before.payload_json), _object(after.payload_json)
                for name in old.keys() | new.keys():
                    if not _equal(old.get(name), new.get(name)):
                        yield (*key, after.event_timestamp, name, after.event_id, old.get(name), new.get(name))


def _plain_gaps(raw):
    for key, changes in _histories(raw).items():
        for before, after in zip([None, *changes], changes):
            exists, at = before is not None and before.operation != "delete", before and before.event_timestamp
            row = (*key, after.event_timestamp, at, after.event_id)
            if exists and after.operation == "insert":
                yield (*row, "no_delete", None)
            elif not exists and after.operation != "insert":
                yield (*row, "no_insert", None)
            elif exists:
                held, image = _object(before.payload_json) or {}, _object(after.payload_before_json) or {}
                names = tuple(sorted((n for n in image if image[n] is not None and held.get(n) is not None
                                      and not _equal(image[n], held[n])), key=str.encode))
                if names:
                    yield (*row, "broken", names)


def _value(text):
    return None if text is None else json.loads(text, parse_float=_number, parse_int=_number)


def test_both_reports_equal_plain_versions_over_the_whole_table(spark, sf001):
    raw = read_raw_events(spark, table_path(sf001, "raw_events")).cache()
    found = [(*r[:5], _value(r.old_value), _value(r.new_value)) for r in field_changes(raw).collect()]
    assert len(found) > 1000 and sorted(map(repr, found)) == sorted(map(repr, _plain_field_changes(raw)))
    gaps = [(*r[:6], r.fields and tuple(r.fields)) for r in history_gaps(raw).collect()]
    assert gaps and sorted(map(repr, gaps)) == sorted(map(repr, _plain_gaps(raw)))


def _events(spark, rows):
    """Made-up events of one key: (event id, time, operation, payload, before-image)."""
    frame = spark.createDataFrame(rows, "event_id string, ts string, operation string, payload_json string, payload_before_json string")
    return frame.select(F.lit("t").alias("source_table"), F.lit("k").alias("business_key"),
                        F.col("ts").cast("timestamp").alias("event_timestamp"), "*").drop("ts")


def test_values_are_compared_by_meaning(spark):
    rows = [("a", "2026-03-01 00:00", "insert", '{"n":12.5,"s":"x","z":null,"o":{"a":1,"b":2},"e":1e10,"t":"1"}', None),
            ("b", "2026-03-01 00:01", "update", "[1]", None),
            ("c", "2026-03-02 09:00", "update", '{"n":"12.50","s":"x ","o":{"b":2,"a":1},"e":10000000000,"t":"1.0"}', None),
            ("c", "2026-03-02 09:00", "update", '{"n":"12.50","s":"x ","o":{"b":2,"a":1},"e":10000000000,"t":"1.0"}', None),
            ("d", "2026-03-03 00:00", "delete", "{}", None), ("e", "2026-03-04 00:00", "insert", '{"n":1}', None),
            ("f", "2026-03-04 00:00", "insert", '{"n":true}', None), ("g", "2026-03-09 00:00", "update", '{"n":1}', None)]
    found = {(r.event_id, r.field, r.old_value, r.new_value) for r in field_changes(_events(spark, rows)).collect()}
    assert found == {("c", "s", '"x"', '"x "'), ("c", "t", '"1"', '"1.0"'), ("g", "n", "true", "1")}


def test_gaps_and_copies_with_and_without_a_before_image(spark):
    rows = [("a", "2026-03-01 00:00", "update", '{"n":1}', None), ("b", "2026-03-02 00:00", "insert", '{"n":2}', None),
            ("c", "2026-03-02 00:10", "update", '{"n":4}', None), ("c", "2026-03-02 00:10", "update", '{"n":4}', '{"n":3,"é":1,"m":null}'),
            ("d", "2026-03-05 00:00", "delete", "{}", '{"n":"4.0"}'), ("e", "2026-03-06 00:00", "delete", "{}", None)]
    found = [(r.event_id, r.issue, r.fields) for r in history_gaps(_events(spark, rows)).orderBy("lost_before").collect()]
    assert found == [("a", "no_insert", None), ("b", "no_delete", None), ("c", "broken", ["n"]), ("e", "no_insert", None)]
    assert history_gaps(_events(spark, rows).limit(0)).count() == 0
