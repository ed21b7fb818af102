"""Decoding and validation of change envelopes.

All message bodies below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators.canonical import to_canonical
from tidemark.operators.decode import dead_letters, decode, ingest_counters, valid_envelopes
from tidemark.schemas import MESSAGE

UTC = dt.timezone.utc
#: When the made-up stock change below happened, and when it was delivered.
CHANGED, ARRIVAL = dt.datetime(2026, 3, 9, 16, 45, 30), dt.datetime(2026, 3, 9, 16, 47, tzinfo=UTC)
BASE = {
    "schema_version": 2, "operation": "update", "source_table": "inventory", "business_key": "SKU-7",
    "event_id": "stock-41", "event_timestamp": "2026-03-09T16:45:30Z",
    "payload": {"sku": "SKU-7", "warehouse": "north", "on_hand": 7, "reserved": 2},
    "payload_before": {"sku": "SKU-7", "on_hand": 9},
}


def body(**changes):
    msg = dict(BASE)
    for k, v in changes.items():
        if v is _MISSING:
            msg.pop(k, None)
        else:
            msg[k] = v
    return json.dumps(msg).encode()


_MISSING = object()


def run(spark, bodies):
    df = spark.createDataFrame([(bytearray(b), ARRIVAL) for b in bodies], MESSAGE)
    decoded = decode(df)
    return decoded, valid_envelopes(decoded, keep=("arrival_ts",)).collect(), dead_letters(decoded).collect()


_RESULTS: dict = {}


def decode_cases(spark, bodies):
    """Decode many case bodies in one Spark job; results cached by body."""
    todo = [b for b in dict.fromkeys(bodies) if b not in _RESULTS]
    if not todo:
        return
    df = spark.createDataFrame([(i, bytearray(b), ARRIVAL) for i, b in enumerate(todo)],
                               "case_id int, value binary, arrival_ts timestamp")
    decoded = decode(df)
    good = {r.case_id: r for r in valid_envelopes(decoded, keep=("arrival_ts", "case_id")).collect()}
    bad = {r.case_id: r for r in dead_letters(decoded, keep=("case_id",)).collect()}
    for i, b in enumerate(todo):
        _RESULTS[b] = (good.get(i), bad.get(i))


def one(spark, raw):
    """``(envelope, dead_letter)`` of one body, one of them None."""
    if raw not in _RESULTS:
        decode_cases(spark, [raw] + all_case_bodies())
    return _RESULTS[raw]


def test_a_stock_change_becomes_a_typed_envelope(spark):
    good, bad = one(spark, body())
    assert bad is None
    assert (good.source_table, good.business_key, good.operation) == ("inventory", "SKU-7", "update")
    assert good.event_timestamp == CHANGED and good.ingested_at is None and good.schema_version == 2
    assert json.loads(good.payload)["reserved"] == 2 and json.loads(good.payload_before)["on_hand"] == 9


def test_a_dead_letter_keeps_the_text_and_names_the_fault(spark):
    good, bad = one(spark, body(operation="merge"))
    assert good is None and json.loads(bad.raw)["operation"] == "merge" and "operation" in bad.error


STRUCTURAL = [
    b"", b"<html>502</html>", b"\xff\xfe{}", b"[1]", b"null", body() + b" x", body() + b"] x",
    b'{"event_id": "a", "event_id": "b"}', b"\xef\xbb\xbf" + body(),
    body().replace(b'"on_hand": 7', b'"on_hand": NaN'),
    body().replace(b'"on_hand": 7', b'"on_hand": Infinity'),
    body()[:-5],
]


@pytest.mark.parametrize("raw", STRUCTURAL)
def test_structural_failures(spark, raw):
    good, bad = one(spark, raw)
    assert good is None and bad is not None and bad.error


def test_white_space_around_object_is_allowed(spark):
    good, bad = one(spark, b" \t" + body() + b"\r\n")
    assert bad is None and good.event_id == "stock-41"


def test_invalid_utf8_is_replaced_in_raw(spark):
    _, bad = one(spark, b'{"a": "\xff"}')
    assert "�" in bad.raw


@pytest.mark.parametrize("field", ["event_id", "event_timestamp", "source_table", "business_key", "operation"])
def test_required_field_missing_or_null(spark, field):
    assert one(spark, body(**{field: _MISSING}))[0] is None
    assert one(spark, body(**{field: None}))[0] is None


INVALID = [
    {"event_id": 12}, {"business_key": 12}, {"business_key": "   "}, {"operation": "upsert"},
    {"operation": "INSERT"}, {"payload": None}, {"payload": [1]}, {"payload": "x"},
    {"payload_before": [1]}, {"schema_version": 2.5}, {"schema_version": None},
    {"schema_version": "v2"}, {"event_timestamp": "10:00:00"}, {"event_timestamp": "now"},
    {"event_timestamp": ""}, {"ingested_at": "yesterday"}, {"event_timestamp": True},
]


@pytest.mark.parametrize("changes", INVALID)
def test_invalid_fields(spark, changes):
    good, bad = one(spark, body(**changes))
    assert good is None and bad.error


@pytest.mark.parametrize("op", ["insert", "update", "delete"])
def test_operations_without_payload_are_accepted(spark, op):
    good, _ = one(spark, body(operation=op, payload=_MISSING))
    assert good.operation == op and good.payload == "{}"


def test_keys_are_stripped_of_unicode_space(spark):
    good, _ = one(spark, body(business_key="\t SKU-7　 "))
    assert good.business_key == "SKU-7"


def test_source_table_is_not_trimmed(spark):
    good, _ = one(spark, body(source_table=" orders"))
    assert good.source_table == " orders"


@pytest.mark.parametrize("before, expected", [(_MISSING, None), (None, None), ({}, "{}")])
def test_payload_before(spark, before, expected):
    good, _ = one(spark, body(payload_before=before))
    assert good.payload_before == expected


@pytest.mark.parametrize("version, expected", [(_MISSING, 1), ("2", 2), (2.0, 2), (2, 2)])
def test_schema_version(spark, version, expected):
    assert one(spark, body(schema_version=version))[0].schema_version == expected


SECONDS = int(CHANGED.replace(tzinfo=UTC).timestamp())
TIMESTAMPS = [SECONDS, str(SECONDS), SECONDS * 1000, "2026-03-09T16:45:30", "2026-03-09 16:45:30+00:00",
              "2026-03-09T13:45:30-03:00"]


@pytest.mark.parametrize("ts", TIMESTAMPS)
def test_timestamp_shapes(spark, ts):
    good, _ = one(spark, body(event_timestamp=ts))
    assert good.event_timestamp == CHANGED


def test_unknown_fields_are_ignored(spark):
    good, _ = one(spark, body(source={"connector": "x"}, _trace=1))
    assert good is not None


def test_partition_date_is_the_utc_date(spark):
    decoded, good, _ = run(spark, [body(event_timestamp="2026-05-20T23:30:00-04:00"),
                                   body(event_id="b", event_timestamp="2026-05-20T23:59:00",
                                        ingested_at=_MISSING)])
    now = F.lit(dt.datetime(2026, 6, 2, tzinfo=UTC)).cast("timestamp")
    rows = {r.event_id: r for r in to_canonical(valid_envelopes(decoded), now).collect()}
    assert rows["stock-41"].partition_date == dt.date(2026, 5, 21)
    assert rows["b"].partition_date == dt.date(2026, 5, 20)
    assert rows["b"].ingested_at == dt.datetime(2026, 6, 2)


def test_canonical_row_has_ten_columns(spark):
    decoded, _, _ = run(spark, [body(payload={"x": 1})])
    row = to_canonical(valid_envelopes(decoded)).collect()[0].asDict()
    assert list(row) == ["event_id", "event_timestamp", "ingested_at", "source_table", "business_key",
                         "operation", "payload_json", "payload_before_json", "schema_version",
                         "partition_date"]
    assert row["operation"] == "update" and json.loads(row["payload_json"]) == {"x": 1}


def test_counters_add_up(spark):
    bodies = [body(), body(event_id="e2"), b"junk", body(event_timestamp="now"),
              body(ingested_at="later")]
    decoded, good, bad = run(spark, bodies)
    c = ingest_counters(decoded, [F.col("business_key")]).first()
    assert c.envelopes_decoded_ok == 2 and c.envelopes_decoded_fail == 3
    assert c.events_invalid_timestamp == 2
    assert c.events_dedup_kept == 1 and c.events_dedup_dropped == 1


def test_every_message_is_good_or_bad_once(spark, sf001):
    from tidemark.sources.tables import read_messages, table_path
    msgs = read_messages(spark, table_path(sf001, "bus_messages"))
    decoded = decode(msgs)
    assert valid_envelopes(decoded).count() + dead_letters(decoded).count() == msgs.count()


def test_filters_stay_above_the_decode(spark):
    df = spark.createDataFrame([(bytearray(body()), ARRIVAL)], MESSAGE)
    plan = valid_envelopes(decode(df))._jdf.queryExecution().optimizedPlan()
    filters = []

    def walk(p):
        if p.nodeName() == "Filter":
            filters.append(p.condition().toString())
        for i in range(p.children().size()):
            walk(p.children().apply(i))
    walk(plan)
    assert filters and all("parseJson" not in f and "parse_json" not in f for f in filters)


REQUIRED = ["event_id", "event_timestamp", "source_table", "business_key", "operation"]


def all_case_bodies():
    """Every body the single-case tests decode, so one job serves them all."""
    bodies = [body(), body(operation="merge"), b" \t" + body() + b"\r\n", b'{"a": "\xff"}', *STRUCTURAL]
    bodies += [body(**{f: _MISSING}) for f in REQUIRED] + [body(**{f: None}) for f in REQUIRED]
    bodies += [body(**c) for c in INVALID]
    bodies += [body(operation=op, payload=_MISSING) for op in ("insert", "update", "delete")]
    bodies += [body(business_key="\t SKU-7　 "), body(source_table=" orders"),
               body(source={"connector": "x"}, _trace=1)]
    bodies += [body(payload_before=b) for b in (_MISSING, None, {})]
    bodies += [body(schema_version=v) for v in (_MISSING, "2", 2.0, 2)]
    bodies += [body(event_timestamp=t) for t in TIMESTAMPS]
    return bodies


def test_ids_are_found_without_spelling_out_payloads(spark):
    # made-up envelopes: payloads of every JSON type
    payloads = ['{"a": 1}', "{}", "[1]", "null", '"x"', "1", "true"]
    body = ('{{"event_id": "e{0}", "event_timestamp": "2026-03-02T08:00:00Z", "source_table": "orders", "business_key": "1", '
            '"operation": "update", "payload": {{}}, "schema_version": 1, "payload_before": {1}}}')
    rows = [(bytearray(body.format(n, p).encode()),) for n, p in enumerate(payloads)]
    found = valid_envelopes(decode(spark.createDataFrame(rows, "value binary"))).select("event_id")
    assert sorted(r.event_id for r in found.collect()) == ["e0", "e1", "e3"]
    assert "tojson" not in found._jdf.queryExecution().executedPlan().toString().replace("_", "").lower()
