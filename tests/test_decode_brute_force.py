"""Decoding compared with a plain-Python decoder of the same rules, over whole tables."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tidemark.operators.decode import decode, dead_letters, valid_envelopes
from tidemark.sources.tables import read_export_lines, read_messages, table_path

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
SPACE = "".join([chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
                + ["\u0085", " ", " "] + [chr(c) for c in range(0x2000, 0x200B)]
                + [" ", " ", " ", " ", "　"])
EPOCH = dt.datetime(1970, 1, 1)


class Invalid(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def _epoch(number):
    micros = number * 1000 if abs(number) > 2e10 else number * 1_000_000
    return EPOCH + dt.timedelta(microseconds=int(micros))


def _timestamp(value):
    if isinstance(value, bool) or value is None:
        raise Invalid("timestamp")
    if isinstance(value, (int, float)):
        return _epoch(value)
    if isinstance(value, str):
        if re.fullmatch(r"[0-9]+", value):
            return _epoch(int(value))
        if ISO.match(value):
            text = value[:-1] + "+00:00" if value.endswith("Z") else value
            try:
                parsed = dt.datetime.fromisoformat(text)
            except ValueError:
                raise Invalid("timestamp")
            if parsed.tzinfo is not None:
                parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return parsed
    raise Invalid("timestamp")


def canonical(value):
    """JSON value with integral floats as ints: payloads compare by value, not spelling."""
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def text_of(value):
    return json.dumps(canonical(value), sort_keys=True)


def plain_decode(body: bytes):
    """The envelope as a tuple, or None when the body is not a valid envelope."""
    try:
        text = body.decode("utf-8")
        if text.startswith("﻿"):
            raise Invalid("bom")
        doc = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
        if not isinstance(doc, dict):
            raise Invalid("not an object")
        for name in ("event_id", "source_table", "business_key", "operation"):
            if not isinstance(doc.get(name), str):
                raise Invalid(name)
        key = doc["business_key"].strip(SPACE)
        if not key or doc["operation"] not in ("insert", "update", "delete"):
            raise Invalid("key or operation")
        if "event_timestamp" not in doc:
            raise Invalid("event_timestamp")
        event_ts = _timestamp(doc["event_timestamp"])
        ingested = None if doc.get("ingested_at") is None else _timestamp(doc["ingested_at"])
        payload = doc.get("payload", {})
        before = doc.get("payload_before")
        if not isinstance(payload, dict) or not (before is None or isinstance(before, dict)):
            raise Invalid("payload")
        version = doc.get("schema_version", 1)
        if isinstance(version, bool) or version is None:
            raise Invalid("schema_version")
        if isinstance(version, float):
            if not math.isfinite(version) or version != int(version):
                raise Invalid("schema_version")
            version = int(version)
        elif isinstance(version, str):
            if not re.fullmatch(r"[+-]?[0-9]+", version):
                raise Invalid("schema_version")
            version = int(version)
        elif not isinstance(version, int):
            raise Invalid("schema_version")
        if not -(2 ** 63) <= version < 2 ** 63:
            raise Invalid("schema_version")
    except (Invalid, UnicodeDecodeError, ValueError, RecursionError):
        return None
    return (doc["event_id"], event_ts, ingested, doc["source_table"], key, doc["operation"],
            text_of(payload), None if before is None else text_of(before), version)


def _spark_rows(df):
    out = []
    for r in df.collect():
        out.append((r.event_id, r.event_timestamp, r.ingested_at, r.source_table, r.business_key,
                    r.operation, text_of(json.loads(r.payload)),
                    None if r.payload_before is None else text_of(json.loads(r.payload_before)),
                    r.schema_version))
    return Counter(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_decoding_matches_plain_decoder(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    bodies = pq.read_table(table_path(tables_dir, "bus_messages"), columns=["value"]).column(0).to_pylist()
    expected = Counter(e for e in (plain_decode(b) for b in bodies) if e is not None)
    decoded = decode(read_messages(spark, table_path(tables_dir, "bus_messages")))
    got = _spark_rows(valid_envelopes(decoded))
    assert got == expected
    assert dead_letters(decoded).count() == len(bodies) - sum(expected.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_decoding_matches_plain_decoder(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    lines = pq.read_table(table_path(tables_dir, "backfill_lines"), columns=["value"]).column(0).to_pylist()
    expected = Counter(e for e in (plain_decode(v.encode("utf-8")) for v in lines) if e is not None)
    got = _spark_rows(valid_envelopes(decode(read_export_lines(spark, table_path(tables_dir, "backfill_lines")), "value")))
    assert got == expected
