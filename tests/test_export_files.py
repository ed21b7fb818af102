"""Backfill straight from JSON-lines export files (made-up file contents)."""

import json
import os
import tempfile

from tidemark.operators.decode import dead_letters, decode, valid_envelopes
from tidemark.plans.ingest import run_backfill
from tidemark.schemas import RAW_EVENT
from tidemark.session import run_dir
from tidemark.sources.tables import read_export_files


def _line(eid, key, ts="2026-02-20T10:00:00+00:00", op="insert"):
    # made up for the test
    return json.dumps({"event_id": eid, "event_timestamp": ts, "source_table": "orders",
                       "business_key": key, "operation": op, "payload": {"amount": 1}})


def test_export_files_keep_bad_lines_and_load_the_rest(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-export-test-")
    with open(os.path.join(folder, "part-00000.jsonl"), "w", encoding="utf-8", newline="") as f:
        f.write("﻿" + _line("a", "1") + "\r\n")           # byte-order mark of the file: dead letter
        f.write(_line("a", "1") + "\r\n")
        f.write("﻿" + _line("e", "5") + "\r\n")           # byte-order mark inside the file: dead letter
        f.write(_line("b", "2") + "\r\n")                     # trailing carriage return: fine
        f.write("\r\n")                                       # blank line: dead letter
        f.write(_line("c", "3", ts="2026-02-20T10:05:00Z", op="update") + "\n")
    with open(os.path.join(folder, "part-00001.jsonl"), "w", encoding="utf-8") as f:
        f.write(_line("b", "2") + "\n")                       # exported twice
        f.write('{"event_id": "d", "truncated\n')              # junk: dead letter
    lines = read_export_files(spark, os.path.join(folder, "*.jsonl"))
    decoded = decode(lines, "value")
    assert sorted(r.event_id for r in valid_envelopes(decoded).collect()) == ["a", "b", "b", "c"]
    assert dead_letters(decoded).count() == 4

    base = run_dir(spark, "test-export-files")
    result = run_backfill(lines, f"{base}/raw", f"{base}/dead", now="2026-04-01 00:00:00")
    table = spark.read.schema(RAW_EVENT).parquet(f"{base}/raw")
    assert sorted(r.event_id for r in table.collect()) == ["a", "b", "c"]
    assert result.rows_written == 3
    assert result.counters["envelopes_decoded_fail"] == 4
    dead = spark.read.json(f"{base}/dead").collect()
    assert len(dead) == 4 and all(r.error for r in dead)
