"""Event-time dedup on a stream drops rows behind the watermark and counts them.

A micro-batch filters late rows against the watermark of the batch before it,
so the late row comes two batches after the one that moved the watermark.
The messages are made up for the test.
"""

import datetime as dt
import json

from tidemark.schemas import MESSAGE
from tidemark.session import run_dir
from tidemark.streaming import start_late_rows


def _msg(eid, ts, key="k1"):
    return bytearray(json.dumps({"event_id": eid, "event_timestamp": ts, "source_table": "orders",
                                 "business_key": key, "operation": "update"}).encode())


def test_rows_behind_the_watermark_are_dropped_and_counted(spark):
    base = run_dir(spark, "test-late-rows")
    arrival = dt.datetime(2026, 3, 2, 12, 0)
    batches = [
        [(_msg("a", "2026-03-02T10:00:00Z"), arrival), (_msg("b", "2026-03-02T10:30:00Z", "k2"), arrival)],
        [(_msg("c", "2026-03-02T11:00:00Z", "k3"), arrival)],
        [(_msg("late", "2026-03-02T09:00:00Z"), arrival), (_msg("d", "2026-03-02T11:30:00Z", "k5"), arrival)],
        [(_msg("close", "2026-03-04T00:00:00Z", "k4"), arrival)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{base}/source/batch-{i}")
    query = start_late_rows(spark, f"{base}/source/*/*.parquet", f"{base}/out", f"{base}/ckpt",
                            watermark_delay="10 minutes", max_files_per_trigger=1)
    query.awaitTermination()
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in query.recentProgress for op in p.get("stateOperators", []))
    ids = {r.event_id for r in spark.read.parquet(f"{base}/out").collect()}
    assert dropped == 1
    assert "late" not in ids and {"a", "b", "c", "d"} <= ids
