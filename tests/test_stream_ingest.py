"""The streaming ingest on made-up messages: winners, redeliveries, restarts, counters."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.schemas import MESSAGE, RAW_EVENT
from tidemark.streaming import close_windows, fold_late_events, start_ingest

T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)


def message(event_id, minutes, event_minutes=0, key="k1", **changes):
    """A made-up order change, delivered ``minutes`` after T0."""
    body = {"event_id": event_id, "event_timestamp": (T0 + dt.timedelta(minutes=event_minutes)).isoformat(),
            "source_table": "orders", "business_key": key, "operation": "update", "payload": {"id": 1},
            "schema_version": 2, **changes}
    return bytearray(json.dumps(body).encode()), T0 + dt.timedelta(minutes=minutes)


def deliver(spark, base, *batches, end=None, **options):
    """Each batch arrives as files of its own and is taken in by a run of its own, from one checkpoint."""
    for n, batch in enumerate(batches):
        spark.createDataFrame(list(batch), MESSAGE).write.parquet(f"{base}/source/{n}")
        run = start_ingest(spark, f"{base}/source/*", f"{base}/raw", f"{base}/dead", f"{base}/checkpoint",
                           state_partitions=2, **options)
        run.intake.awaitTermination()
        if n == len(batches) - 1:
            close_windows(spark, f"{base}/checkpoint", end or T0 + dt.timedelta(days=9), options.get("time_col", "arrival_ts"))
        run.await_done()
    return ids(spark, base), run.counters()


def ids(spark, base):
    return sorted(r.event_id for r in spark.read.schema(RAW_EVENT).parquet(f"{base}/raw").collect())


@pytest.mark.parametrize("cut", [False, True])
def test_a_redelivery_six_days_later_writes_nothing(spark, tmp_path, cut):
    first = [message("A", 0, 0), message("B", 1, 5), message("E", 2, 0, key="k2")]
    again = [message("A", 24, 0), message("E", 6 * 1440, 0, key="k2")]
    found, counts = deliver(spark, tmp_path, *([first, again] if cut else [[*first, *again]]))
    assert found == ["B", "E"]
    assert (counts["new_events"], counts["repeated_events"], counts["events_dedup_kept"]) == (3, 2, 2)


def test_the_earliest_copy_of_a_batch_counts(spark, tmp_path):
    copies = [message("A", 30, 0), message("A", 1, 0), message("A", 55, 0), message("B", 2, -5)]
    found, _ = deliver(spark, tmp_path, copies)
    assert found == ["A"]  # both arrived in the first window, where the newer change wins


def test_forgotten_ids_leave_the_state(spark, tmp_path):
    batches = [[message(f"e{day}", day * 1440, key=f"k{day}")] for day in range(0, 40, 5)]
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, MESSAGE).write.parquet(f"{tmp_path}/source/{n}")
        run = start_ingest(spark, f"{tmp_path}/source/*", f"{tmp_path}/raw", f"{tmp_path}/dead", f"{tmp_path}/checkpoint",
                           state_partitions=2)
        run.await_done()
        assert run.remembered_ids() <= 4
    assert len(ids(spark, tmp_path)) == 7  # the last window is still open


def test_bad_messages_become_dead_letters_and_are_counted(spark, tmp_path):
    # the last body is made up to be no JSON
    rows = [message("A", 0), message("huge", 1, event_timestamp=9e31), message("text", 1, event_timestamp="9" * 32),
            (bytearray(b"no json"), T0)]
    found, counts = deliver(spark, tmp_path, rows)
    dead = spark.read.schema("raw string, error string").json(f"{tmp_path}/dead")
    assert found == ["A"] and dead.where(F.col("error").contains("event_timestamp")).count() == 2
    assert (counts["envelopes_decoded_ok"], counts["envelopes_decoded_fail"], counts["events_dedup_kept"]) == (1, 3, 1)


def test_late_events_are_kept_whole_and_folded_in(spark, tmp_path):
    batches = [[message("A", 0, 0), message("far", 1, 99_999, key="k9")], [message("C", 60, 60, key="k3")],
               [message("B", 61, 1), message("D", 61, 2, key="k4"), message("C", 62, 60, key="k3"), (bytearray(b"{"), T0)]]
    found, counts = deliver(spark, tmp_path, *batches, time_col="event_timestamp")
    assert found == ["A", "C"]
    on_time = counts["new_events"] - counts["late_events"]
    assert (on_time, counts["late_events"], counts["repeated_events"], counts["envelopes_decoded_fail"]) == (2, 3, 1, 1)
    assert counts["messages"] == 7
    for _ in range(2):  # a second fold changes nothing
        fold_late_events(spark, f"{tmp_path}/dead_late", f"{tmp_path}/raw", f"{tmp_path}/staging")
        assert ids(spark, tmp_path) == ["B", "C", "D", "far"]
