"""Batch backfill: export lines -> dead letters + deduplicated canonical events.

Steps: decode every line (bad lines become dead letters), keep each event id
once (its first line in file order), keep the last write per key and
ten-minute event-time window, shape canonical rows and load them into the
day-partitioned raw table without writing an event id twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.canonical import to_canonical
from tidemark.operators.decode import dead_letters, decode, ingest_counters, valid_envelopes
from tidemark.operators.dedup import epoch_window_start, first_line_per_event, last_write_wins
from tidemark.schemas import ENVELOPE_COLUMNS, RAW_EVENT, RAW_EVENT_COLUMNS
from tidemark.sinks.events import append_new_events
from tidemark.sinks.records import write_dead_letters

#: Tumbling dedup window, seconds.
DEDUP_WINDOW_SECONDS = 600
#: Keys of last-write-wins. Keying on the business key alone lets tables that
#: share a key (an order and a customer both ``51000123``) erase each other.
DEFAULT_KEYS = ("source_table", "business_key")


def as_instant(value) -> Column:
    """A timestamp literal from a ``datetime``/ISO text (naive means UTC) or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def dedup_lines(valid_lines: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                window_seconds: int | None = DEDUP_WINDOW_SECONDS,
                time_col: str = "event_timestamp", count_col: str | None = None) -> DataFrame:
    """First line per event id, then last write per key (and window)."""
    once = first_line_per_event(valid_lines)
    return last_write_wins(once.select(*ENVELOPE_COLUMNS, *([] if time_col in ENVELOPE_COLUMNS else [time_col])),
                           keys, window_seconds=window_seconds, time_col=time_col,
                           count_col=count_col)


def backfill_events(lines: DataFrame, *, now=None, keys: Sequence[str] = DEFAULT_KEYS,
                    window_seconds: int | None = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """The canonical rows a backfill loads (no writes)."""
    decoded = decode(lines, "value")
    valid = valid_envelopes(decoded, keep=("file_path", "line_no"))
    winners = dedup_lines(valid, keys, window_seconds)
    return to_canonical(winners.select(*ENVELOPE_COLUMNS), as_instant(now) if now is not None else None)


@dataclass
class BackfillResult:
    """What a backfill run wrote and its ingest counters."""

    rows_written: int
    counters: dict


def run_backfill(lines: DataFrame, raw_path: str, dead_letter_prefix: str, *, now=None,
                 keys: Sequence[str] = DEFAULT_KEYS,
                 window_seconds: int | None = DEDUP_WINDOW_SECONDS,
                 idempotent: bool = True) -> BackfillResult:
    """Run the backfill: write dead letters and load new canonical rows.

    The decoded lines are persisted because three consumers read them (dead
    letters, counters, the load). Re-running with the same input adds nothing.
    """
    decoded = decode(lines, "value").persist()
    try:
        where = tuple(c for c in ("file_path", "line_no") if c in lines.columns)
        write_dead_letters(dead_letters(decoded, keep=where), dead_letter_prefix)
        valid = valid_envelopes(decoded, keep=("file_path", "line_no"))
        winners = dedup_lines(valid, keys, window_seconds)
        canonical = to_canonical(winners.select(*ENVELOPE_COLUMNS),
                                 as_instant(now) if now is not None else None)
        group = [F.col(k) for k in keys]
        if window_seconds:
            group.append(epoch_window_start(F.col("event_timestamp"), window_seconds))
        counters = ingest_counters(decoded, group).first().asDict()
        written = append_new_events(canonical.select(*RAW_EVENT_COLUMNS), raw_path,
                                    schema=RAW_EVENT, idempotent=idempotent)
        return BackfillResult(written, counters)
    finally:
        decoded.unpersist()
