"""Replay of dead letters: mend what can be mended and load it into the raw table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.canonical import to_canonical
from tidemark.operators.decode import ERROR, decode, valid_envelopes
from tidemark.operators.dedup import first_arrival
from tidemark.operators.mending import mended_body
from tidemark.plans.ingest import as_instant
from tidemark.schemas import RAW_EVENT
from tidemark.sinks.events import append_new_events, table_exists


@dataclass
class ReplayResult:
    """The events a replay appended, and how many letters it recovered, found loaded already and left."""

    appended: DataFrame
    recovered: int
    already_loaded: int
    left: int


def replay_dead_letters(letters: DataFrame, accepted: DataFrame, raw_path: str, left_path: str, *, now=None) -> ReplayResult:
    """Mend dead letters ``(value, arrival_ts, raw, error)`` and append their events to the table at ``raw_path``.

    An event is appended once, from its earliest letter, unless the table holds its ``event_id`` or ``accepted``
    does: the ids the intake has taken in, also those it then dropped for a newer change. Letters that
    cannot be mended go to ``left_path``, a new folder, with their reason. A second replay appends nothing.
    """
    spark = letters.sparkSession
    # written once: every later step reads the judged letters, not the messages
    judged = decode(letters.withColumn("_mended", mended_body(F.col("value"))), "_mended").checkpoint()
    left = judged.where(F.col(ERROR).isNotNull()).select("raw", "error", "arrival_ts")
    left.write.json(left_path)
    mended = valid_envelopes(judged, keep=("arrival_ts", "value"))
    known = accepted.select("event_id")
    if table_exists(spark, raw_path):
        known = known.unionByName(spark.read.schema(RAW_EVENT).parquet(raw_path).select("event_id"))
    # only known ids that a mended letter carries leave their scan
    held = known.join(mended.select("event_id").distinct(), "event_id", "left_semi").distinct()
    fresh = mended.join(held, "event_id", "left_anti").checkpoint()
    events = to_canonical(first_arrival(fresh, count_col=None), as_instant(now) if now is not None else None).checkpoint()
    append_new_events(events, raw_path, schema=RAW_EVENT)
    recovered = fresh.count()
    return ReplayResult(events, recovered, mended.count() - recovered, left.count())
