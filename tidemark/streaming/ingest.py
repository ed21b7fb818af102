"""Streaming ingest: message stream -> dead letters, late events and canonical raw-table rows.

Two chained queries, each with built-in state that expires:

1. *Intake* decodes the messages and keeps each event once, at its earliest
   copy. ``dropDuplicatesWithinWatermark`` tells which ids are new; it
   forgets them once the broker can no longer deliver them again
   (``remember``, seven days). Within a micro-batch it keeps any one copy, so the earliest is chosen
   from all of the batch's copies afterwards. Bad messages, late events, first copies and the
   batch's counts each go to a table of their own, once per batch.
2. *Windows* reads the first copies and closes a window of ``time_col`` when
   it is ``watermark_delay`` old: the last write of each key wins and is appended to the
   day-partitioned raw table, unless the table holds its event id.

An event is late if its window had been closed by earlier batches. It is kept
whole in the table of late events; :func:`fold_late_events` brings the late events of event-time windows into
the raw table. ``key_only_append`` is a lighter at-least-once mode:
business key alone, no event-id step, plain append.

Under ``checkpoint_path`` lie the two checkpoints, ``events`` (first copies, including those that lost
their window) and ``counts``. Only batches that the second query has read may be deleted there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timestamps import utc_date
from tidemark.operators.canonical import to_canonical
from tidemark.operators.decode import BAD_TIMESTAMP, ERROR, dead_letters, decode, valid_envelopes
from tidemark.operators.dedup import epoch_window_start, last_write_wins, newest_first
from tidemark.schemas import ENVELOPE_COLUMNS, MESSAGE, RAW_EVENT, RAW_EVENT_COLUMNS
from tidemark.sinks.batches import publish_batch, read_batches
from tidemark.sinks.events import append_new_events, finish_replacing, replace_days, table_exists

DEFAULT_KEYS = ("source_table", "business_key")
#: How long a broker keeps messages, and so how long a copy of an event can still come.
RETENTION = "7 days"
WINDOW_SECONDS = 600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FIRST_COPY = ("event_id string, event_timestamp timestamp, ingested_at timestamp, source_table string, business_key string, "
              "operation string, payload string, payload_before string, schema_version bigint, arrival_ts timestamp")
COUNTS = ("clock timestamp, messages bigint, envelopes_decoded_fail bigint, events_invalid_timestamp bigint, "
          "new_events bigint, late_events bigint")
WINNERS = "events_dedup_kept bigint"


@contextmanager
def _settings(spark: SparkSession, **values: str | None):
    """Session settings that hold while a query starts; a query keeps those it started with."""
    names = {"state_store": "spark.sql.streaming.stateStore.providerClass", "partitions": "spark.sql.shuffle.partitions",
             "idle_batches": "spark.sql.streaming.noDataMicroBatches.enabled"}
    before = {names[k]: spark.conf.get(names[k]) for k, v in values.items() if v is not None}
    for k, v in values.items():
        if v is not None:
            spark.conf.set(names[k], v)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def mark_new_events(messages: DataFrame, remember: str | None = RETENTION) -> DataFrame:
    """Decoded messages, and one more row with ``is_new`` for each event id not seen within ``remember``.

    The extra rows carry nothing but the id, so that only ids are shuffled and kept as state.
    With ``remember=None`` there are none.
    """
    rows = decode(messages.withWatermark("arrival_ts", remember or "0 seconds")).withColumn("is_new", F.lit(False))
    if remember is None:
        return rows
    new = valid_envelopes(rows, keep=("arrival_ts",)).select("event_id", "arrival_ts") \
        .dropDuplicatesWithinWatermark(["event_id"])
    return rows.unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)


def first_copies(marked: DataFrame) -> DataFrame:
    """The earliest copy (ties: smallest body) of every new event of a batch from :func:`mark_new_events`."""
    rows = valid_envelopes(marked.where("not is_new"), keep=("arrival_ts", "value")).withColumn("is_new", F.lit(False))
    ids = marked.where("is_new").select("event_id", "is_new")
    values = F.struct(*[c for c in rows.columns if c not in ("event_id", "value", "is_new")])
    order = F.when(~F.col("is_new"), F.struct("arrival_ts", "value"))
    return rows.unionByName(ids, allowMissingColumns=True).groupBy("event_id").agg(
        F.min_by(values, order).alias("first"), F.bool_or("is_new").alias("is_new")).where("is_new") \
        .select("event_id", "first.*")


def _is_late(time_col: str, closed: dt.datetime | None, window_seconds: int, delay: str) -> Column:
    """Whether earlier batches closed an event's window, or its time lies ahead of its own arrival.

    A time from the future is set aside too, since it would close all windows up to it.
    """
    ahead = F.col(time_col) > F.col("arrival_ts") + F.expr(f"INTERVAL {delay}")
    end = epoch_window_start(F.col(time_col), window_seconds) + F.expr(f"INTERVAL {window_seconds} SECONDS")
    return ahead if closed is None else ahead | (end <= F.lit(closed) - F.expr(f"INTERVAL {delay}"))


@dataclass
class IngestPaths:
    """Where an ingest reads and writes."""

    source: str
    raw: str
    dead_letters: str
    checkpoint: str
    late: str

    @property
    def events(self) -> str:
        return f"{self.checkpoint}/events"

    @property
    def counts(self) -> str:
        return f"{self.checkpoint}/counts"

    @property
    def winners(self) -> str:
        return f"{self.checkpoint}/winners"


def _one_row(spark: SparkSession, schema: str, **values) -> DataFrame:
    """A row of ``schema`` with ``values``, other columns null."""
    return spark.range(1).select(*[F.lit(values.get(name)).cast(kind).alias(name)
                                   for name, kind in (part.split() for part in schema.split(", "))])


def _take_in(paths: IngestPaths, time_col: str, window_seconds: int, delay: str, dedup: bool):
    """The intake of one micro-batch. Its counts are written last and mark it as done."""
    clocks: list[dt.datetime | None] = []  # the latest time that earlier batches saw, once it is known

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table_exists(spark, f"{paths.counts}/batch={batch_id}"):
            # done before, but what the query remembers must still be brought up to this batch
            batch.write.format("noop").mode("overwrite").save()
            return
        batch = batch.persist()
        try:
            messages = batch.where("not is_new")
            arrived, n, failed, bad_times = messages.agg(
                F.max("arrival_ts"), F.count("*"), F.count_if(F.col(ERROR).isNotNull()), F.count_if(BAD_TIMESTAMP)).first()
            if not n:
                return
            if failed:
                publish_batch(dead_letters(messages), paths.dead_letters, batch_id, "json")
            if not clocks:
                earlier = read_batches(spark, paths.counts, COUNTS).where(F.col("batch") < batch_id)
                clocks.append(earlier.agg(F.max("clock")).first()[0])
            first = (first_copies(batch) if dedup else valid_envelopes(messages, keep=("arrival_ts",))).withColumn(
                "late", _is_late(time_col, clocks[0], window_seconds, delay)).persist()
            latest, new, late = first.agg(F.max(F.when(~F.col("late"), F.col(time_col))), F.count("*"), F.count_if("late")).first()
            if late:
                publish_batch(first.where("late").drop("late"), paths.late, batch_id)
            clock = arrived if time_col == "arrival_ts" else latest
            # a row without an event carries the clock on, so that windows also close while nothing new comes
            tick = _one_row(spark, FIRST_COPY, **{time_col: clock})
            publish_batch(first.where("not late").drop("late").unionByName(tick), paths.events, batch_id)
            publish_batch(_one_row(spark, COUNTS, clock=clock, messages=n, envelopes_decoded_fail=failed, new_events=new,
                                   events_invalid_timestamp=bad_times, late_events=late), paths.counts, batch_id)
            clocks[0] = max((t for t in (clocks[0], clock) if t), default=None)
            first.unpersist()
        finally:
            batch.unpersist()
    return take


def window_winners(events: DataFrame, *, keys=DEFAULT_KEYS, time_col: str = "arrival_ts",
                   window_seconds: int = WINDOW_SECONDS, watermark_delay: str = "10 minutes") -> DataFrame:
    """The last write of every key and window of ``time_col``, once the window has closed."""
    # the second half of the condition keeps rows without an event below the watermark, which they move on
    timed = events.withWatermark(time_col, watermark_delay).where(
        F.col("event_id").isNotNull() | F.col(time_col).isNull())
    values = [c for c in ENVELOPE_COLUMNS if c not in keys]
    return timed.groupBy(*keys, F.window(time_col, f"{window_seconds} seconds").alias("w")).agg(
        F.max_by(F.struct(*values), newest_first()).alias("winner")) \
        .select(*keys, F.col("w.start").alias("window_start"), "winner.*")


def _append_winners(paths: IngestPaths, idempotent: bool, now: Column | None):
    def load(batch: DataFrame, batch_id: int) -> None:
        won = Observation()
        winners = batch.observe(won, F.count("*").alias("events_dedup_kept"))
        append_new_events(to_canonical(winners.select(*ENVELOPE_COLUMNS), now).select(*RAW_EVENT_COLUMNS), paths.raw,
                          schema=RAW_EVENT, idempotent=idempotent)
        publish_batch(_one_row(batch.sparkSession, WINNERS, **won.get), paths.winners, batch_id)
    return load


@dataclass
class StreamIngest:
    """A started ingest. ``windows`` is None while a run over what is there has yet to finish its intake."""

    spark: SparkSession
    paths: IngestPaths
    intake: StreamingQuery
    windows: StreamingQuery | None
    start_windows: Callable[[], StreamingQuery]

    def await_done(self, timeout: float | None = None) -> None:
        """Wait until all that was there is taken in and every window that can close has been written."""
        self.intake.awaitTermination(timeout)
        self.windows = self.windows or self.start_windows()
        self.windows.awaitTermination(timeout)

    def take_all(self) -> None:
        """Wait until running queries have taken in what has arrived so far."""
        self.intake.processAllAvailable()
        self.windows.processAllAvailable()

    def remembered_ids(self) -> int:
        """Event ids that the intake holds as state after its latest batch."""
        progress = self.intake.lastProgress
        return sum(op["numRowsTotal"] for op in progress["stateOperators"]) if progress else 0

    def stop(self) -> None:
        for query in (self.intake, self.windows):
            if query:
                query.stop()

    def counters(self) -> dict[str, int]:
        """:func:`ingest_totals` of this ingest so far."""
        return ingest_totals(self.spark, self.paths.checkpoint)


def ingest_totals(spark: SparkSession, checkpoint_path: str) -> dict[str, int]:
    """Counts over all batches of an ingest, restarts included; a batch that was repeated counts once.

    ``envelopes_decoded_ok`` are ``new_events`` and ``repeated_events``; ``late_events`` are new ones that came
    after their window; ``events_dedup_kept`` won their window and ``events_dedup_dropped`` are all other valid messages.
    """
    paths = IngestPaths("", "", "", checkpoint_path, "")
    names = [part.split()[0] for part in COUNTS.split(", ")][1:]
    counts = read_batches(spark, paths.counts, COUNTS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    totals = {k: int(v) for k, v in counts.first().asDict().items()}
    kept = read_batches(spark, paths.winners, WINNERS).agg(F.coalesce(F.sum("events_dedup_kept"), F.lit(0))).first()[0]
    ok = totals["messages"] - totals["envelopes_decoded_fail"]
    return totals | {"envelopes_decoded_ok": ok, "repeated_events": ok - totals["new_events"],
                     "events_dedup_kept": int(kept), "events_dedup_dropped": ok - int(kept)}


def daily_ledger(spark: SparkSession, checkpoint_path: str, raw_path: str) -> DataFrame:
    """Counts of an ingest by UTC day of arrival, for batches that hold one day or less.

    ``written`` counts the raw table's rows by the day on which their event arrived.
    """
    paths = IngestPaths("", raw_path, "", checkpoint_path, "")
    taken = read_batches(spark, paths.counts, COUNTS).select(
        utc_date(F.col("clock")).alias("arrival_date"), "messages", F.col("envelopes_decoded_fail").alias("dead_letters"),
        "new_events", (F.col("messages") - F.col("envelopes_decoded_fail") - F.col("new_events")).alias("repeats"))
    arrived = read_batches(spark, paths.events, FIRST_COPY).where("event_id is not null")
    written = arrived.join(spark.read.schema(RAW_EVENT).parquet(raw_path).select("event_id"), "event_id", "left_semi") \
        .groupBy(utc_date(F.col("arrival_ts")).alias("arrival_date")).agg(F.count("*").alias("written"))
    names = ("messages", "dead_letters", "new_events", "repeats", "written")
    return taken.unionByName(written, allowMissingColumns=True).groupBy("arrival_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names]).where("messages > 0")


def start_ingest(spark: SparkSession, source_path: str, raw_path: str, dead_letter_path: str,
                 checkpoint_path: str, *, key_only_append: bool = False, time_col: str = "arrival_ts",
                 late_path: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
                 watermark_delay: str = "10 minutes", remember: str = RETENTION, window_seconds: int = WINDOW_SECONDS,
                 spread_to: int | None = None, state_partitions: int | None = None, state_store: str | None = ROCKSDB,
                 now: Column | None = None) -> StreamIngest:
    """Start the ingest over Parquet message files arriving in ``source_path``.

    ``available_now`` processes what is there and stops (see :meth:`StreamIngest.await_done`); otherwise the
    queries run until stopped. ``time_col`` is ``arrival_ts`` or ``event_timestamp``. Late events go to
    ``late_path`` (default: beside the dead letters). ``spread_to`` round-robins each micro-batch over
    that many tasks before decoding, for sources that arrive as few large files. ``state_partitions`` is fixed by the
    first start. Both queries keep what they remember in RocksDB unless ``state_store`` names another provider
    or is None (the session's own).
    """
    paths = IngestPaths(source_path, raw_path, dead_letter_path, checkpoint_path, late_path or f"{dead_letter_path}_late")
    settings = {"state_store": state_store, "partitions": str(state_partitions) if state_partitions else None}
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(source_path).select("value", "arrival_ts")
    if spread_to:
        messages = messages.repartition(spread_to)

    def started(writer, name: str, **more: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint_path}/{name}")
        with _settings(spark, **settings, **more):
            return (writer.trigger(availableNow=True) if available_now else writer).start()

    def start_windows() -> StreamingQuery:
        if not table_exists(spark, paths.events):
            publish_batch(spark.createDataFrame([], FIRST_COPY), paths.events, -1)
        winners = window_winners(spark.readStream.schema(f"{FIRST_COPY}, batch bigint").parquet(paths.events), time_col=time_col,
                                 keys=("business_key",) if key_only_append else DEFAULT_KEYS,
                                 window_seconds=window_seconds, watermark_delay=watermark_delay)
        return started(winners.writeStream.foreachBatch(_append_winners(paths, not key_only_append, now)), "windows")

    take = _take_in(paths, time_col, window_seconds, watermark_delay, not key_only_append)
    intake = started(mark_new_events(messages, None if key_only_append else remember).writeStream.foreachBatch(take),
                     "intake", idle_batches="false")
    return StreamIngest(spark, paths, intake, None if available_now else start_windows(), start_windows)


def close_windows(spark: SparkSession, checkpoint_path: str, at: dt.datetime, time_col: str = "arrival_ts") -> None:
    """Move an ingest's clock on to ``at``, so that its next run writes the windows still open before then.

    For a stream that has ended; events that come afterwards are late.
    """
    publish_batch(_one_row(spark, FIRST_COPY, **{time_col: at}), f"{checkpoint_path}/events", -int(at.timestamp()))


def fold_late_events(spark: SparkSession, late_path: str, raw_path: str, staging_path: str, *,
                     window_seconds: int = WINDOW_SECONDS, now: Column | None = None) -> int:
    """Let late events compete for their event-time windows in the raw table; returns their number.

    A late winner replaces the row written before. Only the days of late events
    are rewritten, from a complete copy under ``staging_path``. Folding the same events again changes nothing.
    """
    finish_replacing(spark, raw_path, staging_path, schema=RAW_EVENT)
    late = to_canonical(read_batches(spark, late_path, FIRST_COPY), now).select(*RAW_EVENT_COLUMNS)
    # one value for each day that has late events
    days = [row[0] for row in late.select("partition_date").distinct().collect()]
    if not days:
        return 0
    rows = late
    if table_exists(spark, raw_path):
        rows = late.unionByName(spark.read.schema(RAW_EVENT).parquet(raw_path).where(F.col("partition_date").isin(days)))
    winners = last_write_wins(rows, DEFAULT_KEYS, window_seconds=window_seconds).select(*RAW_EVENT_COLUMNS)
    replace_days(winners, raw_path, staging_path, schema=RAW_EVENT)
    return late.count()
