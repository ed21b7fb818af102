"""Conflict resolution and redelivery removal.

Every operator here is a ``groupBy`` whose aggregate (``max_by`` /
``min_by`` over a struct) combines map-side before the shuffle, so a hot key
(one inventory row may carry a tenth of all changes) sends one partial row
per input partition, never its whole history, to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_LONG = 9_223_372_036_854_775_807


def epoch_window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window (start inclusive) holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def newest_first(ts: str = "event_timestamp", event_id: str = "event_id",
                 ingested: str | None = "ingested_at") -> Column:
    """Ordering key of last-write-wins, for ``max_by``.

    Greatest event time, then greatest event id (binary order), then -- when
    ``ingested`` is given -- the earliest ingestion time, a null ingestion
    time counting as the latest.
    """
    parts = [F.col(ts).alias("ts"), F.col(event_id).alias("id")]
    if ingested:
        parts.append((-F.coalesce(F.unix_micros(F.col(ingested)), F.lit(_MAX_LONG))).alias("ing"))
    return F.struct(*parts)


def last_write_wins(df: DataFrame, keys: Sequence[str], *, window_seconds: int | None = None,
                    time_col: str = "event_timestamp", count_col: str | None = None,
                    order: Column | None = None) -> DataFrame:
    """Keep the winning change per key (and per tumbling window of ``time_col``).

    Output: ``keys``, ``window_start`` when windowed, every other input column
    of the winner, and ``count_col`` (rows in the group) when asked. Winning
    deletes are kept; dropping them is the caller's choice.
    """
    order = order if order is not None else newest_first()
    group = [F.col(k) for k in keys]
    out_keys = list(keys)
    if window_seconds:
        group.append(epoch_window_start(F.col(time_col), window_seconds).alias("window_start"))
        out_keys.append("window_start")
    values = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*values), order).alias("_winner")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*group).agg(*aggs)
    return out.select(*out_keys, "_winner.*", *([count_col] if count_col else []))


def first_arrival(df: DataFrame, key: str = "event_id", arrival: str = "arrival_ts",
                  tie: str = "value", count_col: str | None = "copies") -> DataFrame:
    """One row per ``key``: the copy with the earliest ``arrival``, ties by smallest ``tie``.

    ``count_col`` counts the copies. This is the exact redelivery filter over
    a whole history.
    """
    values = [c for c in df.columns if c != key]
    aggs = [F.min_by(F.struct(*values), F.struct(F.col(arrival), F.col(tie))).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, "_first.*", *([count_col] if count_col else []))


def first_line_per_event(df: DataFrame, key: str = "event_id",
                         order: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """One row per ``key``: the copy that comes first in ``order`` (export files)."""
    return first_arrival(df, key=key, arrival=order[0], tie=order[1], count_col=None)


def drop_redeliveries_within(df: DataFrame, seconds: int = 600, key: str = "event_id",
                             arrival: str = "arrival_ts", tie: str = "value") -> DataFrame:
    """Drop copies arriving within ``seconds`` of a kept copy of the same ``key``.

    Rows are taken in arrival order; a row is dropped when a kept row with the
    same key arrived at most ``seconds`` earlier (or at the same instant), so
    copies at 0 s, 400 s and 800 s keep the first and the third. This is what
    a stream that remembers ids for ``seconds`` does.

    Plan: copies at one instant collapse to one row first (map-side, keeping
    the smallest ``tie``). A window per key then decides the common cases
    directly: the first instant is always kept, and when the key's instants
    span at most ``seconds`` nothing else is. Only keys whose copies chain
    beyond the horizon -- rare -- are folded in time order with the
    ``aggregate`` higher-order function. Both branches read the same marked
    rows, so the input is decoded and shuffled once.
    """
    horizon = int(seconds) * 1_000_000
    others = [c for c in df.columns if c not in (key, arrival)]
    instants = df.groupBy(key, arrival).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(tie)).alias("_row"))
    micros = F.unix_micros(F.col(arrival))
    marked = instants.select(
        key, arrival, "_row", micros.alias("_t"),
        (F.max(micros).over(_by(key)) - F.min(micros).over(_by(key))).alias("_span"),
        F.min(micros).over(_by(key)).alias("_first"),
    )
    simple = marked.where((F.col("_span") <= horizon) & (F.col("_t") == F.col("_first"))) \
        .select(key, arrival, "_row.*")
    # chained keys (rare): only their instants are folded by the greedy rule, then the kept rows are joined back
    chained = marked.where(F.col("_span") > horizon)
    times = chained.groupBy(key).agg(F.sort_array(F.collect_list("_t")).alias("_times"))
    start = F.struct(F.lit(None).cast("bigint").alias("last"), F.array().cast("array<bigint>").alias("kept"))

    def step(acc, at):
        fresh = acc["last"].isNull() | (at - acc["last"] > F.lit(horizon))
        return F.when(fresh, F.struct(at.alias("last"), F.array_append(acc["kept"], at).alias("kept"))).otherwise(acc)

    kept = times.select(key, F.explode(F.aggregate("_times", start, step, lambda acc: acc["kept"])).alias("_t"))
    return simple.unionByName(chained.join(kept, [key, "_t"]).select(key, arrival, "_row.*"))


def _by(key: str):
    return Window.partitionBy(key)
