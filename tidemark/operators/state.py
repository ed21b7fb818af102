"""Current state of entity tables from a change log, and its tombstones.

The newest change per key is the greatest event time, then the greatest
event id (binary order); copies tied on both are the same change. A key whose
newest change is a delete has no current row, an insert after a delete brings
it back, and a payload is replaced whole, never merged.

All of it is one ``groupBy`` with ``max_by`` per key: a partial aggregate on
each input partition, one shuffle, a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import newest_first


def newest_change(events: DataFrame, keys: Sequence[str] = ("source_table", "business_key"),
                  carry: Sequence[str] = ("event_id", "operation", "event_timestamp", "payload")
                  ) -> DataFrame:
    """The newest change per key, deletes included; columns ``keys`` + ``carry``."""
    newest = F.max_by(F.struct(*[F.col(c) for c in carry]), newest_first(ingested=None))
    return events.groupBy(*keys).agg(newest.alias("_newest")).select(*keys, "_newest.*")


def current_state(events: DataFrame, keys: Sequence[str] = ("source_table", "business_key"),
                  carry: Sequence[str] = ("event_id", "operation", "event_timestamp", "payload")
                  ) -> DataFrame:
    """Live rows only: the newest change per key unless it is a delete."""
    return newest_change(events, keys, carry).where(F.col("operation") != "delete")


def deleted_keys(events: DataFrame, keys: Sequence[str] = ("source_table", "business_key")
                 ) -> DataFrame:
    """Keys whose newest change is a delete, with ``deleted_at`` and its ``event_id``."""
    newest = newest_change(events, keys, ("event_id", "operation", "event_timestamp"))
    return newest.where(F.col("operation") == "delete").select(
        *keys, F.col("event_timestamp").alias("deleted_at"), "event_id")


def revived_keys(events: DataFrame, keys: Sequence[str] = ("source_table", "business_key")
                 ) -> DataFrame:
    """Keys deleted at some point whose newest change is not a delete."""
    is_delete = F.col("operation") == "delete"
    newest = F.max_by(F.struct("operation", "event_timestamp"), newest_first(ingested=None))
    out = events.groupBy(*keys).agg(
        newest.alias("_newest"),
        F.max(F.when(is_delete, F.col("event_timestamp"))).alias("last_deleted_at"),
    )
    return out.where(F.col("last_deleted_at").isNotNull() & (F.col("_newest.operation") != "delete")) \
        .select(*keys, "last_deleted_at",
                F.col("_newest.event_timestamp").alias("effective_at"),
                F.col("_newest.operation").alias("operation"))


def key_collisions(events: DataFrame, key: str = "business_key",
                   table: str = "source_table") -> DataFrame:
    """Keys used by two or more tables: ``tables`` (sorted, distinct) and ``rows``.

    Pre-aggregates per (key, table) so a hot key reaches the second
    aggregate as one row per table.
    """
    per_table = events.groupBy(key, table).agg(F.count(F.lit(1)).alias("_n"))
    out = per_table.groupBy(key).agg(
        F.array_sort(F.collect_list(table)).alias("tables"),
        F.sum("_n").cast("bigint").alias("rows"),
    )
    return out.where(F.size("tables") >= 2)


def hot_keys(events: DataFrame, top: int = 10, key: str = "business_key",
             table: str = "source_table") -> DataFrame:
    """The ``top`` keys with the most changes in each table, with their share.

    A top-k report (the limit is the point). Counts per (table, key) combine
    map-side; the rank window sits directly on them, so Spark keeps only the
    top ``top`` per table in each partition before shuffling by table
    (``WindowGroupLimit``), and a table never sends all its keys to one task.
    Table totals come from a separate aggregate with one row per table.
    """
    per_key = events.groupBy(table, key).agg(F.count(F.lit(1)).alias("changes"))
    totals = per_key.groupBy(table).agg(F.sum("changes").alias("_total"))
    by_table = Window.partitionBy(table).orderBy(F.desc("changes"), F.asc(key))
    ranked = per_key.withColumn("rank", F.row_number().over(by_table)) \
        .where(F.col("rank") <= int(top))
    return ranked.join(totals, table).select(
        table, key, "changes", (F.col("changes") / F.col("_total")).alias("share"), "rank")
