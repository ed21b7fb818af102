"""What changed between consecutive changes of a source row, and where the log has gaps.

Both reports hold each change against the one before it. Of changes of a key at
one instant the greatest event id counts. A key's history is walked hour by hour,
each hour by its own task, and the last change of an hour is handed on to the next hour
that has any: a key that carries a third of all changes is spread like the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import parse_json_document
from tidemark.functions.timestamps import utc_hour

KEYS = ("source_table", "business_key")


def _members(text: Column) -> Column:
    """Top-level members of a JSON object's text as JSON texts (null for JSON null); null if it is no object."""
    members = F.try_variant_get(parse_json_document(text), "$", "map<string,variant>")
    return F.transform_values(members, lambda _, value: F.nullif(F.to_json(value), F.lit("null")))


def _plain_number(text: Column) -> Column:
    """The shortest digits of a JSON number, or of a string that writes one; null for all else."""
    quoted = text.startswith('"')
    written = F.when(quoted, F.substring(text, F.lit(2), F.length(text) - 2)) \
        .when(text.rlike("^-?[0-9].*E"), text.try_cast("decimal(38,18)").cast("string")).otherwise(text)
    short = F.regexp_replace(F.regexp_replace(written, r"^(-?)0+(?=[0-9])", "$1"), r"[.]0+$|([.][0-9]*[1-9])0+$", "$1")
    return F.when(written.rlike(r"^-?[0-9]+([.][0-9]+)?\z"), F.when(short == "-0", "0").otherwise(short))


def _same(a: Column, b: Column) -> Column:
    """Whether two members are equal: numbers by value, also to a string of digits; two strings exactly."""
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).when(a == b, True) \
        .when(a.startswith('"') & b.startswith('"'), False) \
        .otherwise(F.coalesce(_plain_number(a) == _plain_number(b), F.lit(False)))


def _single_changes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One change per key and instant, dealt by key and hour; a copy with a before-image goes before one without."""
    dealt = events.select(*keys, "event_timestamp", "event_id", "operation", "payload_json", "payload_before_json",
                          utc_hour(F.col("event_timestamp")).alias("_hour")).repartition(*keys, "_hour")
    has_before = _members(F.col("payload_before_json")).isNotNull().alias("_has_before")
    newest = F.max(F.struct("event_id", has_before, "operation", "payload_json", "payload_before_json"))
    return dealt.groupBy(*keys, "_hour", "event_timestamp").agg(newest.alias("_change")).select(
        *keys, "_hour", "event_timestamp", "_change.event_id", "_change.operation",
        _members(F.col("_change.payload_json")).alias("members"), "_change.payload_before_json")


def _with_previous(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``previous``: operation, event_timestamp and members of the key's change before, null for the first."""
    change = F.struct("operation", "event_timestamp", "members")
    within = F.lag(change).over(Window.partitionBy(*keys, "_hour").orderBy("event_timestamp"))
    last = changes.groupBy(*keys, "_hour").agg(F.max_by(change, "event_timestamp").alias("_last"))
    handed_on = last.select(*keys, "_hour", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_hour")).alias("_handed"))
    return changes.withColumn("_within", within).join(handed_on, [*keys, "_hour"]).withColumn(
        "previous", F.coalesce("_within", "_handed")).drop("_hour", "_within", "_handed")


def field_changes(events: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per top-level payload member that a change gave another value.

    Inserts and updates without a JSON object as payload are passed over. First inserts, deletes and the
    insert after a delete give no rows. ``old_value`` and ``new_value`` are JSON text; missing and JSON null are null.
    """
    readable = _single_changes(events, keys).where((F.col("operation") == "delete") | F.col("members").isNotNull())
    pairs = _with_previous(readable, keys).where(
        (F.col("operation") != "delete") & (F.col("previous.operation") != "delete"))
    names = F.array_union(F.map_keys("previous.members"), F.map_keys("members"))
    values = F.transform(names, lambda name: F.struct(
        name.alias("field"), F.try_element_at("previous.members", name).alias("old_value"),
        F.try_element_at("members", name).alias("new_value")))
    changed = F.filter(values, lambda m: ~_same(m["old_value"], m["new_value"]))
    return pairs.select(*keys, F.col("event_timestamp").alias("changed_at"), "event_id", F.inline(changed)).select(
        *keys, "changed_at", "field", "event_id", "old_value", "new_value")


def history_gaps(events: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per change that does not fit the one before it, so that changes in between must be missing.

    ``issue`` is ``no_insert`` (an update or delete of a row that does not exist), ``no_delete`` (an insert of one
    that does) or ``broken`` (the before-image differs from the payload before in ``fields``). Members
    that are null or missing on either side are not compared. The lost changes lie between ``lost_after`` and ``lost_before``.
    """
    pairs = _with_previous(_single_changes(events, keys), keys).withColumn("_before", _members(F.col("payload_before_json")))

    def differs(name: Column) -> Column:
        before, held = F.try_element_at("_before", name), F.try_element_at("previous.members", name)
        return before.isNotNull() & held.isNotNull() & ~_same(before, held)

    exists = F.coalesce(F.col("previous.operation") != "delete", F.lit(False))
    inserted = F.col("operation") == "insert"
    differing = F.array_sort(F.filter(F.map_keys("_before"), differs))
    issue = F.when(~exists & ~inserted, "no_insert").when(exists & inserted, "no_delete") \
        .when(exists & (F.size("_differing") > 0), "broken")
    return pairs.withColumn("_differing", differing).withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        *keys, F.col("event_timestamp").alias("lost_before"), F.col("previous.event_timestamp").alias("lost_after"),
        "event_id", "issue", F.when(F.col("issue") == "broken", F.col("_differing")).alias("fields"))
