"""Reconciliation of loaded state with a source snapshot.

Both sides are tagged and unioned, then aggregated once per group (or per
key) -- a single shuffle, with null groups kept as groups -- instead of a
full outer join of two aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.checksums import checksum_sum, row_hash
from tidemark.functions.json import json_kind, parse_json_document, parse_json_value, scalar_text
from tidemark.operators.state import newest_change

#: Per source table: its key, and the columns that payloads carry as members of the same name.
SOURCE_MEMBERS = {
    "orders": ("order_id", ("customer_id", "region", "amount", "status")),
    "customers": ("customer_id", ("full_name", "email", "region", "tier")),
    "payments": ("payment_id", ("order_id", "amount", "method", "state")),
    "inventory": ("sku", ("warehouse", "on_hand", "reserved")),
}


def checksum_by_group(source: DataFrame, target: DataFrame, group: str = "region",
                      hash_col: str = "row_hash") -> DataFrame:
    """Row counts and checksums per group on both sides, and whether they match.

    ``source`` and ``target`` each carry ``group`` and ``hash_col``.
    """
    both = source.select(F.col(group), F.col(hash_col), F.lit(True).alias("_src")) \
        .unionByName(target.select(F.col(group), F.col(hash_col), F.lit(False).alias("_src")))
    src, tgt = F.col("_src"), ~F.col("_src")
    out = both.groupBy(group).agg(
        F.count_if(src).cast("bigint").alias("source_rows"),
        F.count_if(tgt).cast("bigint").alias("target_rows"),
        checksum_sum(F.when(src, F.col(hash_col))).alias("source_checksum"),
        checksum_sum(F.when(tgt, F.col(hash_col))).alias("target_checksum"),
    )
    return out.select(
        group, "source_rows", "target_rows", "source_checksum", "target_checksum",
        (F.col("source_rows") == F.col("target_rows")).alias("rows_match"),
        (F.col("source_checksum") == F.col("target_checksum")).alias("checksum_match"),
    )


def hashed(df: DataFrame, group: Column, *parts: Column) -> DataFrame:
    """``(region, row_hash)`` rows for :func:`checksum_by_group`."""
    return df.select(group.alias("region"), row_hash(*parts).alias("row_hash"))


def checksum_tree(source: DataFrame, target: DataFrame, staging_path: str, depth: int = 3) -> DataFrame:
    """Find the rows that differ between two large tables by comparing checksums from coarse to fine groups.

    Both sides hold ``id`` and ``row_hash``. A row's path is the first ``depth`` hex digits of the MD5 of its id, and a
    node holds the rows whose path starts with its ``prefix``. The root is compared, then the children of every node
    that differs. Only in the finest nodes that differ are single rows compared: ``order_ids`` lists those that are on one side
    only or have different hashes. Rows are written once under ``staging_path``, sorted by path, so the last step
    reads little more than the nodes it needs.
    """
    rows = source.select("id", "row_hash", F.lit(True).alias("is_source")).unionByName(
        target.select("id", "row_hash", F.lit(False).alias("is_source")))
    path = F.substring(F.md5(F.encode("id", "UTF-8")), 1, depth)
    rows.withColumn("path", path).repartitionByRange("path", "id").sortWithinPartitions("path") \
        .write.parquet(f"{staging_path}/rows")
    rows = source.sparkSession.read.parquet(f"{staging_path}/rows")
    src = F.col("is_source")
    finest = rows.groupBy("path").agg(
        F.count_if(src).alias("source_rows"), F.count_if(~src).alias("target_rows"),
        checksum_sum(F.when(src, F.col("row_hash"))).alias("source_checksum"),
        checksum_sum(F.when(~src, F.col("row_hash"))).alias("target_checksum"))
    names = finest.columns[1:]
    prefixes = F.explode(F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda n: F.substring("path", F.lit(1), n)))
    # at most 16 ** depth nodes, and as many again above them
    sums = {row["prefix"]: row for row in finest.select(prefixes.alias("prefix"), *names).groupBy("prefix").agg(
        *[F.sum(c).cast(finest.schema[c].dataType).alias(c) for c in names]).collect()}

    def matches(prefix: str) -> bool:
        node = sums[prefix]
        return node["source_rows"] == node["target_rows"] and node["source_checksum"] == node["target_checksum"]

    compared = [p for p in sums if not any(matches(p[:n]) for n in range(len(p)))]
    open_nodes = [p for p in compared if len(p) == depth and not matches(p)]
    differing = rows.where(F.col("path").isin(open_nodes)).groupBy("path", "id").agg(
        F.count_if(src).alias("s"), F.count_if(~src).alias("t"), F.min("row_hash").alias("low"), F.max("row_hash").alias("high")) \
        .where("s != t or low != high").groupBy(F.col("path").alias("prefix")).agg(
            F.sort_array(F.collect_list("id")).alias("order_ids"))
    kinds = ", ".join(f"{c} {finest.schema[c].dataType.simpleString()}" for c in names)
    nodes = source.sparkSession.createDataFrame(
        [(p, *[sums[p][c] for c in names], matches(p)) for p in compared] or [("", 0, 0, Decimal(0), Decimal(0), True)],
        f"prefix string, {kinds}, matches boolean")
    return nodes.join(differing, "prefix", "left")


def row_differences(source: DataFrame, target: DataFrame, key: str, compare: list[str],
                    report: list[str]) -> DataFrame:
    """Keys missing on one side or differing in any ``compare`` column.

    ``issue`` is ``missing_in_target``, ``missing_in_source`` or ``different``
    (null equals null). Output: ``key``, ``issue`` and ``source_<c>`` /
    ``target_<c>`` for each ``report`` column.
    """
    cols = sorted(set(compare) | set(report))
    both = source.select(key, *[F.col(c) for c in cols], F.lit(True).alias("_src")) \
        .unionByName(target.select(key, *[F.col(c) for c in cols], F.lit(False).alias("_src")))
    values = F.struct(*[F.col(c) for c in cols])
    per_key = both.groupBy(key).agg(
        F.max_by(values, F.col("_src").cast("int")).alias("_a"),
        F.min_by(values, F.col("_src").cast("int")).alias("_b"),
        F.count_if(F.col("_src")).alias("_ns"),
        F.count_if(~F.col("_src")).alias("_nt"),
    )

    def s(c: str) -> Column:
        return F.when(F.col("_ns") > 0, F.col(f"_a.{c}"))

    def t(c: str) -> Column:
        return F.when(F.col("_nt") > 0, F.col(f"_b.{c}"))

    differs = F.lit(False)
    for c in compare:
        differs = differs | ~s(c).eqNullSafe(t(c))
    issue = F.when(F.col("_nt") == 0, F.lit("missing_in_target")) \
        .when(F.col("_ns") == 0, F.lit("missing_in_source")) \
        .when(differs, F.lit("different"))
    out = per_key.select(key, issue.alias("issue"),
                         *[s(c).alias(f"source_{c}") for c in report],
                         *[t(c).alias(f"target_{c}") for c in report])
    return out.where(F.col("issue").isNotNull())


def source_rows(snapshot: DataFrame, table: str) -> DataFrame:
    """A source snapshot as ``(source_table, business_key, wanted)``, its compared members as JSON text."""
    key, members = SOURCE_MEMBERS[table]
    return snapshot.select(F.lit(table).alias("source_table"), F.col(key).cast("string").alias("business_key"),
                           F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("wanted"))


def _same_value(held: Column, source: Column) -> Column:
    """Numbers are equal by value, also to numeric text; other scalars as text; null equals missing."""
    def number(value: Column) -> Column:
        return F.try_variant_get(value, "$", "string").try_cast("decimal(38,18)")

    return F.when(json_kind(source) == "number", number(held).eqNullSafe(number(source))).otherwise(
        scalar_text(held).eqNullSafe(scalar_text(source)))


def repair_events(events: DataFrame, wanted: DataFrame, at: Column) -> DataFrame:
    """Change events at instant ``at`` that bring the current state in line with the source.

    ``wanted`` is the union of :func:`source_rows`; of repeated keys the greatest row counts. A key that
    the state lacks is inserted, one that the source lacks deleted, one with other members
    updated. An update keeps the payload's other members. The event id sorts after that of any change at the same
    instant, so the repair wins and a second comparison finds nothing.
    """
    keys = ["source_table", "business_key"]
    changes = events.where(F.col("source_table").isin(*SOURCE_MEMBERS) & (F.col("event_timestamp") <= at))
    newest = newest_change(changes, keys, ("event_id", "operation", "event_timestamp", "payload_json"))
    members = "map<string,variant>"
    rows = newest.join(wanted.groupBy(*keys).agg(F.max("wanted").alias("wanted")), keys, "full").select(
        *keys, F.when(F.col("event_timestamp") == at, F.col("event_id")).otherwise("").alias("after"),
        F.coalesce(F.col("operation") != "delete", F.lit(False)).alias("live"),
        F.try_variant_get(parse_json_document(F.col("payload_json")), "$", members).alias("held"),
        F.try_variant_get(F.parse_json("wanted"), "$", members).alias("source"))
    changed = F.exists(F.map_entries("source"), lambda m: ~_same_value(F.try_element_at("held", m["key"]), m["value"]))
    operation = F.when(F.col("source").isNull(), F.when(F.col("live"), "delete")).when(
        ~F.col("live"), "insert").when(F.col("held").isNull() | changed, "update")
    others = F.map_filter(F.when(F.col("live"), F.col("held")), lambda k, _: ~F.map_contains_key("source", k))
    payload = F.to_json(F.map_concat("source", F.coalesce(others, F.create_map().cast(members))))
    return rows.withColumn("operation", operation).where("operation is not null").select(
        F.concat("after", F.lit("~repair/"), "source_table", F.lit("/"), "business_key").alias("event_id"),
        at.alias("event_timestamp"), at.alias("ingested_at"), *keys, "operation",
        F.when(F.col("operation") == "delete", "{}").otherwise(parse_json_value(payload)).alias("payload"),
        F.lit(None).cast("string").alias("payload_before"), F.lit(1).cast("bigint").alias("schema_version"))
