"""Bronze, silver and gold layer transforms over canonical events.

* bronze: every raw event with payload texts parsed (null when not valid
  JSON) and a load timestamp;
* silver: the current state of one entity table;
* gold: a per-day, per-group rollup of a measure read from the payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import field, json_kind, parse_json_document, parse_json_value, scalar_text
from tidemark.functions.timestamps import utc_date
from tidemark.operators.state import current_state
from tidemark.schemas import BRONZE_COLUMNS


def to_bronze(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Raw events -> bronze rows: payload texts parsed, load time stamped."""
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return raw.select(
        "event_id", "event_timestamp", "ingested_at", "source_table", "business_key",
        "operation",
        parse_json_value(F.col("payload_json")).alias("payload"),
        parse_json_value(F.col("payload_before_json")).alias("payload_before"),
        "schema_version", "partition_date",
        stamp.alias("bronze_loaded_at"),
    ).select(*BRONZE_COLUMNS)


def payload_parse_failures(raw: DataFrame,
                           columns: Sequence[str] = ("payload_json", "payload_before_json")
                           ) -> DataFrame:
    """One row per raw row and JSON column whose non-null text is not valid JSON."""
    failures = F.filter(
        F.array(*[F.struct(F.lit(c).alias("bad_column"), F.col(c).alias("bad_text"),
                           parse_json_document(F.col(c)).isNull().alias("_bad"))
                  for c in columns]),
        lambda s: s["bad_text"].isNotNull() & s["_bad"],
    )
    return raw.select("event_id", "source_table", "business_key", "partition_date",
                      F.inline(F.transform(failures, lambda s: F.struct(
                          s["bad_column"].alias("bad_column"), s["bad_text"].alias("bad_text")))))


def entity_current_state(raw: DataFrame, table: str, loaded_at: Column | None = None,
                         payload_col: str = "payload_json") -> DataFrame:
    """Silver rows for one source table: ``business_key, operation,
    effective_at, payload, silver_loaded_at``.

    The table filter comes before ranking (and reaches the Parquet scan); the
    payload text is parsed for the winners only, as bronze would parse it.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    events = raw.where(F.col("source_table") == F.lit(table))
    newest = current_state(events, keys=("business_key",),
                           carry=("event_id", "operation", "event_timestamp", payload_col))
    payload = F.col(payload_col) if payload_col == "payload" else parse_json_value(F.col(payload_col))
    return newest.select(
        "business_key", "operation",
        F.col("event_timestamp").alias("effective_at"),
        payload.alias("payload"),
        stamp.alias("silver_loaded_at"),
    )


def text_member(doc: Column, name: str) -> Column:
    """A member of a parsed payload read as a warehouse ``json_value`` would: scalar text or null."""
    return scalar_text(field(doc, name))


def decimal_member(doc: Column, name: str, type_: str = "decimal(38,9)",
                   strict: bool = True) -> Column:
    """A member of a parsed payload as a decimal: a number or numeric text.

    Missing, null, objects and arrays give null. With ``strict``, any other
    text (or a boolean) fails the job, as a warehouse cast would.
    """
    value = field(doc, name)
    kind = json_kind(value)
    text = F.try_variant_get(value, "$", "string")
    number = F.when(kind == "number", F.try_variant_get(value, "$", type_)) \
        .when(kind.isin("string", "boolean"), text.try_cast(type_))
    if not strict:
        return number
    return F.when(kind.isin("string", "boolean") & number.isNull(),
                  F.raise_error(F.concat(F.lit(f"payload member {name} is not a number: "), text))
                  .cast(type_)).otherwise(number)


def daily_rollup(current: DataFrame, *, date_col: str = "effective_at", payload_col: str = "payload",
                 group_member: str = "region", measure_member: str = "amount",
                 loaded_at: Column | None = None) -> DataFrame:
    """Gold mart: per UTC day of ``date_col`` and payload ``group_member``.

    ``order_count`` counts rows, ``total_amount`` sums the non-null measure
    (null when none) and ``avg_amount`` is that total over the count of
    non-null measures, rounded half away from zero to 9 decimals. A null
    group forms its own row.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    parsed = current.select(F.col(date_col), F.try_parse_json(F.col(payload_col)).alias("_doc"))
    rows = parsed.select(
        utc_date(F.col(date_col)).alias("order_date"),
        text_member(F.col("_doc"), group_member).alias("region"),
        decimal_member(F.col("_doc"), measure_member).alias("_amount"),
    )
    out = rows.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_amount").cast("decimal(38,9)").alias("total_amount"),
        F.count("_amount").alias("_measured"),
    )
    avg = F.try_divide(F.col("total_amount"), F.col("_measured").cast("decimal(20,0)"))
    return out.select(
        "order_date", "region", "order_count", "total_amount",
        F.round(avg, 9).cast("decimal(38,9)").alias("avg_amount"),
        stamp.alias("gold_loaded_at"),
    )


def payload_members(raw: DataFrame, payload_col: str = "payload_json",
                    by: Sequence[str] = ("source_table", "schema_version")) -> DataFrame:
    """Payload drift: per group and top-level payload member, its rows and JSON types.

    Each payload object is cast to a map and exploded into its members; one
    aggregate per (group, member) counts the rows carrying it and collects the
    JSON types seen (at most seven). Output: ``by``, ``member``, ``rows``,
    ``kinds`` (sorted) and ``share`` of the group's parsed payloads. Text that
    is not a JSON object contributes no members.
    """
    members = F.try_variant_get(parse_json_document(F.col(payload_col)), "$", "map<string,variant>")
    groups = raw.groupBy(*by).agg(F.count_if(members.isNotNull()).alias("_objects"))
    exploded = raw.select(*by, F.explode(members).alias("member", "_value"))
    per_member = exploded.groupBy(*by, "member").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(json_kind(F.col("_value")))).alias("kinds"))
    return per_member.join(groups, list(by)).select(
        *by, "member", "rows", "kinds", (F.col("rows") / F.col("_objects")).alias("share"))
