"""Decode and validate change envelopes, and split good rows from bad.

A message body is a valid envelope when it is UTF-8 text holding exactly one
JSON object (white space around it allowed; a byte-order mark is not white
space) without duplicate keys, ``NaN`` or ``Infinity``, and its members obey:

* ``event_id``, ``source_table``: JSON strings (``source_table`` is not trimmed);
* ``business_key``: a JSON string, non-empty once Unicode white space is
  stripped from both ends; the stripped text is kept;
* ``operation``: exactly ``insert``, ``update`` or ``delete``;
* ``event_timestamp``: a timestamp (see :func:`parse_timestamp_field`);
* ``ingested_at``: missing, null or a timestamp;
* ``payload``: missing (meaning ``{}``) or an object;
* ``payload_before``: missing, null or an object;
* ``schema_version``: missing (meaning 1) or an integer-valued number or
  integer text; null is invalid.

Unknown members are ignored. Everything is built-in expressions, so decoding
runs in generated code next to the scan and never fails the job: a bad body
gets a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import BODY, field, is_complete_document, is_object, kind_of_schema, wrap_json_document
from tidemark.functions.text import strip_unicode_space
from tidemark.functions.timestamps import parse_timestamp_field
from tidemark.schemas import ENVELOPE_COLUMNS

#: The operations a change envelope may carry.
OPERATIONS = ("insert", "update", "delete")

#: Column holding the rejection reason; null for valid rows.
ERROR = "decode_error"
#: Column flagging rows rejected because a timestamp member is invalid.
BAD_TIMESTAMP = "bad_timestamp"
_TEXT = "_body_text"
#: Task that decoded the row. Being nondeterministic, it keeps the optimizer
#: from pushing the good/bad filters below the decode projection, which would
#: inline (and evaluate twice) the whole decode expression tree in the filter.
_DECODED_IN = "_decoded_in"


def _is_valid() -> Column:
    return F.col(ERROR).isNull() & (F.col(_DECODED_IN) >= 0)


def _is_invalid() -> Column:
    return F.col(ERROR).isNotNull() & (F.col(_DECODED_IN) >= 0)


def integer_value(value: Column, kind: Column, text: Column | None = None) -> Column:
    """A variant of the given JSON kind as a whole number: a number or digits in a string, else null.

    ``text`` is the variant as a string when already computed.
    """
    number = F.try_variant_get(value, "$", "decimal(38,10)")
    text = F.try_variant_get(value, "$", "string") if text is None else text
    return (
        F.when((kind == "number") & (number == F.floor(number)), number.try_cast("bigint"))
        .when((kind == "string") & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    )


#: Members that should be scalars, whose JSON type is inspected.
_SCALAR_MEMBERS = ("event_id", "event_timestamp", "ingested_at", "source_table",
                   "business_key", "operation", "schema_version")
_MEMBERS = _SCALAR_MEMBERS + ("payload", "payload_before")
#: Members whose text several rules look at.
_TEXT_MEMBERS = ("event_timestamp", "ingested_at", "schema_version")


def decode(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode the message bodies in ``value_col`` (``BINARY`` or ``STRING``).

    Returns the input columns plus the typed envelope members, ``decode_error``
    (null when the row is valid) and ``bad_timestamp``. Use
    :func:`valid_envelopes` and :func:`dead_letters` to split the result.

    The work is staged so each costly expression (the parse, each member's
    type, each payload's text) is computed once per row as its own column.
    """
    passthrough = list(messages.columns)
    body = F.col(value_col).cast("string")
    s1 = messages.select("*", body.alias(_TEXT)) \
        .select("*", F.is_valid_utf8(F.col(_TEXT)).alias("_utf8"))
    s2 = s1.select("*", F.when(F.col("_utf8"), wrap_json_document(F.col(_TEXT))).alias("_wrapped"))
    s3 = s2.select(*passthrough, _TEXT, "_utf8", "_wrapped",
                   is_complete_document(F.col("_wrapped")).alias("_parsed"))
    # members are read from the wrapped document by path: no copy of the body
    doc = F.when(F.col("_parsed"), F.col("_wrapped"))
    s4 = s3.select(*passthrough, _TEXT, "_utf8", "_parsed",
                   *[field(doc, n, BODY).alias(f"_m_{n}") for n in _MEMBERS],
                   (F.col("_parsed") & F.col(_TEXT).rlike(r"^[ \t\n\r]*\{")).alias("_object"))
    m = {n: F.col(f"_m_{n}") for n in _MEMBERS}
    s5 = s4.select("*", *[F.schema_of_variant(m[n]).alias(f"_s_{n}") for n in _SCALAR_MEMBERS],
                   *[F.try_variant_get(m[n], "$", "string").alias(f"_t_{n}") for n in _TEXT_MEMBERS],
                   F.to_json(m["payload"]).alias("_payload_text"),
                   F.to_json(m["payload_before"]).alias("_before_text"))
    s6 = s5.select("*", *[kind_of_schema(m[n], F.col(f"_s_{n}")).alias(f"_k_{n}")
                          for n in _SCALAR_MEMBERS])
    k = {n: F.col(f"_k_{n}") for n in _SCALAR_MEMBERS}
    t = {n: F.col(f"_t_{n}") for n in _TEXT_MEMBERS}
    s7 = s6.select(
        "*",
        *[parse_timestamp_field(m[n], k[n], t[n]).alias(name)
          for n, name in (("event_timestamp", "_event_ts"), ("ingested_at", "_ingested_ts"))],
        integer_value(m["schema_version"], k["schema_version"], t["schema_version"]).alias("_version"),
        strip_unicode_space(F.try_variant_get(m["business_key"], "$", "string")).alias("_key"),
        F.try_variant_get(m["operation"], "$", "string").alias("_operation"),
    )
    payload_text, before_text = F.col("_payload_text"), F.col("_before_text")
    event_ts, ingested_ts = F.col("_event_ts"), F.col("_ingested_ts")
    version, key, operation = F.col("_version"), F.col("_key"), F.col("_operation")
    utf8_ok, object_body = F.col("_utf8"), F.col("_object")

    def string_rule(name: str) -> Column:
        return F.when(k[name] == "missing", F.lit(f"{name}: missing")) \
            .when(k[name] != "string", F.lit(f"{name}: not a string"))

    ingested_given = ~k["ingested_at"].isin("missing", "null")
    rules = [
        string_rule("event_id"),
        F.when(k["event_timestamp"] == "missing", F.lit("event_timestamp: missing"))
         .when(event_ts.isNull(), F.lit("event_timestamp: not a timestamp")),
        F.when(ingested_given & ingested_ts.isNull(), F.lit("ingested_at: not a timestamp")),
        string_rule("source_table"),
        F.coalesce(string_rule("business_key"),
                   F.when(key == "", F.lit("business_key: blank"))),
        F.coalesce(string_rule("operation"),
                   F.when(~operation.isin(*OPERATIONS), F.lit("operation: not insert, update or delete"))),
        # judged without their text, which whoever needs only ids need not spell out
        F.when(m["payload"].isNotNull() & ~is_object(m["payload"]), F.lit("payload: not an object")),
        F.when(m["payload_before"].isNotNull() & ~F.is_variant_null(m["payload_before"]) & ~is_object(m["payload_before"]),
               F.lit("payload_before: not an object")),
        F.when((k["schema_version"] != "missing") & version.isNull(),
               F.lit("schema_version: not an integer")),
    ]
    problems = F.concat_ws("; ", *rules)
    error = (
        F.when(~utf8_ok, F.lit("body: not valid UTF-8"))
        .when(~F.col("_parsed"), F.lit("body: not exactly one JSON value"))
        .when(~object_body, F.lit("body: not a JSON object"))
        .when(problems != "", problems)
    )
    bad_timestamp = object_body & (
        ((k["event_timestamp"] != "missing") & event_ts.isNull())
        | (ingested_given & ingested_ts.isNull())
    )
    return s7.select(
        *passthrough,
        F.try_variant_get(m["event_id"], "$", "string").alias("event_id"),
        event_ts.alias("event_timestamp"),
        ingested_ts.alias("ingested_at"),
        F.try_variant_get(m["source_table"], "$", "string").alias("source_table"),
        key.alias("business_key"),
        operation.alias("operation"),
        F.coalesce(payload_text, F.lit("{}")).alias("payload"),
        F.when(before_text != "null", before_text).alias("payload_before"),
        F.coalesce(version, F.when(k["schema_version"] == "missing", F.lit(1).cast("bigint")))
         .alias("schema_version"),
        error.alias(ERROR),
        F.coalesce(bad_timestamp, F.lit(False)).alias(BAD_TIMESTAMP),
        F.col(_TEXT),
        F.spark_partition_id().alias(_DECODED_IN),
    )


def valid_envelopes(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of :func:`decode` that passed, as envelope columns plus ``keep``."""
    return decoded.where(_is_valid()).select(*ENVELOPE_COLUMNS, *keep)


def dead_letters(decoded: DataFrame, now: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of :func:`decode` that failed, as ``(raw, error, ts)`` plus ``keep``.

    ``raw`` is the body as text with every invalid UTF-8 sequence replaced by
    U+FFFD; ``ts`` is when the row was set aside (``now``, default the current
    time). ``keep`` carries input columns along, e.g. a file path and line.
    """
    ts = now if now is not None else F.current_timestamp()
    return decoded.where(_is_invalid()).select(
        F.make_valid_utf8(F.col(_TEXT)).alias("raw"),
        F.col(ERROR).alias("error"),
        ts.alias("ts"),
        *keep,
    )


def decode_envelopes(messages: DataFrame, value_col: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Shortcut: decode and keep only the valid envelopes."""
    return valid_envelopes(decode(messages, value_col), keep)


def ingest_counters(decoded: DataFrame, dedup_keys: list[Column] | None = None) -> DataFrame:
    """One-row summary of a decode run.

    ``envelopes_decoded_ok`` / ``_fail`` count valid and invalid rows and
    ``events_invalid_timestamp`` the objects rejected for a bad timestamp
    member. With ``dedup_keys``, ``events_dedup_kept`` is the number of
    distinct valid groups under those keys and ``events_dedup_dropped`` the
    valid rows beyond one per group. Both levels are plain aggregates, so the
    first one combines map-side and a hot key never reaches one task whole.
    """
    ok = _is_valid()
    keys = dedup_keys or []
    per_group = decoded.groupBy(ok.alias("_ok"), *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(BAD_TIMESTAMP)).alias("_bad_ts"),
    )
    valid_rows = F.sum(F.when(F.col("_ok"), F.col("_n")))
    counts = per_group.agg(
        F.coalesce(valid_rows, F.lit(0)).cast("bigint").alias("envelopes_decoded_ok"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).cast("bigint")
         .alias("envelopes_decoded_fail"),
        F.count_if(F.col("_ok")).cast("bigint").alias("events_dedup_kept"),
        F.coalesce(F.sum("_bad_ts"), F.lit(0)).cast("bigint").alias("events_invalid_timestamp"),
    )
    if dedup_keys is None:
        return counts.select("envelopes_decoded_ok", "envelopes_decoded_fail",
                             "events_invalid_timestamp")
    return counts.select(
        "envelopes_decoded_ok", "envelopes_decoded_fail", "events_dedup_kept",
        (F.col("envelopes_decoded_ok") - F.col("events_dedup_kept")).alias("events_dedup_dropped"),
        "events_invalid_timestamp",
    )
