"""Mends message bodies that a sender's slip made invalid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.json import parse_json_document

BYTE_ORDER_MARK = "\ufeff"

#: Operation names and the one-letter codes that change-capture connectors send for them (r: read in a snapshot).
OPERATION_CODES = {"insert": ("insert", "c", "r"), "update": ("update", "u"), "delete": ("delete", "d")}


def _mended_operation(value: Column) -> Column:
    given = F.lower(F.try_variant_get(value, "$", "string"))
    mended = value
    for operation, codes in OPERATION_CODES.items():
        mended = F.when(given.isin(*codes), F.parse_json(F.lit(f'"{operation}"'))).otherwise(mended)
    return mended


def _mended_id(value: Column) -> Column:
    # whole numbers beyond 64 bits are decimals of 19 digits or more; 7.0 is a DECIMAL(1,0) and no integer
    integer = F.schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$")
    return F.when(integer, F.parse_json(F.concat(F.lit('"'), F.to_json(value), F.lit('"')))).otherwise(value)


def mended_body(body: Column) -> Column:
    """The text of a JSON object with three slips put right; null if the body is no JSON object.

    A byte-order mark at the start is dropped, ``operation`` may be in any letter case or a connector's
    code, and an ``event_id`` or ``business_key`` given as an integer (of up to 38 digits) becomes text.
    """
    text = body.cast("string")
    unmarked = F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, F.lit(2), F.length(text))).otherwise(text)
    members = F.try_variant_get(parse_json_document(F.when(F.is_valid_utf8(text), unmarked)), "$", "map<string,variant>")
    return F.to_json(F.transform_values(members, lambda name, value: F.when(name == "operation", _mended_operation(value))
                                        .when(name.isin("event_id", "business_key"), _mended_id(value)).otherwise(value)))
