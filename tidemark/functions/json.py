"""Strict JSON parsing on Spark variants.

``try_parse_json`` already rejects duplicate keys, ``NaN``/``Infinity`` and a
leading byte-order mark, but it stops at the end of the first value and
ignores anything after it. To demand that a body is exactly one JSON value
(white space around it allowed), the text is wrapped as the first element of
a two-element array whose second element is a marker; the body is accepted
only when the wrapped text parses to exactly ``[body, marker]``. The marker is
drawn anew in every session, so no body can hold it and close the array itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Second element of the wrapping array; a body must end before it.
_END_MARKER = uuid.uuid4().hex


def wrap_json_document(text: Column) -> Column:
    """Parse ``text`` as the first element of ``[text, marker]`` (see module doc)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def is_complete_document(wrapped: Column) -> Column:
    """Whether a :func:`wrap_json_document` result holds exactly one body value."""
    return F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False))


#: Path prefix of the body inside a :func:`wrap_json_document` result.
BODY = "$[0]"


def unwrap_json_document(wrapped: Column) -> Column:
    """The body of a :func:`wrap_json_document` result when complete, else SQL null."""
    return F.when(is_complete_document(wrapped), F.try_variant_get(wrapped, BODY, "variant"))


def parse_json_document(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else SQL null."""
    return unwrap_json_document(wrap_json_document(text))


def parse_json_value(text: Column) -> Column:
    """JSON text normalised (sorted keys, compact) or null when not valid JSON."""
    return F.to_json(parse_json_document(text))


def field(doc: Column, name: str, root: str = "$") -> Column:
    """A member of the JSON object at ``root`` as a variant; SQL null when missing."""
    return F.try_variant_get(doc, f"{root}.{name}", "variant")


def json_kind(value: Column) -> Column:
    """Coarse JSON type of a variant.

    One of ``missing`` (SQL null), ``null``, ``string``, ``number``,
    ``boolean``, ``object`` or ``array``.
    """
    return kind_of_json_text(value, F.to_json(value))


def kind_of_json_text(value: Column, text: Column) -> Column:
    """:func:`json_kind` from a variant and its ``to_json`` text.

    The first character of a JSON value's text tells its type; this is far
    cheaper per row than ``schema_of_variant``, which builds a schema string.
    """
    first = F.substring(text, 1, 1)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(first == "n", F.lit("null"))
        .when(first == '"', F.lit("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def kind_of_schema(value: Column, schema: Column) -> Column:
    """:func:`json_kind` from a variant and its ``schema_of_variant`` text.

    For members that should be scalars this is cheaper than their JSON text, which
    is escaped anew for every string.
    """
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_object(value: Column) -> Column:
    """Whether a variant is a JSON object: only an object can be read as a struct, here one without fields."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def scalar_text(value: Column) -> Column:
    """A JSON scalar as text; null for missing, null, objects and arrays.

    Strings give their content, numbers and booleans their JSON spelling,
    which is how a warehouse ``json_value`` reads a member.
    """
    kind = json_kind(value)
    return F.when(kind.isin("string", "number", "boolean"),
                  F.try_variant_get(value, "$", "string"))
