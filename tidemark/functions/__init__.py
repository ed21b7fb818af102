"""Column expressions shared by the operators; all run inside the JVM."""
from tidemark.functions.json import (
    field, is_complete_document, json_kind, kind_of_json_text, parse_json_document,
    parse_json_value, scalar_text, unwrap_json_document, wrap_json_document,
)
from tidemark.functions.text import UNICODE_SPACE_CHARS, UNICODE_SPACE_CLASS, strip_unicode_space
from tidemark.functions.timestamps import (
    day_start, parse_timestamp_field, utc_date, utc_hour, wall_clock_as_utc, whole_minutes_between,
)

__all__ = [
    "field", "is_complete_document", "json_kind", "kind_of_json_text", "parse_json_document",
    "parse_json_value", "scalar_text", "unwrap_json_document", "wrap_json_document",
    "UNICODE_SPACE_CHARS", "UNICODE_SPACE_CLASS", "strip_unicode_space",
    "day_start", "parse_timestamp_field", "utc_date", "utc_hour", "wall_clock_as_utc",
    "whole_minutes_between",
]
