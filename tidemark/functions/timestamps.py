"""Timestamp parsing and UTC calendar arithmetic.

All day and hour arithmetic here works on microseconds since the epoch, so
results are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.json import json_kind

#: ISO-8601 date-time text: date, ``T`` or space, time with optional seconds
#: and fraction, optional ``Z`` or numeric offset.
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
_DIGITS = r"^[0-9]+\z"

#: Epoch numbers above this are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 2e10

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _from_epoch(number: Column) -> Column:
    """Epoch seconds (or milliseconds above 2e10) as a decimal -> timestamp."""
    micros = F.when(F.abs(number) > F.lit(EPOCH_MILLIS_ABOVE), F.try_multiply(number, F.lit(1000))) \
        .otherwise(F.try_multiply(number, F.lit(1_000_000)))
    return F.timestamp_micros(micros.try_cast("decimal(38,0)").try_cast("bigint"))


def _has_offset(text: Column) -> Column:
    """Whether ISO text (already shape-checked) ends in ``Z``, ``+HH``, ``+HHMM`` or ``+HH:MM``.

    Past the date, a sign can only start an offset, so plain character tests
    suffice; they are much cheaper per row than a second regular expression.
    """
    n = F.length(text)

    def sign_at(back: int) -> Column:
        return F.substring(text, n - back, 1).isin("+", "-")
    return text.endswith("Z") | sign_at(2) | sign_at(4) | sign_at(5)


def _from_iso_text(text: Column) -> Column:
    # text without an offset means UTC; casting text that has one as-is avoids
    # a failing (exception-raising) cast
    with_offset = F.when(_has_offset(text), text).otherwise(F.concat(text, F.lit("+00:00")))
    return with_offset.try_cast("timestamp")


def parse_timestamp_field(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """A JSON member holding a timestamp -> ``TIMESTAMP`` or null when invalid.

    Accepts ISO date-time text (no offset means UTC) and epoch seconds, or
    milliseconds when above 2e10, given as a JSON number or as digit text.
    Times of day alone, words and other shapes are invalid. ``kind`` is the
    member's :func:`json_kind` when already computed, and ``text`` the member
    as a string: it is read many times, so a column of its own is much cheaper.
    """
    kind = json_kind(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string") if text is None else text
    number = F.try_variant_get(value, "$", "decimal(38,6)")
    return (
        F.when(kind == "number", _from_epoch(number))
        .when((kind == "string") & text.rlike(_DIGITS),
              _from_epoch(text.try_cast("decimal(38,6)")))
        .when((kind == "string") & text.rlike(ISO_DATETIME), _from_iso_text(text))
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """The UTC instant at which a date begins."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(_MICROS_PER_DAY))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour containing an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole minutes, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (F.signum(diff) * F.floor(F.abs(diff) / F.lit(60_000_000))).cast("bigint")


def wall_clock_as_utc(ts: Column) -> Column:
    """A ``TIMESTAMP_NTZ`` (wall clock) read as a UTC instant, whatever the session zone."""
    return F.concat(ts.cast("timestamp_ntz").cast("string"), F.lit("+00:00")).try_cast("timestamp")
