"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that count as white space when a key is stripped: every code
#: point Python's ``str.isspace`` accepts (ASCII tab to carriage return, the
#: file/group/record/unit separators 0x1C-0x1F, space, NEL, no-break space,
#: ogham space, the en quad to hair space range, line and paragraph
#: separators, narrow no-break space, medium mathematical space, ideographic
#: space).
UNICODE_SPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

#: The same characters as one string, for ``btrim``.
UNICODE_SPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces).

    ``btrim`` with an explicit character set: a per-character scan from both
    ends, cheaper than a regular expression.
    """
    return F.btrim(text, F.lit(UNICODE_SPACE_CHARS))
