"""Plain-text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An invoice file is a one-line name ending exactly in ".json" (case-sensitive).
INVOICE_FILE_PATTERN = r"\A.*\.json\z"


def is_invoice_file(name: Column) -> Column:
    return F.coalesce(name.rlike(INVOICE_FILE_PATTERN), F.lit(False))


def has_visible_char(s: Column) -> Column:
    """True when ``s`` holds a character other than space, tab, CR or LF."""
    return F.coalesce(s.rlike(r"[^ \t\r\n]"), F.lit(False))


def utf8_text(body: Column) -> Column:
    """Bytes decoded as UTF-8, each ill-formed sequence replaced by U+FFFD
    (maximal-subpart rule); null stays null."""
    return F.make_valid_utf8(body.cast("string"))


def has_bad_utf8(body: Column) -> Column:
    """True when the bytes are not well-formed UTF-8; false for null."""
    return F.coalesce(~F.is_valid_utf8(body.cast("string")), F.lit(False))
