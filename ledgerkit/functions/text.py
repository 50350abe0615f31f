"""Text expressions: stripping, NULL tokens, code padding and code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as NULL in CSV extracts (compared exactly, before stripping).
NULL_TOKENS = ("nan", "NaN", "NULL", "null", "NA", "N/A", "n/a", "None", "#N/A", "<NA>")

# White space at either end: Unicode spaces, tabs, line breaks and the
# ASCII information separators that Python's str.strip also removes.
_EDGE_WS = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove white space of any kind from both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def null_token(col: Column | str) -> Column:
    """True when a raw field is empty or one of the NULL tokens."""
    c = _c(col)
    return (c == "") | c.isin(*NULL_TOKENS)


def clean_text(col: Column | str) -> Column:
    """The cleaned text of a raw field: NULL tokens become NULL, the rest is
    stripped, and a stripped 'nan' is NULL too. Blank text stays ''."""
    c = _c(col)
    stripped = strip_ws(c)
    return F.when(c.isNull() | null_token(c), F.lit(None).cast("string")) \
        .when(stripped == "nan", F.lit(None).cast("string")) \
        .otherwise(stripped)


def pad_code(col: Column | str, width: int = 3) -> Column:
    """Left-pad with '0' to ``width``; longer values stay whole (``lpad`` alone truncates)."""
    c = _c(col)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def code_points(col: Column | str) -> Column:
    """The code points of a text as 'U+XXXX' separated by spaces; NULL stays NULL."""
    c = _c(col)
    chars = F.regexp_extract_all(c, F.lit("(?s)(.)"), 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(chars, lambda ch: F.format_string("U+%04X", F.ascii(ch))), " "))
