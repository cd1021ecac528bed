"""Text cleaning expressions.

Spark's ``trim`` removes only the ASCII space, so sheet cells padded with tabs or
no-break spaces are cleaned with a Unicode-aware regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.policy import UNION_PLACEHOLDER

# Java regex: with the UNICODE_CHARACTER_CLASS flag, \s matches every White_Space code point.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space is kept."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with blank cells turned into NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_missing(c: Column | str) -> Column:
    """True when a cell is NULL or blank after trimming."""
    return F.coalesce(strip_ws(_col(c).cast("string")) == F.lit(""), F.lit(True))


def upper_trim(c: Column | str) -> Column:
    """Trimmed, upper-cased text with blanks as NULL (the termination notice flag)."""
    return F.upper(blank_to_null(c))


def normalize_union(c: Column | str, placeholder: str = UNION_PLACEHOLDER) -> Column:
    """Trimmed union text; a missing union becomes the placeholder."""
    return F.coalesce(blank_to_null(c), F.lit(placeholder))
