"""Parsers for raw sheet cells: employee keys, mixed-format dates and numbers.

Every parser is total: unreadable text gives NULL rather than an error, so a bad
cell never fails a job that runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwise.functions.text import strip_ws

# Spreadsheet day serials count from this day (serial 45778 is 2025-05-01).
SERIAL_EPOCH = "1899-12-30"


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def decimal_number(c: Column | str, scale_type: str = "decimal(38,10)") -> Column:
    """Trimmed text read as a decimal with a full stop as separator, NULL when unreadable."""
    return _try_cast(strip_ws(c), scale_type)


def employee_key(c: Column | str) -> Column:
    """Employee id: trimmed text read as a decimal and truncated toward zero to a bigint.

    ' 123 ' and '123.0' give 123, '12.7' gives 12; blank, NULL or non-numeric text gives NULL.
    """
    return _try_cast(decimal_number(c), "bigint")


def whole_number(c: Column | str, default: int | None = None) -> Column:
    """Trimmed text read as a number and truncated toward zero to an int."""
    v = _try_cast(decimal_number(c), "int")
    return v if default is None else F.coalesce(v, F.lit(default))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(y != "", _try_cast(text, "date"))


def parse_sheet_date(c: Column | str) -> Column:
    """Parse a mixed date cell.

    Blank or NULL gives NULL. All digits is a day serial since 1899-12-30. Otherwise
    the first of ISO ``yyyy-mm-dd`` (optionally with a time), ``mm/dd/yyyy`` and
    ``dd/mm/yyyy`` that yields a real calendar date wins; impossible dates give NULL.
    """
    t = strip_ws(c)
    serial = F.when(
        t.rlike(r"^[0-9]{1,9}$"),
        F.date_add(F.lit(SERIAL_EPOCH).cast("date"), _try_cast(t, "int")),
    )
    iso_pat = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$"
    iso = _ymd(F.regexp_extract(t, iso_pat, 1), F.regexp_extract(t, iso_pat, 2), F.regexp_extract(t, iso_pat, 3))
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    first, second, year = (F.regexp_extract(t, slash, i) for i in (1, 2, 3))
    month_first = _ymd(year, first, second)
    day_first = _ymd(year, second, first)
    return F.coalesce(serial, iso, month_first, day_first)
