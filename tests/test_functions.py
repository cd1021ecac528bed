"""Cell parsers and money expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sheetwise.functions import blank_to_null, cents, employee_key, parse_sheet_date, split_share, whole_number


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_employee_key(spark):
    values = [" 123 ", "123.0", "12.7", "-5", "0", "\t77 ", "A12", "", None, "1e3"]
    got = _one_column(spark, values, employee_key)
    assert got[:6] == [123, 123, 12, -5, 0, 77]
    assert got[6:9] == [None, None, None]


def test_whole_number_with_default(spark):
    values = ["10", "10.0", "12.5", "-3", "abc", "", None, " 31 "]
    assert _one_column(spark, values, lambda c: whole_number(c, default=0)) == [10, 10, 12, -3, 0, 0, 0, 31]


def test_parse_sheet_date(spark):
    values = ["2025-03-14", "2025-03-14 08:30:00", "14/03/2025", "03/14/2025", "45778", "  2025-01-02 ",
              "2025-02-30", "31/31/2025", "", None, "soon"]
    got = _one_column(spark, values, parse_sheet_date)
    d = dt.date
    assert got[:6] == [d(2025, 3, 14), d(2025, 3, 14), d(2025, 3, 14), d(2025, 3, 14), d(2025, 5, 1), d(2025, 1, 2)]
    assert got[6:] == [None] * 5


def test_ambiguous_slash_date_reads_month_first(spark):
    assert _one_column(spark, ["04/05/2025"], parse_sheet_date) == [dt.date(2025, 4, 5)]


def test_blank_to_null_strips_unicode_space(spark):
    values = ["  SINDPD SP \t", "   ", " ", None, "x"]
    assert _one_column(spark, values, blank_to_null) == ["SINDPD SP", None, None, None, "x"]


def test_cents_round_half_up_and_split_keeps_every_cent(spark):
    df = spark.createDataFrame([("0.125",), ("0.135",), ("10.005",), ("33.33",)], "t string")
    total = cents(F.col("t").cast("decimal(38,10)"))
    employer, employee = split_share(total, "0.80")
    rows = df.select(total.alias("total"), employer.alias("er"), employee.alias("ee")).collect()
    assert [r["total"] for r in rows] == [Decimal("0.13"), Decimal("0.14"), Decimal("10.01"), Decimal("33.33")]
    for r in rows:
        assert r["er"] + r["ee"] == r["total"]
    assert rows[3]["er"] == Decimal("26.66") and rows[3]["ee"] == Decimal("6.67")
