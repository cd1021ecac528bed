"""Column expressions shared by the jobs: text cleaning, keys, dates, numbers and money.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from sheetwise.functions.text import blank_to_null, is_missing, strip_ws, normalize_union, upper_trim
from sheetwise.functions.parse import employee_key, parse_sheet_date, whole_number, decimal_number
from sheetwise.functions.money import cents, split_share

__all__ = [
    "blank_to_null", "is_missing", "strip_ws", "normalize_union", "upper_trim",
    "employee_key", "parse_sheet_date", "whole_number", "decimal_number",
    "cents", "split_share",
]
