"""Union lookups: daily rates per state, working days per union and period, code matching.

The rate and working-days sheets are fixed-size dimensions (a few rows per period),
so joins against them are broadcast; their size does not grow with the roster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.money import cents
from sheetwise.functions.parse import decimal_number, whole_number
from sheetwise.functions.text import normalize_union, strip_ws
from sheetwise.operators.common import first_code, pick_row
from sheetwise.policy import UNION_CODES, WORKING_DAYS_HEADER


def parsed_rates(union_rates: DataFrame) -> DataFrame:
    """Rate rows whose text reads as a decimal with a full stop; state trimmed, case kept."""
    return union_rates.select(
        "source_file", "source_row", "loaded_at",
        strip_ws("state_text").alias("state"),
        decimal_number("daily_rate").alias("rate"),
    ).filter(F.col("rate").isNotNull())


def daily_rate_table(union_rates: DataFrame, default_rate: str = "35.00") -> DataFrame:
    """State to daily rate: the largest sheet row wins, rates at or below 0 become the default, cents half-up."""
    latest = pick_row(parsed_rates(union_rates), ["state"], ["rate"], order=["source_row"], last=True, few_keys=True)
    repaired = F.col("rate") <= 0
    return latest.select(
        "state",
        cents(F.when(repaired, F.lit(default_rate).cast("decimal(18,2)")).otherwise(F.col("rate"))).alias("daily_rate"),
        repaired.alias("repaired"),
    )


def working_days_rows(union_days: DataFrame) -> DataFrame:
    """Working-day rows without stray header rows and with a readable whole count."""
    text = strip_ws("union_text")
    return union_days.select(
        "period", "source_row", text.alias("union_text"),
        whole_number("working_days").alias("working_days"),
    ).filter(
        ~F.coalesce(F.upper(F.col("union_text")) == WORKING_DAYS_HEADER, F.lit(False))
        & F.col("working_days").isNotNull()
    )


def working_days_table(union_days: DataFrame) -> DataFrame:
    """Per (period, union_text) the row with the largest sheet row."""
    rows = working_days_rows(union_days)
    return pick_row(rows, ["period", "union_text"], ["working_days"], order=["source_row"], last=True, few_keys=True)


def code_working_days(union_days: DataFrame, codes: Sequence[tuple[str, str]] = UNION_CODES) -> DataFrame:
    """Per (period, code): working days of the period's row whose text contains the code, largest sheet row winning."""
    rows = working_days_rows(union_days)
    code_list = F.array(*[F.lit(c) for c, _ in codes])
    exploded = rows.select("period", "source_row", "working_days", "union_text", F.explode(code_list).alias("code"))
    matched = exploded.filter(F.col("union_text").contains(F.col("code")))
    return pick_row(matched, ["period", "code"], ["working_days"], order=["source_row"], last=True, few_keys=True)


def union_code_columns(text_col: str = "union_text", codes: Sequence[tuple[str, str]] = UNION_CODES):
    """(code, state) columns of the first listed code contained in the normalised union text."""
    return first_code(normalize_union(text_col), codes)


def union_code_match(roster: DataFrame, codes: Sequence[tuple[str, str]] = UNION_CODES) -> DataFrame:
    """Each distinct trimmed union text with its code, state and number of roster rows."""
    text = normalize_union("union_text")
    counted = roster.groupBy(text.alias("union_text")).agg(F.count(F.lit(1)).alias("rows"))
    code, state = first_code(F.col("union_text"), codes)
    return counted.select("union_text", code.alias("code"), state.alias("state"), "rows")
