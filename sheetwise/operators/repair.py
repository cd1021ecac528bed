"""Automatic repairs, applied in order: remove listed employees, cap vacation days,
keep the first row per key, replace invalid rates. Inputs are never modified; each
repair returns a new plan and the number of rows it removed or changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators.common import FILE_ORDER, dealt_by, union_all
from sheetwise.operators.terms import parsed_rates
from sheetwise.policy import EXCLUSION_LISTS

KEY = ("period", "employee_id")
KEEP_FIRST_TABLES: tuple[str, ...] = ("roster", "vacation_rows", "leavers", "new_hires")


def listed_keys(exclusion_rows: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Distinct (period, employee_id) found on any of the given exclusion lists, or on any list at all."""
    rows = exclusion_rows if lists is None else exclusion_rows.filter(F.col("list_name").isin(list(lists)))
    return rows.select(*KEY).distinct()


def flag_listed(roster: DataFrame, exclusion_rows: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Roster rows with a boolean ``listed`` column (a left join against the distinct listed keys)."""
    keys = listed_keys(exclusion_rows, lists).withColumn("listed", F.lit(True))
    return roster.join(keys, list(KEY), "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def remove_listed(roster: DataFrame, exclusion_rows: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Roster rows whose (period, employee_id) is on no exclusion list (a left-anti join)."""
    return roster.join(listed_keys(exclusion_rows, lists), list(KEY), "left_anti")


def cap_vacation(vacations: DataFrame, upper: int = 22) -> DataFrame:
    """Vacation days above ``upper`` become ``upper``; negative values stay."""
    d = F.col("vacation_days")
    return vacations.withColumn("vacation_days", F.when(d > upper, F.lit(upper)).otherwise(d))


def keep_first(df: DataFrame, keys: Sequence[str] = KEY, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The first row per key in file order, whole rows kept."""
    # The order comes first in the row itself, so it doesn't travel twice.
    others = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    return dealt_by(df, keys).groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row")).select(
        *keys, "_row.*"
    ).select(*df.columns)


def replace_invalid(rates: DataFrame, default: str = "35.00") -> DataFrame:
    """Parsed rates at or below zero become the default rate."""
    r = F.col("rate")
    return rates.withColumn("rate", F.when(r <= 0, F.lit(default).cast("decimal(38,10)")).otherwise(r))


def apply_repairs(
    loaded: dict[str, DataFrame],
    union_rates: DataFrame | None,
    cap: int = 22,
    default_rate: str = "35.00",
    lists: Sequence[str] = EXCLUSION_LISTS,
    remove_lists: bool = True,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the repairs in order; return repaired tables and rows affected per (repair, table_name, period).

    ``remove_lists=False`` skips the first repair, so listed employees stay in the roster.
    """
    repaired = dict(loaded)
    counts = []
    if remove_lists and "roster" in loaded and "exclusion_rows" in loaded:
        flagged = flag_listed(loaded["roster"], loaded["exclusion_rows"], lists)
        counts.append(flagged.groupBy("period").agg(F.count_if("listed").alias("rows_affected"))
                      .select(F.lit("remove_listed").alias("repair"), F.lit("roster").alias("table_name"),
                              "period", "rows_affected"))
        repaired["roster"] = flagged.filter(~F.col("listed")).drop("listed").select(*loaded["roster"].columns)
    if "vacation_rows" in loaded:
        vac = loaded["vacation_rows"]
        counts.append(vac.groupBy("period").agg(F.count_if(F.col("vacation_days") > cap).alias("rows_affected"))
                      .select(F.lit("cap").alias("repair"), F.lit("vacation_rows").alias("table_name"),
                              "period", "rows_affected"))
        repaired["vacation_rows"] = cap_vacation(vac, cap)
    for table in KEEP_FIRST_TABLES:
        if table not in repaired:
            continue
        before = repaired[table]
        per_key = before.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_key.groupBy("period").agg(F.sum(F.col("n") - 1).alias("rows_affected"))
                      .select(F.lit("keep_first").alias("repair"), F.lit(table).alias("table_name"),
                              "period", "rows_affected"))
        repaired[table] = keep_first(before)
    if union_rates is not None:
        rates = parsed_rates(union_rates)
        counts.append(rates.agg(F.count_if(F.col("rate") <= 0).alias("rows_affected"))
                      .select(F.lit("replace_invalid").alias("repair"), F.lit("union_rates").alias("table_name"),
                              F.lit(None).cast("string").alias("period"), "rows_affected"))
        repaired["rates"] = replace_invalid(rates, default_rate)
    per_repair = union_all(counts).withColumn("rows_affected", F.col("rows_affected").cast("bigint"))
    total = per_repair.agg(F.sum("rows_affected").cast("bigint").alias("rows_affected")).select(
        F.lit("total").alias("repair"), F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("period"), F.coalesce("rows_affected", F.lit(0)).cast("bigint").alias("rows_affected"),
    )
    return repaired, per_repair.unionByName(total)
