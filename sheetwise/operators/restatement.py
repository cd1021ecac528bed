"""Sheets that arrive again, corrected or late, and what they change.

A restated file ``X_v2.xlsx`` replaces every row of ``X.xlsx``. Rows of other files stay. Sheets are
compared by file and by whole row, so no pair of rows is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.money import MONEY
from sheetwise.functions.text import blank_to_null
from sheetwise.operators.common import pick_row, union_all
from sheetwise.operators.eligibility import KEY, active_rows

_FACTS = ("company", "job_title", "union_text", "cost_center")


def restated_file(source_file: str = "source_file") -> Column:
    """The path of the file that a restated file replaces; other paths as they are."""
    return F.regexp_replace(source_file, r"_v2(\.xlsx)$", "$1")


def _restated_files(restated: DataFrame) -> DataFrame:
    return restated.select(restated_file().alias("source_file")).distinct()


def with_restatements(sheets: dict[str, DataFrame], restated: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sheets as they stand after each restated file has taken its first version's place."""
    return {name: sheet.join(_restated_files(restated[name]), "source_file", "left_anti").unionByName(restated[name])
            if name in restated else sheet for name, sheet in sheets.items()}


def sheet_row_changes(sheets: dict[str, DataFrame], restated: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of replaced and restated files: table_name, source_file, period, cells, before, after.

    ``before`` and ``after`` say in which version of the file a row stands. Cells are compared exactly, null
    as equal to null; row numbers and load times don't count.
    """
    parts = []
    for name, new in restated.items():
        old = sheets[name].join(_restated_files(new), "source_file", "left_semi")
        cells = [c for c in new.columns if c not in ("source_file", "source_row", "loaded_at", "period")]
        for rows, side in ((old, "before"), (new, "after")):
            parts.append(rows.select(F.lit(name).alias("table_name"), restated_file().alias("source_file"), "period",
                                     F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}).alias("cells"),
                                     *[F.lit(side == s).alias(s) for s in ("before", "after")]))
    return (union_all(parts).groupBy("table_name", "source_file", "period", "cells")
            .agg(F.max("before").alias("before"), F.max("after").alias("after")))


def payout_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and total of each payout in two versions; both null where a version lacks the payout."""
    def side(payouts: DataFrame, name: str) -> DataFrame:
        return payouts.select(*KEY, F.col("days").alias(f"days_{name}"), F.col("total").alias(f"total_{name}"))

    return side(before, "before").join(side(after, "after"), [*KEY], "full_outer")


def change_counts(rows: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per period of any replaced or restated row: rows and payouts removed, added and changed, and both totals."""
    counted = rows.groupBy("period").agg(F.count_if(F.expr("before and not after")).alias("rows_removed"),
                                         F.count_if(F.expr("after and not before")).alias("rows_added"))
    gone, new = F.col("days_after").isNull(), F.col("days_before").isNull()
    changed = (F.col("days_before") != F.col("days_after")) | (F.col("total_before") != F.col("total_after"))
    paid = payouts.groupBy("period").agg(
        F.count_if(gone).alias("payouts_removed"), F.count_if(new).alias("payouts_added"), F.count_if(changed).alias("payouts_changed"),
        F.sum("total_before").alias("total_before"), F.sum("total_after").alias("total_after"))
    return counted.join(paid, "period", "left").select(
        "period", "rows_removed", "rows_added",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("payouts_removed", "payouts_added", "payouts_changed")],
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("total_before", "total_after")])


def before_pay_day(day: int = 25) -> Column:
    """Whether a sheet row was loaded before the pay day of its period's month."""
    return F.col("loaded_at") < F.to_timestamp(F.concat("period", F.lit(f"-{day:02d}")))


def employee_spells(roster: DataFrame, periods: DataFrame) -> DataFrame:
    """From which to which period each employee had the same company, job title, union and cost centre.

    ``periods`` are all periods that there are; a spell ends where an employee is missing in one of them.
    Texts are trimmed, blank ones count as null, and nulls are equal. The first row of a period counts.
    """
    # One row for each month, so the unpartitioned window stays tiny.
    numbered = periods.select("period").distinct().withColumn("nth", F.row_number().over(Window.orderBy("period")))
    first = pick_row(active_rows(roster), KEY, _FACTS).join(F.broadcast(numbered), "period")
    facts = first.select("employee_id", "period", "nth", *[blank_to_null(c).alias(c) for c in _FACTS])
    same = Window.partitionBy("employee_id", *_FACTS).orderBy("nth")
    # Within equal facts, successive periods keep the same distance from their row number.
    spells = facts.withColumn("spell", F.col("nth") - F.row_number().over(same))
    return (spells.groupBy("employee_id", *_FACTS, "spell")
            .agg(F.min("period").alias("valid_from"), F.max("period").alias("valid_to"), F.count("*").cast("int").alias("periods"))
            .select("employee_id", "valid_from", "valid_to", "periods", *_FACTS))


def cost_changes(payouts: DataFrame, periods: DataFrame) -> DataFrame:
    """Each period's total cost, explained from the period before by joiners, leavers, paid days and rates.

    total = previous_total + joined - gone + days_effect + rate_effect, to the cent.
    """
    months = periods.select("period").distinct().withColumn("next", F.lead("period").over(Window.orderBy("period")))
    figures = ("days", "daily_rate", "total")
    now = payouts.select(*KEY, *figures)
    earlier = (payouts.join(F.broadcast(months.filter("next is not null")), "period")
               .select(F.col("next").alias("period"), "employee_id", *[F.col(c).alias(f"old_{c}") for c in figures]))
    both = now.join(earlier, [*KEY], "full_outer")
    effects = both.groupBy("period").agg(
        F.sum("old_total").alias("previous_total"),
        F.sum(F.when(F.col("old_days").isNull(), F.col("total"))).alias("joined"),
        F.sum(F.when(F.col("days").isNull(), F.col("old_total"))).alias("gone"),
        F.sum((F.col("days") - F.col("old_days")) * F.col("old_daily_rate")).alias("days_effect"),
        F.sum(F.col("days") * (F.col("daily_rate") - F.col("old_daily_rate"))).alias("rate_effect"),
        F.sum("total").alias("total"))
    return months.select("period").join(effects, "period", "left").select(
        "period", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
                    for c in ("previous_total", "joined", "gone", "days_effect", "rate_effect", "total")])
