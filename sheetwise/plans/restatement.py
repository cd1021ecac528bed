"""Jobs on sheets that arrived late or were restated: reruns, differences, adjustments and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.money import MONEY
from sheetwise.operators import restatement as rs
from sheetwise.operators.common import union_all
from sheetwise.operators.eligibility import KEY, decision_columns, eligibility
from sheetwise.operators.payouts import price
from sheetwise.operators.repair import apply_repairs
from sheetwise.session import run_dir
from sheetwise.sources.landing import load_sheet, load_sheets
from sheetwise.sources.period_store import PeriodStore, fingerprints
from sheetwise.sources.tables import LOOKUP_TABLES, SHEET_TABLES, read_table, read_tables

PAYOUT_COLUMNS = "employee_id long, days int, daily_rate decimal(18,2), total decimal(18,2), employer decimal(18,2), employee decimal(18,2)"


def restated_sheets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Restatements that a folder holds, by the name of the sheet table that they correct."""
    return {name: read_table(spark, root, f"{name}_v2") for name in SHEET_TABLES}


def sheet_payouts(spark: SparkSession, root: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Payouts (period, employee_id, days, daily_rate, total and its shares) from any version of the loaded sheets."""
    repaired, _ = apply_repairs(decision_columns(loaded), None, remove_lists=False)
    priced = price(eligibility(repaired, read_table(spark, root, "union_rates"), read_table(spark, root, "union_days")))
    return priced.select(*KEY, F.col("paid_days").alias("days"), "daily_rate", "total", "employer", "employee")


def _only(sheets: dict[str, DataFrame], periods: list[str]) -> dict[str, DataFrame]:
    """Rows of some periods; the filter reaches the scans."""
    return {name: sheet.filter(F.col("period").isin(periods)) for name, sheet in sheets.items()}


def update_payouts(spark: SparkSession, root: str, sheets: dict[str, DataFrame], store: PeriodStore) -> list[str]:
    """Work out and store the payouts of those periods whose sheets have changed since they were stored; name them."""
    lookups = {name: read_table(spark, root, name) for name in LOOKUP_TABLES}
    sources = fingerprints(sheets | lookups).checkpoint()
    periods = store.stale_periods(sources)
    if periods:
        store.replace(sheet_payouts(spark, root, load_sheets(_only(sheets, periods))), sources, periods)
    return periods


def restated_payout_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the payouts of all periods, then run again those whose sheets were restated, and return the stored table."""
    store = PeriodStore(spark, run_dir(spark, "restated_payout_run"), PAYOUT_COLUMNS)
    sheets = read_tables(spark, root, SHEET_TABLES)
    update_payouts(spark, root, sheets, store)
    update_payouts(spark, root, rs.with_restatements(sheets, restated_sheets(spark, root)), store)
    return store.read().select(*KEY, "days", "daily_rate", "total", "employer", "employee", "run")


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """What restated sheets change in each period: rows and payouts removed, added and changed, written as tables."""
    out = run_dir(spark, "restatement_diff")
    sheets, restated = read_tables(spark, root, SHEET_TABLES), restated_sheets(spark, root)
    rs.sheet_row_changes(sheets, restated).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    periods = [row["period"] for row in rows.select("period").distinct().collect()]
    before, after = (sheet_payouts(spark, root, load_sheets(_only(version, periods)))
                     for version in (sheets, rs.with_restatements(sheets, restated)))
    rs.payout_changes(before, after).write.parquet(f"{out}/payouts")
    return rs.change_counts(rows, spark.read.parquet(f"{out}/payouts"))


def late_delivery_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """What each employee is still owed (positive) or has to return because rows arrived after pay day.

    Only employees with a late row in the period can differ, so only their payouts are worked out.
    """
    loaded = load_sheets(read_tables(spark, root, SHEET_TABLES))
    late = union_all([sheet.filter(~rs.before_pay_day()).select(*KEY) for sheet in loaded.values()]).distinct().checkpoint()
    touched = {name: sheet.join(late, [*KEY], "left_semi") for name, sheet in loaded.items()}
    in_time = {name: sheet.filter(rs.before_pay_day()) for name, sheet in touched.items()}
    changes = rs.payout_changes(sheet_payouts(spark, root, in_time), sheet_payouts(spark, root, touched))
    paid, due = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("total_before", "total_after"))
    return changes.filter(paid != due).select(*KEY, paid.alias("paid"), due.alias("due"), (due - paid).cast(MONEY).alias("adjustment"))


def cost_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why the benefit costs more or less than in the period before: joiners, leavers, paid days and rates."""
    sheets = read_tables(spark, root, SHEET_TABLES)
    payouts = sheet_payouts(spark, root, load_sheets(sheets)).checkpoint()
    return rs.cost_changes(payouts, sheets["roster"])


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Since when and until when each employee had the same company, job, union and cost centre, corrections included."""
    roster = rs.with_restatements({"roster": read_table(spark, root, "roster")}, {"roster": read_table(spark, root, "roster_v2")})["roster"]
    return rs.employee_spells(load_sheet(roster, "roster"), roster)
