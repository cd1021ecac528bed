"""Jobs over the landed HR sheets: loading, lookups, checks, repairs and eligibility rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parse import parse_sheet_date, whole_number
from sheetwise.functions.text import normalize_union, upper_trim
from sheetwise.operators import eligibility as el
from sheetwise.operators import quality as q
from sheetwise.operators import terms
from sheetwise.operators.calendar import business_days as calendar_business_days
from sheetwise.operators.common import union_all
from sheetwise.operators.payouts import payout_enrichment as enrich
from sheetwise.operators.repair import apply_repairs, remove_listed
from sheetwise.policy import EXPECTED_FILES
from sheetwise.session import run_dir
from sheetwise.sources import landing
from sheetwise.sources.tables import SHEET_TABLES, read_table, read_tables


def sheets(spark: SparkSession, root: str, names=SHEET_TABLES, strict: bool = True) -> dict[str, DataFrame]:
    return read_tables(spark, root, tuple(names), strict=strict)


def loaded(spark: SparkSession, root: str, names=SHEET_TABLES) -> dict[str, DataFrame]:
    return landing.load_sheets(sheets(spark, root, names))


def landed(spark: SparkSession, root: str, out: str, names=SHEET_TABLES) -> dict[str, DataFrame]:
    """The loaded sheets, typed and written once under ``out``, for jobs that read them many times."""
    written = {}
    for name, sheet in loaded(spark, root, names).items():
        # Not partitioned by period: each task would have to sort all that it reads.
        sheet.write.mode("errorifexists").parquet(f"{out}/sheets/{name}")
        written[name] = spark.read.schema(sheet.schema).parquet(f"{out}/sheets/{name}")
    return written


def employee_key_clean(spark: SparkSession, root: str) -> DataFrame:
    """Raw matricula next to the cleaned employee id, for every row of every sheet."""
    return landing.employee_keys(sheets(spark, root))


def raw_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Mixed raw hire and termination date text parsed into dates (NULL when unreadable)."""
    parts = [
        read_table(spark, root, t).select(F.lit(t).alias("table_name"), "source_file", "source_row",
                                          F.col(c).alias("raw"), parse_sheet_date(c).alias("parsed"))
        for t, c in (("leavers", "termination_date"), ("new_hires", "hire_date"))
    ]
    return union_all(parts)


def vacation_days_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Raw vacation day text coerced to whole numbers, unreadable text becoming 0."""
    return read_table(spark, root, "vacation_rows").select(
        "source_file", "source_row", F.col("vacation_days").alias("raw"),
        whole_number("vacation_days", default=0).alias("vacation_days"))


def daily_rate_table(spark: SparkSession, root: str) -> DataFrame:
    return terms.daily_rate_table(read_table(spark, root, "union_rates"))


def working_days_table(spark: SparkSession, root: str) -> DataFrame:
    return terms.working_days_table(read_table(spark, root, "union_days"))


def union_code_match(spark: SparkSession, root: str) -> DataFrame:
    return terms.union_code_match(read_table(spark, root, "roster"))


def text_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Termination notice and union text with Unicode white space trimmed (notice upper-cased)."""
    lv = read_table(spark, root, "leavers").select(F.lit("leavers").alias("table_name"), "source_file", "source_row",
                                                   upper_trim("notice").alias("value"))
    ro = read_table(spark, root, "roster").select(F.lit("roster").alias("table_name"), "source_file", "source_row",
                                                  normalize_union("union_text").alias("value"))
    return lv.unionByName(ro)


def empty_row_drop(spark: SparkSession, root: str) -> DataFrame:
    return landing.empty_rows_report(sheets(spark, root))


def landing_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed sheets written under a fresh run folder; returns rows read, empty, bad-key and kept."""
    out = run_dir(spark, "landing_load")
    landing.landing_load(spark, root, out, strict=True)
    return landing.landing_counts(sheets(spark, root))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_audit(sheets(spark, root), EXPECTED_FILES)


def _lookups(spark: SparkSession, root: str):
    return read_table(spark, root, "union_rates"), read_table(spark, root, "union_days")


def required_field_issues(spark: SparkSession, root: str) -> DataFrame:
    return q.required_field_issues(loaded(spark, root, ("roster", "vacation_rows", "leavers", "new_hires")))


def range_issues(spark: SparkSession, root: str) -> DataFrame:
    return q.range_issues(loaded(spark, root, ("vacation_rows",)), read_table(spark, root, "union_rates"))


def date_issues(spark: SparkSession, root: str) -> DataFrame:
    return q.date_issues(loaded(spark, root, ("leavers", "new_hires")))


def conflict_issues(spark: SparkSession, root: str) -> DataFrame:
    return q.conflict_issues(loaded(spark, root, ("roster", "leavers", "exclusion_rows")))


def duplicate_key_issues(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_key_issues(loaded(spark, root, ("roster", "vacation_rows", "leavers", "new_hires")))


def vacation_limit_issues(spark: SparkSession, root: str) -> DataFrame:
    return q.vacation_limit_issues(loaded(spark, root, ("roster", "vacation_rows")),
                                   read_table(spark, root, "union_days"))


def union_coverage_issues(spark: SparkSession, root: str) -> DataFrame:
    rates, days = _lookups(spark, root)
    return q.union_coverage_issues(loaded(spark, root, ("roster",)), rates, days)


def issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issues per period and severity, counted from the written issues report."""
    out = run_dir(spark, "issue_summary")
    q.all_issues(landed(spark, root, out), *_lookups(spark, root)).write.parquet(f"{out}/issues")
    return q.issue_summary(spark.read.parquet(f"{out}/issues"))


def repair_apply(spark: SparkSession, root: str) -> DataFrame:
    """Repairs applied in order; repaired tables written to a fresh run folder; counts returned."""
    repaired, counts = apply_repairs(loaded(spark, root), read_table(spark, root, "union_rates"))
    out = run_dir(spark, "repair_apply")
    for name, df in repaired.items():
        writer = df.write.mode("errorifexists")
        if "period" in df.columns:
            writer = writer.partitionBy("period")
        writer.parquet(f"{out}/{name}")
    return counts


def validation_run(spark: SparkSession, root: str) -> DataFrame:
    """All checks on unrepaired sheets into one issues report (written), then the repairs (written)."""
    out = run_dir(spark, "validation_run")
    sheets_read, (rates, days) = landed(spark, root, out), _lookups(spark, root)
    q.all_issues(sheets_read, rates, days).write.mode("errorifexists").parquet(f"{out}/issues")
    repaired, counts = apply_repairs(sheets_read, rates)
    for name, df in repaired.items():
        df.write.mode("errorifexists").parquet(f"{out}/repaired/{name}")
    counts.write.mode("errorifexists").parquet(f"{out}/repair_counts")
    return spark.read.parquet(f"{out}/issues")


def listed_employee_removal(spark: SparkSession, root: str) -> DataFrame:
    ld = loaded(spark, root, ("roster", "exclusion_rows"))
    kept = remove_listed(ld["roster"], ld["exclusion_rows"])
    return kept.select("source_file", "source_row", "period", "employee_id", "job_title", "union_text")


def pay_period_windows(spark: SparkSession, root: str) -> DataFrame:
    return el.pay_period_windows(read_table(spark, root, "roster"))


def executive_flag(spark: SparkSession, root: str) -> DataFrame:
    return el.executive_flag(loaded(spark, root, ("roster",))["roster"])


def exclusion_reason(spark: SparkSession, root: str) -> DataFrame:
    return el.exclusion_reason(loaded(spark, root, ("exclusion_rows",))["exclusion_rows"])


def termination_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return el.termination_cutoff(loaded(spark, root, ("leavers",))["leavers"])


def union_terms(spark: SparkSession, root: str) -> DataFrame:
    rates, days = _lookups(spark, root)
    return el.union_terms(loaded(spark, root, ("roster",))["roster"], rates, days)


def eligible_span(spark: SparkSession, root: str) -> DataFrame:
    ld = loaded(spark, root, ("roster", "new_hires", "leavers"))
    return el.eligible_span(ld["roster"], ld["new_hires"], ld["leavers"])


def prorated_days(spark: SparkSession, root: str) -> DataFrame:
    ld = loaded(spark, root, ("roster", "vacation_rows", "new_hires", "leavers"))
    rates, days = _lookups(spark, root)
    repaired, _ = apply_repairs({"vacation_rows": ld["vacation_rows"]}, None)
    t = el.union_terms(ld["roster"], rates, days)
    span = el.eligible_span(ld["roster"], ld["new_hires"], ld["leavers"])
    return el.prorated_days(t, span, repaired["vacation_rows"])


def decisions(spark: SparkSession, root: str, remove_lists: bool = False) -> DataFrame:
    """Eligibility over loaded sheets after the cap and keep-first repairs.

    With ``remove_lists`` the listed employees are removed first (as in the full run),
    so list reasons never appear; without it they are reported as exclusion reasons.
    """
    rates, days = _lookups(spark, root)
    repaired, _ = apply_repairs(el.decision_columns(loaded(spark, root)), None, remove_lists=remove_lists)
    return el.eligibility(repaired, rates, days)


def eligibility_run(spark: SparkSession, root: str) -> DataFrame:
    """Status, reason, days, rate and state per employee and period (list reasons reported)."""
    return decisions(spark, root, remove_lists=False)


def eligibility_counts(spark: SparkSession, root: str) -> DataFrame:
    return el.eligibility_counts(eligibility_run(spark, root))


def business_days(spark: SparkSession, root: str) -> DataFrame:
    out = calendar_business_days(read_table(spark, root, "roster"), read_table(spark, root, "holidays"))
    return out.select("period", "region", "calendar_days", "business_days")


def payout_enrichment(spark: SparkSession, root: str) -> DataFrame:
    ld = loaded(spark, root, ("roster", "new_hires"))
    return enrich(ld["roster"], ld["new_hires"])
