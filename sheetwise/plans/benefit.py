"""Monthly benefit runs and their money reports.

Two policies: the full run (validate, repair, decide eligibility, prorate, price) and
the simplified flat-rate run. Both gate on the input quality score first, write
payouts partitioned by period to a fresh run folder, and compute summaries from the
written table, so the expensive plan runs once and later reads start from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators import headcount, profiling
from sheetwise.operators import payouts as pay
from sheetwise.operators import quality as q
from sheetwise.operators.calendar import region_calendar, spans_business_days
from sheetwise.operators.eligibility import decision_columns, eligibility, eligibility_report, payable
from sheetwise.operators.repair import apply_repairs
from sheetwise.plans.hr import _lookups, decisions, landed, loaded, sheets
from sheetwise.policy import DEFAULT_POLICY, BenefitPolicy
from sheetwise.session import run_dir
from sheetwise.sources.landing import with_typed
from sheetwise.sources.tables import HR_TABLES, KEY_COLUMNS, KEYLESS_TABLES, read_table, read_tables

PROFILE_TABLES = HR_TABLES + ("holidays", "passengers_train", "passengers_test", "model_replies")


class QualityGateError(RuntimeError):
    """Raised when the input quality score is at or below the gate."""


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, HR_TABLES)
    return profiling.quality_score(tables, KEY_COLUMNS)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, PROFILE_TABLES)
    return profiling.table_profile(tables, {t: k for t, k in KEY_COLUMNS.items() if t not in KEYLESS_TABLES})


def check_gate(spark: SparkSession, root: str, out: str, policy: BenefitPolicy = DEFAULT_POLICY) -> int:
    """Compute the quality score first and write it to the run folder.

    With ``policy.on_gate_fail == 'stop'`` a base score at or below the gate raises;
    with ``'record'`` the failed gate stays on record in ``gate`` and the run goes on.
    """
    tables = read_tables(spark, root, HR_TABLES)
    profiling.quality_score(tables, KEY_COLUMNS, policy.quality_gate).write.mode("errorifexists").parquet(f"{out}/gate")
    row = spark.read.parquet(f"{out}/gate").filter("variant = 'base'").first()
    if not row["proceed"] and policy.on_gate_fail == "stop":
        raise QualityGateError(f"input quality score {row['score']} is at or below {policy.quality_gate}")
    return row["score"]


RECORD_GATE = BenefitPolicy(on_gate_fail="record")


def flat_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Flat-rate payouts with tier state, company and cost centre (not written)."""
    ld = loaded(spark, root, ("roster", "exclusion_rows"))
    return pay.flat_rate_payouts(ld["roster"], ld["exclusion_rows"])


FLAT_COLUMNS = ("period", "employee_id", "paid_days", "daily_rate", "total", "employer", "employee")


def flat_rate_benefit_run(spark: SparkSession, root: str, policy: BenefitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Simplified run: gate on quality, write flat-rate payouts per period and totals; return the payouts."""
    out = run_dir(spark, "flat_rate_benefit_run")
    check_gate(spark, root, out, policy)
    flat_payouts(spark, root).write.mode("errorifexists").partitionBy("period").parquet(f"{out}/payouts")
    written = spark.read.parquet(f"{out}/payouts")
    periods = read_table(spark, root, "roster").select("period")
    pay.payout_totals(written, periods).write.mode("errorifexists").parquet(f"{out}/totals")
    return written.select(*FLAT_COLUMNS)


def flat_rate_benefit_run_recorded(spark: SparkSession, root: str) -> DataFrame:
    """The simplified run with the quality gate computed first and recorded rather than stopping."""
    return flat_rate_benefit_run(spark, root, RECORD_GATE)


def payout_totals(spark: SparkSession, root: str) -> DataFrame:
    return pay.payout_totals(flat_payouts(spark, root), read_table(spark, root, "roster").select("period"))


def payouts_by_state(spark: SparkSession, root: str) -> DataFrame:
    return pay.payouts_by(flat_payouts(spark, root), ["period", "state"])


def payouts_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return pay.payouts_by(flat_payouts(spark, root), ["period", "company", "cost_center"], with_days=False)


def amount_bands(spark: SparkSession, root: str) -> DataFrame:
    return pay.amount_bands(flat_payouts(spark, root), periods=read_table(spark, root, "roster").select("period"))


def payout_digest(spark: SparkSession, root: str) -> DataFrame:
    return pay.payout_digest(flat_payouts(spark, root))


def split_ratio_audit(spark: SparkSession, root: str) -> DataFrame:
    return pay.split_ratio_audit(flat_payouts(spark, root))


def full_payouts(spark: SparkSession, root: str, policy: BenefitPolicy = DEFAULT_POLICY,
                 run_time: str | None = None) -> DataFrame:
    """Payout records of the full policy: repaired inputs, eligibility, business days and enrichment."""
    rates, days = _lookups(spark, root)
    ld = decision_columns(loaded(spark, root), ["full_name", "cost_center"])
    repaired, _ = apply_repairs(ld, rates, policy.vacation_cap, policy.default_rate, policy.exclusion_lists,
                                remove_lists=policy.remove_listed)
    dec = eligibility(repaired, rates, days, policy)
    cal = region_calendar(read_table(spark, root, "roster").select("period"), read_table(spark, root, "holidays"),
                          policy.anchor_day)
    spans = payable(dec).withColumns({"start": F.col("period_start"), "end": F.col("period_end")})
    dec = spans_business_days(spans, cal, "state")
    enrich = pay.payout_enrichment(repaired["roster"], repaired["new_hires"])
    return pay.price(dec, policy.employer_share, run_time, enrichment=enrich)


def payout_run(spark: SparkSession, root: str) -> DataFrame:
    """Priced payable rows of the full policy, with checks, ledger accounts and an audit trail."""
    return full_payouts(spark, root)


def payout_checks(spark: SparkSession, root: str) -> DataFrame:
    """The five checks of each full-policy payout as booleans, and whether it is valid."""
    p = full_payouts(spark, root)
    names = ("negative_days", "days_above_union", "zero_total_with_days", "split_mismatch", "non_positive_rate")
    return p.select("period", "employee_id", *[F.array_contains("failed_checks", n).alias(n) for n in names], "valid")


def monthly_benefit_run(spark: SparkSession, root: str, policy: BenefitPolicy = DEFAULT_POLICY) -> DataFrame:
    """The whole month for every period: gate, issues, repairs, eligibility, pricing and reports.

    Written under a fresh run folder: issues and their summary, the eligibility report,
    payouts partitioned by period, per-period totals, state breakdown and amount bands.
    Returns the per-period totals computed from the written payouts.
    """
    out = run_dir(spark, "monthly_benefit_run")
    check_gate(spark, root, out, policy)
    rates, days = _lookups(spark, root)
    ld = landed(spark, root, out)
    issues = q.all_issues(ld, rates, days)
    issues.write.mode("errorifexists").partitionBy("period").parquet(f"{out}/issues")
    written_issues = spark.read.parquet(f"{out}/issues")
    summary = q.issue_summary(written_issues)
    summary.write.mode("errorifexists").parquet(f"{out}/issue_summary")
    if policy.stop_on_critical and spark.read.parquet(f"{out}/issue_summary").filter("stop").limit(1).count():
        raise QualityGateError("critical issues found; run stopped")
    repaired, repair_counts = apply_repairs(ld, rates, policy.vacation_cap, policy.default_rate,
                                            policy.exclusion_lists, remove_lists=policy.remove_listed)
    repair_counts.write.mode("errorifexists").parquet(f"{out}/repairs")
    dec = eligibility(repaired, rates, days, policy)
    dec.write.mode("errorifexists").partitionBy("period").parquet(f"{out}/eligibility")
    dec = spark.read.parquet(f"{out}/eligibility")
    eligibility_report(dec).write.mode("errorifexists").parquet(f"{out}/eligibility_report")
    cal = region_calendar(read_table(spark, root, "roster").select("period"), read_table(spark, root, "holidays"),
                          policy.anchor_day)
    spans = payable(dec).withColumns({"start": F.col("period_start"), "end": F.col("period_end")})
    dec = spans_business_days(spans, cal, "state")
    enrich = pay.payout_enrichment(repaired["roster"], repaired["new_hires"])
    payouts = pay.price(dec, policy.employer_share, enrichment=enrich)
    payouts.write.mode("errorifexists").partitionBy("period").parquet(f"{out}/payouts")
    written = spark.read.parquet(f"{out}/payouts")
    pay.payout_report(written).write.mode("errorifexists").parquet(f"{out}/payout_report")
    periods = read_table(spark, root, "roster").select("period")
    pay.payouts_by(written, ["period", "state"]).write.mode("errorifexists").parquet(f"{out}/by_state")
    pay.amount_bands(written, periods=periods).write.mode("errorifexists").parquet(f"{out}/amount_bands")
    pay.payout_totals(written, periods).write.mode("errorifexists").parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def monthly_benefit_run_recorded(spark: SparkSession, root: str) -> DataFrame:
    """The full run with the quality gate computed first and recorded rather than stopping."""
    return monthly_benefit_run(spark, root, RECORD_GATE)


__all__ = [
    "quality_score", "table_profile", "flat_rate_benefit_run", "payout_totals", "payouts_by_state",
    "payouts_by_cost_center", "amount_bands", "payout_digest", "split_ratio_audit", "payout_run",
    "payout_checks", "monthly_benefit_run", "flat_rate_benefit_run_recorded", "monthly_benefit_run_recorded",
]


def benefit_cost_by_state(spark: SparkSession, root: str) -> DataFrame:
    """What the full-policy benefit costs per period and state: headcount, days, total and the two shares."""
    return pay.payouts_by(full_payouts(spark, root), ["period", "state"])


def decided_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Payouts of everyone found payable, with listed employees excluded by reason and no business days."""
    ld = loaded(spark, root, ("roster", "new_hires"))
    return pay.price(decisions(spark, root), enrichment=pay.payout_enrichment(ld["roster"], ld["new_hires"]))


def payout_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger postings of all payouts, written as their own table by period."""
    out = run_dir(spark, "payout_ledger")
    pay.payout_ledger(decided_payouts(spark, root)).write.partitionBy("period").parquet(f"{out}/postings")
    schema = "period string, employee_id long, account string, cost_center string, debit decimal(18,2), credit decimal(18,2)"
    written = spark.read.schema(schema).parquet(f"{out}/postings")
    return written.select("period", "employee_id", "account", "cost_center", "debit", "credit")


def paid_days_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many employees are paid for how many days in each period."""
    return pay.paid_days_distribution(pay.price(decisions(spark, root)))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Employees analysed, paid, excluded and invalid in each period, with the money totals."""
    rows = {name: with_typed(sheet, name) for name, sheet in sheets(spark, root, ("roster", "exclusion_rows")).items()}
    return pay.run_metrics(pay.price(decisions(spark, root)), rows["roster"], rows["exclusion_rows"])


def headcount_flow(spark: SparkSession, root: str) -> DataFrame:
    """Hires, leavers and roster size of each period, reconciled with the roster before."""
    # Rows without a readable key still show that their period exists.
    rows = {name: with_typed(sheet, name) for name, sheet in sheets(spark, root, ("roster", "new_hires", "leavers")).items()}
    return headcount.headcount_flow(rows["roster"], rows["new_hires"], rows["leavers"])
