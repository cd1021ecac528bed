"""Pricing and money aggregates of the benefit.

Money is ``decimal(18,2)``; a rate is rounded half-up to cents before it multiplies
days, and the employer share is rounded half-up with any remainder going to the
employee share, so the two shares always add up to the total to the cent.
Aggregates are global or grouped hash aggregations with partial (map-side)
combining, which keeps a hot company or cost centre from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.money import MONEY, cents, split_share
from sheetwise.operators.common import pick_row
from sheetwise.operators.eligibility import KEY, active_rows, executive_match, payable
from sheetwise.operators.repair import listed_keys
from sheetwise.policy import (
    AMOUNT_BANDS, EMPLOYEE_ACCOUNT, EMPLOYER_ACCOUNT, EXECUTIVE_KEYWORDS,
    FLAT_DEFAULT_TIER, FLAT_TIERS,
)


def flat_tier(union_text: Column, tiers=FLAT_TIERS, default=FLAT_DEFAULT_TIER) -> tuple[Column, Column, Column]:
    """(days, rate, state label) of the first tier whose code is a case-sensitive substring."""
    days, rate, state = F.lit(default[0]), F.lit(default[1]).cast(MONEY), F.lit(default[2])
    for code, d, r, s in reversed(tiers):
        hit = F.coalesce(union_text.contains(code), F.lit(False))
        days = F.when(hit, F.lit(d)).otherwise(days)
        rate = F.when(hit, F.lit(r).cast(MONEY)).otherwise(rate)
        state = F.when(hit, F.lit(s)).otherwise(state)
    return days, rate, state


def flat_rate_payouts(
    roster: DataFrame,
    exclusion_rows: DataFrame,
    keywords: Sequence[str] = EXECUTIVE_KEYWORDS,
    lists: Sequence[str] | None = None,
    employer_share: str = "0.80",
) -> DataFrame:
    """Simplified run: every non-executive, non-listed employee per period at a flat union tier.

    Returns period, employee_id, paid_days, daily_rate, total, employer, employee, and the
    tier state, company and cost centre of the row that gave the job title.
    """
    first = pick_row(active_rows(roster), KEY, ["job_title", "union_text", "company", "cost_center"])
    kept = first.filter(~executive_match(F.col("job_title"), keywords)).join(
        listed_keys(exclusion_rows, lists), KEY, "left_anti"
    )
    days, rate, state = flat_tier(F.col("union_text"))
    priced = kept.select(*KEY, days.cast("int").alias("paid_days"), rate.alias("daily_rate"), state.alias("state"),
                         "company", "cost_center")
    total = (F.col("paid_days").cast("decimal(10,0)") * F.col("daily_rate")).cast(MONEY)
    employer, employee = split_share(F.col("total"), employer_share)
    return priced.withColumn("total", total).withColumns({"employer": employer, "employee": employee}).select(
        *KEY, "paid_days", "daily_rate", "total", "employer", "employee", "state", "company", "cost_center"
    )


def payout_checks(payouts: DataFrame) -> DataFrame:
    """The five per-payout checks as a list of failed check names, and ``valid`` when none fired."""
    checks = F.array_compact(F.array(
        F.when(F.col("paid_days") < 0, F.lit("negative_days")),
        F.when(F.col("paid_days") > F.col("union_days"), F.lit("days_above_union")),
        F.when((F.col("total") == 0) & (F.col("paid_days") > 0), F.lit("zero_total_with_days")),
        F.when(F.abs(F.col("employer") + F.col("employee") - F.col("total")) > F.lit(0.01), F.lit("split_mismatch")),
        F.when(F.col("daily_rate") <= 0, F.lit("non_positive_rate")),
    ))
    return payouts.withColumn("failed_checks", checks).withColumn("valid", F.size("failed_checks") == 0)


def price(
    decisions: DataFrame,
    employer_share: str = "0.80",
    run_time: str | None = None,
    business: DataFrame | None = None,
    enrichment: DataFrame | None = None,
) -> DataFrame:
    """Payout records of payable decisions: cents, split, checks, ledger accounts and an audit trail.

    Business days come from ``business``, or from a column ``business_days`` of the decisions.
    """
    rows = payable(decisions)
    if business is not None:
        rows = rows.join(business, KEY, "left")
    elif "business_days" not in rows.columns:
        rows = rows.withColumn("business_days", F.lit(None).cast("int"))
    if enrichment is not None:
        rows = rows.join(enrichment, KEY, "left")
    else:
        rows = rows.withColumns({"hire_date": F.lit(None).cast("date"), "full_name": F.lit(None).cast("string"),
                                 "cost_center": F.lit("999999")})
    paid = F.greatest(F.lit(0), F.col("eligible_days"))
    rate = cents(F.col("daily_rate"))
    priced = rows.withColumns({"paid_days": paid.cast("int"), "daily_rate": rate})
    priced = priced.withColumn("total", (F.col("paid_days").cast("decimal(10,0)") * F.col("daily_rate")).cast(MONEY))
    employer, employee = split_share(F.col("total"), employer_share)
    priced = payout_checks(priced.withColumns({"employer": employer, "employee": employee}))
    hire_adj = F.when(F.col("hire_date") > F.col("period_start"),
                      F.least(F.datediff("hire_date", "period_start"), F.col("paid_days"))).otherwise(0)
    ts = F.lit(run_time).cast("timestamp") if run_time else F.current_timestamp()
    audit = F.struct(
        F.col("period_start").alias("start"), F.col("period_end").alias("end"),
        F.datediff("period_end", "period_start").alias("span_days"),
        F.col("factor").alias("factor"), F.col("business_days").alias("business_days"),
        hire_adj.cast("int").alias("hire_adjustment"), F.lit(0).alias("leave_adjustment"),
        F.lit(0).alias("termination_adjustment"),
    )
    return priced.select(
        *KEY, "full_name", "state", "status", "paid_days", "union_days", "vacation_days", "daily_rate",
        "total", "employer", "employee", F.lit(EMPLOYER_ACCOUNT).alias("employer_account"),
        F.lit(EMPLOYEE_ACCOUNT).alias("employee_account"), "cost_center", "hire_date", "valid",
        "failed_checks", "notes", audit.alias("audit"), ts.alias("run_time"),
    )


def payout_report(payouts: DataFrame) -> DataFrame:
    """Sixteen flat columns: lists joined by '; ', missing name and cost centre as empty strings."""
    return payouts.select(
        "employee_id", F.coalesce("full_name", F.lit("")).alias("name"), "state", "period", "paid_days",
        "union_days", "vacation_days", "daily_rate", "total", "employer", "employee",
        F.coalesce("cost_center", F.lit("")).alias("cost_center"), "valid",
        F.array_join("failed_checks", "; ").alias("failed_checks"), F.array_join("notes", "; ").alias("notes"),
        F.date_format("run_time", "yyyy-MM-dd HH:mm:ss").alias("run_time"),
    )


def payout_totals(payouts: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Per period: headcount, day and money sums, mean and exact median total (cents half-up), mean days.

    The median is taken over integer cents so it is exact; a period without payouts gives zeros.
    """
    cents_total = (F.col("total") * 100).cast("bigint")
    agg = payouts.groupBy("period").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("paid_days").cast("bigint").alias("paid_days"),
        F.sum("total").cast(MONEY).alias("total"),
        F.sum("employer").cast(MONEY).alias("employer"),
        F.sum("employee").cast(MONEY).alias("employee"),
        F.median(cents_total).alias("_median_cents"),
        F.avg("paid_days").alias("mean_days"),
    )
    if periods is not None:
        agg = periods.select("period").distinct().join(agg, "period", "left")
    zero = F.lit(0).cast(MONEY)
    return agg.select(
        "period",
        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
        F.coalesce("paid_days", F.lit(0)).cast("bigint").alias("paid_days"),
        F.coalesce("total", zero).alias("total"),
        F.coalesce("employer", zero).alias("employer"),
        F.coalesce("employee", zero).alias("employee"),
        F.coalesce(cents(F.col("total").cast("decimal(38,12)") / F.col("employees")), zero).alias("mean_total"),
        F.coalesce(cents(F.col("_median_cents").cast("decimal(38,10)") / 100), zero).alias("median_total"),
        F.coalesce("mean_days", F.lit(0.0)).alias("mean_days"),
    )


def payouts_by(payouts: DataFrame, keys: Sequence[str], with_days: bool = True) -> DataFrame:
    """Headcount, days and the three money sums per group."""
    aggs = [F.count(F.lit(1)).alias("employees")]
    if with_days:
        aggs.append(F.sum("paid_days").cast("bigint").alias("paid_days"))
    aggs += [F.sum(c).cast(MONEY).alias(c) for c in ("total", "employer", "employee")]
    return payouts.groupBy(*keys).agg(*aggs)


def amount_bands(payouts: DataFrame, bands=AMOUNT_BANDS, periods: DataFrame | None = None) -> DataFrame:
    """Payouts per period in fixed bands of total, the first band that holds; empty bands show 0."""
    label = None
    for name, edge in reversed(bands):
        cond = F.lit(True) if edge is None else (F.col("total") <= edge)
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
    counts = payouts.groupBy("period", label.alias("band")).agg(F.count(F.lit(1)).alias("payouts"))
    base = (periods if periods is not None else payouts).select("period").distinct()
    grid = base.select("period", F.explode(F.array(*[F.lit(n) for n, _ in bands])).alias("band"))
    return grid.join(counts, ["period", "band"], "left").select(
        "period", "band", F.coalesce("payouts", F.lit(0)).cast("bigint").alias("payouts")
    )


def payout_digest(payouts: DataFrame) -> DataFrame:
    """Per period over total as double: count, sum, mean, median, population deviation, extremes, quartiles."""
    t = F.col("total").cast("double")
    return payouts.groupBy("period").agg(
        F.count(t).alias("n"), F.sum(t).alias("sum"), F.avg(t).alias("mean"),
        F.percentile(t, 0.5).alias("median"), F.stddev_pop(t).alias("std_pop"),
        F.min(t).alias("min"), F.max(t).alias("max"),
        F.percentile(t, 0.25).alias("q1"), F.percentile(t, 0.75).alias("q3"),
    )


def split_ratio_audit(payouts: DataFrame, expected: float = 0.80, tolerance: float = 0.01) -> DataFrame:
    """Payouts with a positive total whose employer share departs from the expected ratio by more than the tolerance."""
    ratio = F.try_divide(F.col("employer").cast("double"), F.col("total").cast("double"))
    return payouts.filter(F.col("total") > 0).select(*KEY, ratio.alias("ratio")).filter(
        F.abs(F.col("ratio") - F.lit(expected)) > F.lit(tolerance)
    )


def payout_enrichment(roster: DataFrame, new_hires: DataFrame) -> DataFrame:
    """Hire date, name and cost centre per (period, employee_id) in the roster or the hires.

    Name and cost centre come from the last roster row when there is one (even if NULL),
    else from the last hire row; the placeholder cost centre is used only when neither exists.
    """
    last_roster = pick_row(active_rows(roster), KEY, ["full_name", "cost_center"], last=True).withColumn("_r", F.lit(True))
    last_hire = pick_row(active_rows(new_hires), KEY, ["hire_date", "full_name", "cost_center"], last=True)
    last_hire = last_hire.select(*KEY, "hire_date", F.col("full_name").alias("h_name"),
                                 F.col("cost_center").alias("h_cc"), F.lit(True).alias("_h"))
    both = last_roster.join(last_hire, KEY, "full_outer")
    from_roster = F.coalesce(F.col("_r"), F.lit(False))
    return both.select(
        *KEY, "hire_date",
        F.when(from_roster, F.col("full_name")).otherwise(F.col("h_name")).alias("full_name"),
        F.when(from_roster, F.col("cost_center")).when(F.col("_h"), F.col("h_cc"))
        .otherwise(F.lit("999999")).alias("cost_center"),
    )


def payout_ledger(payouts: DataFrame) -> DataFrame:
    """Two postings for each payout: the employer share as credit, the employee share as debit, even at 0.00."""
    zero = F.lit(0).cast(MONEY)
    postings = F.array(
        F.struct(F.col("employer_account").alias("account"), zero.alias("debit"), F.col("employer").alias("credit")),
        F.struct(F.col("employee_account").alias("account"), F.col("employee").alias("debit"), zero.alias("credit")))
    return payouts.select(*KEY, "cost_center", F.inline(postings)).select(*KEY, "account", "cost_center", "debit", "credit")


def paid_days_distribution(payouts: DataFrame) -> DataFrame:
    """Headcount per period and number of paid days."""
    return payouts.groupBy("period", F.col("paid_days").alias("days")).agg(F.count(F.lit(1)).alias("employees"))


def run_metrics(payouts: DataFrame, roster: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per roster period: employees analysed (on no list), eligible, excluded and invalid, and the money sums."""
    listed = active_rows(exclusions).select(*KEY).distinct()
    analysed = (active_rows(roster).select(*KEY).distinct().join(listed, KEY, "left_anti")
                .groupBy("period").agg(F.count(F.lit(1)).alias("analysed")))
    paid = payouts.groupBy("period").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if((F.col("paid_days") > F.col("union_days")) | (F.col("total") == 0)).alias("invalid"),
        *[F.sum(c).cast(MONEY).alias(c) for c in ("total", "employer", "employee")])
    known = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("analysed", "eligible", "invalid")}
    money = [F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in ("total", "employer", "employee")]
    return (roster.select("period").distinct().join(analysed, "period", "left").join(paid, "period", "left")
            .select("period", known["analysed"].alias("analysed"), known["eligible"].alias("eligible"),
                    (known["analysed"] - known["eligible"]).alias("excluded"), known["invalid"].alias("invalid"), *money))
