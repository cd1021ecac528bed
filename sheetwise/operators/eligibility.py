"""Eligibility rules of the monthly benefit, per (period, employee_id).

Each rule is a projection or a keyed aggregation; the decision is one plan that
joins every side on (period, employee_id), so Spark reuses a single hash
partitioning across the joins. Union dimensions are broadcast: they hold a few
rows per period whatever the roster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.money import MONEY
from sheetwise.operators.common import FILE_ORDER, first_code, pick_row, worked_out
from sheetwise.operators.terms import code_working_days, daily_rate_table
from sheetwise.policy import DEFAULT_POLICY, EXCLUSION_LISTS, EXECUTIVE_KEYWORDS, UNION_CODES, BenefitPolicy
from sheetwise.functions.text import normalize_union

KEY = ["period", "employee_id"]
STATUSES = ("eligible", "prorated", "excluded")


def period_window(period: Column, anchor_day: int = 15) -> tuple[Column, Column]:
    """(start, end) of a pay period: the anchor day of the previous month up to the anchor day of this one."""
    month = F.concat(period, F.lit("-01")).try_cast("date")
    end = F.date_add(month, anchor_day - 1)
    return F.add_months(end, -1), end


def with_window(df: DataFrame, anchor_day: int = 15) -> DataFrame:
    start, end = period_window(F.col("period"), anchor_day)
    return df.withColumns({"period_start": start, "period_end": end})


def pay_period_windows(roster: DataFrame, anchor_day: int = 15) -> DataFrame:
    """One row per distinct period: window start, exclusive end and calendar days."""
    out = with_window(roster.select("period").distinct(), anchor_day)
    return out.select("period", "period_start", "period_end",
                      F.datediff("period_end", "period_start").alias("calendar_days"))


def executive_match(title: Column, keywords: Sequence[str] = EXECUTIVE_KEYWORDS, match: str = "substring") -> Column:
    """True when the upper-cased title contains a keyword (``match='word'`` needs whole words); NULL is false."""
    up = F.upper(title)
    if match == "word":
        import re

        pattern = r"(?<![A-Z0-9])(" + "|".join(re.escape(k) for k in keywords) + r")(?![A-Z0-9])"
        hit = up.rlike(pattern)
    else:
        hit = None
        for k in keywords:
            h = up.contains(k)
            hit = h if hit is None else (hit | h)
    return F.coalesce(hit, F.lit(False))


def active_rows(roster: DataFrame) -> DataFrame:
    """Roster rows with a positive employee id."""
    return roster.filter(F.col("employee_id") > 0)


def first_roster(roster: DataFrame, columns: Sequence[str] = ("job_title", "union_text")) -> DataFrame:
    """The first roster row per (period, employee_id) in file order."""
    return pick_row(active_rows(roster), KEY, list(columns))


def executive_flag(roster: DataFrame, keywords: Sequence[str] = EXECUTIVE_KEYWORDS, match: str = "substring") -> DataFrame:
    first = first_roster(roster, ["job_title"])
    return first.select(*KEY, "job_title", executive_match(F.col("job_title"), keywords, match).alias("executive"))


def exclusion_reason(exclusion_rows: DataFrame, priority: Sequence[str] = EXCLUSION_LISTS) -> DataFrame:
    """Per listed (period, employee_id): the highest-priority list and the number of distinct lists."""
    rank = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("list_name"))
    rows = active_rows(exclusion_rows).filter(F.col("list_name").isin(list(priority)))
    agg = rows.groupBy(*KEY).agg(F.min(rank).alias("_rank"), F.count_distinct("list_name").alias("lists"))
    names = F.array(*[F.lit(p) for p in priority])
    return agg.select(*KEY, F.element_at(names, F.col("_rank").cast("int")).alias("reason"),
                      F.col("lists").cast("int").alias("lists"))


def termination_cutoff(leavers: DataFrame, cutoff_day: int = 15) -> DataFrame:
    """First termination row per key: 'excluded' (day <= cutoff and notice OK), 'prorate' or 'none' (undated)."""
    first = pick_row(active_rows(leavers), KEY, ["termination_date", "notice"])
    d = F.col("termination_date")
    outcome = (F.when(d.isNull(), "none")
               .when((F.dayofmonth(d) <= cutoff_day) & (F.col("notice") == "OK"), "excluded")
               .otherwise("prorate"))
    return first.select(*KEY, "termination_date", "notice", outcome.alias("outcome"))


def union_terms(
    roster: DataFrame, union_rates: DataFrame, union_days: DataFrame,
    codes: Sequence[tuple[str, str]] = UNION_CODES, default_rate: str = "35.00",
) -> DataFrame:
    """Code, state, daily rate and working days of each employee's union; ``no_union`` when any is missing."""
    terms = with_union_terms(first_roster(roster, ["union_text"]), union_rates, union_days, codes, default_rate)
    return terms.select(*KEY, "code", "state", "daily_rate", "union_days", "no_union")


def with_union_terms(
    first: DataFrame, union_rates: DataFrame, union_days: DataFrame,
    codes: Sequence[tuple[str, str]] = UNION_CODES, default_rate: str = "35.00",
) -> DataFrame:
    """Rows with a ``union_text``, and the terms of that union beside them."""
    code, state = first_code(F.col("_union"), codes)
    named = worked_out(first, {"_union": normalize_union("union_text")})
    coded = worked_out(named, {"code": code, "state": state})
    rates = F.broadcast(daily_rate_table(union_rates, default_rate).select("state", "daily_rate"))
    days = F.broadcast(code_working_days(union_days, codes).withColumnRenamed("working_days", "union_days"))
    joined = coded.join(rates, "state", "left").join(days, ["period", "code"], "left")
    missing = F.col("code").isNull() | F.col("daily_rate").isNull() | F.col("union_days").isNull()
    return joined.select(
        *first.columns, "code",
        F.when(~missing, F.col("state")).alias("state"),
        F.when(~missing, F.col("daily_rate")).cast(MONEY).alias("daily_rate"),
        F.when(~missing, F.col("union_days")).cast("int").alias("union_days"),
        missing.alias("no_union"),
    )


def eligible_span(roster: DataFrame, new_hires: DataFrame, leavers: DataFrame, anchor_day: int = 15) -> DataFrame:
    """Pay window clipped by a strictly later hire date and a strictly earlier termination date."""
    keys = active_rows(roster).select(*KEY).distinct()
    hires = pick_row(active_rows(new_hires), KEY, ["hire_date"])
    terms = pick_row(active_rows(leavers), KEY, ["termination_date"])
    df = with_window(keys.join(hires, KEY, "left").join(terms, KEY, "left"), anchor_day)
    return df.select(*KEY, *[column.alias(name) for name, column in span_columns().items()])


def span_columns() -> dict[str, Column]:
    """``start``, ``end``, ``span`` and ``prorated`` from the pay window, the hire and the termination date of a row."""
    later_hire = F.coalesce(F.col("hire_date") > F.col("period_start"), F.lit(False))
    earlier_term = F.coalesce(F.col("termination_date") < F.col("period_end"), F.lit(False))
    start = F.when(later_hire, F.col("hire_date")).otherwise(F.col("period_start"))
    end = F.when(earlier_term, F.col("termination_date")).otherwise(F.col("period_end"))
    return {"start": start, "end": end, "span": F.datediff(end, start), "prorated": later_hire | earlier_term}


def scale(value: Column, span: Column, basis: float = 30.0) -> Column:
    """trunc(value * (span / basis)) in double arithmetic, truncating toward zero."""
    return (value.cast("double") * (span.cast("double") / F.lit(float(basis)))).cast("int")


def vacation_totals(vacations: DataFrame) -> DataFrame:
    """Vacation days per (period, employee_id) summed before any join."""
    return active_rows(vacations).groupBy(*KEY).agg(F.sum("vacation_days").cast("int").alias("vacation_sum"))


def day_columns(union_days: Column, vacation: Column, span: Column, prorated: Column, basis: float = 30.0):
    """(vacation days, eligible days) after proration of both."""
    v = F.when(prorated, scale(vacation, span, basis)).otherwise(vacation)
    days = F.greatest(F.lit(0), union_days - v)
    return v, F.when(prorated, scale(days, span, basis)).otherwise(days)


def prorated_days(
    terms: DataFrame, span: DataFrame, vacations: DataFrame, basis: float = 30.0
) -> DataFrame:
    """Eligible days from union days, vacation and the clipped span (inputs already repaired)."""
    df = (terms.filter(F.col("union_days").isNotNull()).select(*KEY, "union_days")
          .join(span.select(*KEY, "span", "prorated"), KEY)
          .join(vacation_totals(vacations), KEY, "left"))
    v, days = day_columns(F.col("union_days"), F.coalesce("vacation_sum", F.lit(0)), F.col("span"),
                          F.col("prorated"), basis)
    return df.select(*KEY, "union_days", v.alias("vacation_days"), days.alias("days"))


#: What the decision needs of each sheet, besides the key and the file order.
DECISION_COLUMNS: dict[str, tuple[str, ...]] = {
    "roster": ("job_title", "union_text"), "vacation_rows": ("vacation_days",), "leavers": ("termination_date", "notice"),
    "new_hires": ("hire_date",), "exclusion_rows": ("list_name",),
}


def decision_columns(loaded: dict[str, DataFrame], more: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The loaded sheets without columns that no decision needs; ``more`` columns stay where a sheet has them.

    Repairs keep whole rows, so each column left here would travel with them.
    """
    return {name: sheet.select(*KEY, *FILE_ORDER, *DECISION_COLUMNS[name], *[c for c in more if c in sheet.columns])
            for name, sheet in loaded.items()}


def eligibility(
    tables: dict[str, DataFrame],
    union_rates: DataFrame,
    union_days: DataFrame,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """One decision per (period, employee_id) of the roster.

    Precedence: executive title, exclusion list, termination cutoff, unusable union.
    Excluded rows carry zero days and rate, an empty state and the full window. Other
    rows are prorated or eligible, and excluded without reason when zero days remain.
    Every sheet is read and reduced to one row per key once; all rules look at those rows.
    """
    roster = tables["roster"]
    first = first_roster(roster, ["job_title", "union_text"])
    terms = with_union_terms(first, union_rates, union_days, policy.union_codes, policy.default_rate)
    # A row without a period has no terms.
    df = terms.select(*KEY, executive_match(F.col("job_title"), policy.executive_keywords, policy.executive_match).alias("executive"),
                      *[F.when(F.col("period").isNotNull(), F.col(c)).alias(c) for c in ("state", "daily_rate", "union_days", "no_union")])
    if "exclusion_rows" in tables:
        df = df.join(exclusion_reason(tables["exclusion_rows"], policy.exclusion_lists)
                     .select(*KEY, F.col("reason").alias("list_reason")), KEY, "left")
    else:
        df = df.withColumn("list_reason", F.lit(None).cast("string"))
    empty = roster.sparkSession.createDataFrame([], "period string, employee_id bigint, termination_date date, notice string, hire_date date")
    leavers = tables.get("leavers", empty.select(*KEY, "termination_date", "notice", F.lit(0).alias("source_row"),
                                                 F.lit(None).cast("timestamp").alias("loaded_at"),
                                                 F.lit(None).cast("string").alias("source_file")))
    hires = tables.get("new_hires", empty.select(*KEY, "hire_date", F.lit(0).alias("source_row"),
                                                 F.lit(None).cast("timestamp").alias("loaded_at"),
                                                 F.lit(None).cast("string").alias("source_file")))
    vacations = tables.get("vacation_rows", empty.select(*KEY, F.lit(0).alias("vacation_days")))
    cut = termination_cutoff(leavers, policy.cutoff_day).select(*KEY, "termination_date", "outcome")
    hired = pick_row(active_rows(hires), KEY, ["hire_date"])
    df = df.join(cut, KEY, "left").join(hired, KEY, "left").join(vacation_totals(vacations), KEY, "left")
    df = with_window(df, policy.anchor_day)
    df = worked_out(df, {name: F.when(F.col("period").isNotNull(), column) for name, column in span_columns().items()})
    reason = (F.when(F.col("executive"), "executive")
              .when(F.col("list_reason").isNotNull(), F.col("list_reason"))
              .when(F.col("outcome") == "excluded", "terminated")
              .when(F.col("no_union"), "no_union"))
    vac, days = day_columns(F.col("union_days"), F.coalesce("vacation_sum", F.lit(0)), F.col("span"),
                            F.col("prorated"), policy.proration_basis)
    factor = F.col("span").cast("double") / F.lit(policy.proration_basis)
    df = worked_out(df, {"_reason": reason, "_vac": vac, "_days": days, "_factor": factor})
    excluded = F.col("_reason").isNotNull()
    status = (F.when(excluded | (F.col("_days") == 0), "excluded")
              .when(F.col("prorated"), "prorated").otherwise("eligible"))
    reason_note = (F.when(F.col("_reason") == "executive", "executive job title")
                   .when(F.col("_reason") == "terminated", "terminated by the cutoff day with notice")
                   .when(F.col("_reason") == "no_union", "no usable union terms")
                   .when(excluded, F.concat(F.lit("on the "), F.col("_reason"), F.lit(" list"))))
    notes = F.when(excluded, F.array(reason_note)).otherwise(F.array_compact(F.array(
        F.when(F.col("prorated"), F.format_string("proration factor %.2f applied", F.col("_factor"))),
        F.when(F.col("_vac") > 0, F.format_string("%d vacation days deducted", F.col("_vac"))),
        F.when(F.col("outcome") == "prorate", F.lit("terminated after the cutoff day; kept in the run")),
        F.when(F.col("_days") == 0, F.lit("zero eligible days after the rules")),
    )))
    return df.select(
        *KEY,
        status.alias("status"),
        F.col("_reason").alias("reason"),
        F.when(excluded, 0).otherwise(F.col("_days")).cast("int").alias("eligible_days"),
        F.when(excluded, 0).otherwise(F.col("union_days")).cast("int").alias("union_days"),
        F.when(excluded, 0).otherwise(F.col("_vac")).cast("int").alias("vacation_days"),
        F.when(excluded, F.lit(0).cast(MONEY)).otherwise(F.col("daily_rate")).cast(MONEY).alias("daily_rate"),
        F.when(excluded, F.lit("")).otherwise(F.col("state")).alias("state"),
        F.when(excluded, F.col("period_start")).otherwise(F.col("start")).alias("period_start"),
        F.when(excluded, F.col("period_end")).otherwise(F.col("end")).alias("period_end"),
        F.when(excluded, F.lit(False)).otherwise(F.col("prorated")).alias("prorated"),
        F.when(excluded, F.lit(1.0)).otherwise(F.when(F.col("prorated"), F.col("_factor")).otherwise(1.0)).alias("factor"),
        notes.alias("notes"),
    )


def payable(decisions: DataFrame) -> DataFrame:
    """Eligible and prorated rows with more than zero days."""
    return decisions.filter(F.col("status").isin("eligible", "prorated") & (F.col("eligible_days") > 0))


def eligibility_counts(decisions: DataFrame) -> DataFrame:
    """Employees per period, status and reason (zero-day exclusions under a NULL reason)."""
    return decisions.groupBy("period", "status", "reason").agg(F.count(F.lit(1)).alias("employees"))


def eligibility_report(decisions: DataFrame) -> DataFrame:
    """Flat report: ISO dates, empty string for no reason, notes joined by ' | '."""
    return decisions.select(
        "period", "employee_id", "status", F.coalesce("reason", F.lit("")).alias("reason"),
        "eligible_days", "union_days", "vacation_days", "daily_rate", "state",
        F.date_format("period_start", "yyyy-MM-dd").alias("period_start"),
        F.date_format("period_end", "yyyy-MM-dd").alias("period_end"),
        F.array_join("notes", " | ").alias("notes"),
    )
