"""Ledger, run counters and headcount against direct computation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from sheetwise.operators.headcount import headcount_flow
from sheetwise.plans import benefit, hr


def keyed(frame, *columns):
    return {(r["period"], r["employee_id"]): tuple(r[c] for c in columns) for r in frame.collect()}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_books_follow_from_the_single_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    terms = keyed(hr.union_terms(spark, root), "no_union", "daily_rate", "union_days")
    executives = keyed(hr.executive_flag(spark, root).filter("executive"))
    listed = keyed(hr.exclusion_reason(spark, root))
    gone = keyed(hr.termination_cutoff(spark, root).filter("outcome = 'excluded'"))
    days = keyed(hr.prorated_days(spark, root), "days")
    centers = keyed(hr.payout_enrichment(spark, root), "cost_center")
    cent, expected, spread, money = Decimal("0.01"), set(), {}, {}
    for key, (no_union, rate, union_days) in terms.items():
        paid = days.get(key, (0,))[0]
        if no_union or key in executives or key in listed or key in gone or not paid or paid <= 0:
            continue
        total = (paid * Decimal(str(rate))).quantize(cent, ROUND_HALF_UP)
        employee = total - (total * Decimal("0.8")).quantize(cent, ROUND_HALF_UP)
        expected.add((*key, "2.1.01.003", *centers[key], Decimal("0.00"), total - employee))
        expected.add((*key, "1.2.01.015", *centers[key], employee, Decimal("0.00")))
        spread[key[0], paid] = spread.get((key[0], paid), 0) + 1
        count, invalid, whole = money.get(key[0], (0, 0, 0))
        money[key[0]] = (count + 1, invalid + (paid > union_days or total == 0), whole + total)
    assert expected
    rows = [tuple(r) for r in benefit.payout_ledger(spark, root).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert {(r[0], r[1]): r[2] for r in benefit.paid_days_distribution(spark, root).collect()} == spread
    metrics = benefit.run_metrics(spark, root).collect()
    assert {r["period"]: (r["eligible"], r["invalid"], r["total"]) for r in metrics if r["eligible"]} == money
    analysed = {}
    for period, employee in terms.keys() - listed.keys():
        analysed.setdefault(period, set()).add(employee)
    assert all(r["analysed"] == len(analysed.get(r["period"], ())) for r in metrics)
    assert all(r["excluded"] == r["analysed"] - r["eligible"] and r["employer"] + r["employee"] == r["total"] for r in metrics)


def test_headcount_flow_of_three_months(spark):
    def sheet(*rows):
        return spark.createDataFrame(rows, "period string, employee_id long")

    roster = sheet(("2025-01", 1), ("2025-01", 2), ("2025-01", 2), ("2025-01", 3), ("2025-02", 1), ("2025-02", 4),
                   ("2025-02", 5), ("2025-02", None))
    flow = headcount_flow(roster, sheet(("2025-02", 4), ("2025-03", 0)), sheet(("2025-01", 2)))
    assert [tuple(r) for r in flow.orderBy("period").collect()] == [
        ("2025-01", 0, 1, -1, 3, None, None, None, None),
        ("2025-02", 1, 0, 1, 3, 2, 2, 1, 1),
        ("2025-03", 0, 0, 0, 0, 0, 3, 0, 3),
    ]
