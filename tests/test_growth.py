"""What a task has to sort must not grow with the sheets."""

from __future__ import annotations

import re

import pytest

from sheetwise.operators.common import pick_row
from sheetwise.operators.repair import keep_first
from sheetwise.plans import hr


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("last", [False, True])
def test_rows_are_dealt_out_by_key_before_they_are_sorted(spark, last):
    rows = [("2024-01", i % 50, i, f"row {i}") for i in range(200)]
    df = spark.createDataFrame(rows, "period string, employee_id long, source_row long, name string")
    picked = pick_row(df, ["period", "employee_id"], ["name"], order=["source_row"], last=last)
    first = keep_first(df, order=["source_row"])
    for plan in (plan_of(picked), plan_of(first)):
        assert "Sort" not in plan[plan.index("Exchange"):]
    assert {(r["employee_id"], r["name"]) for r in picked.collect()} == {(i, f"row {i + 150 * last}") for i in range(50)}
    assert {tuple(r) for r in first.collect()} == set(rows[:50])


def test_rows_that_lie_by_key_are_not_dealt_out_again(spark):
    df = spark.createDataFrame([("2024-01", i, i) for i in range(100)], "period string, employee_id long, source_row long")
    again = pick_row(keep_first(df, order=["source_row"]), ["period", "employee_id"], ["source_row"], order=["source_row"])
    assert len(re.findall(r"Exchange hashpartitioning", plan_of(again))) == 1


def test_landed_sheets_are_written_without_sorting_them(spark, tiny, tmp_path):
    sheet = hr.landed(spark, tiny, str(tmp_path), ["leavers"])["leavers"]
    assert not list((tmp_path / "sheets" / "leavers").glob("period=*"))
    expected = hr.loaded(spark, tiny, ["leavers"])["leavers"]
    assert sheet.schema.names == expected.schema.names
    assert sheet.exceptAll(expected).isEmpty() and expected.exceptAll(sheet).isEmpty()
