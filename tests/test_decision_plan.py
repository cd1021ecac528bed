"""The eligibility decision reads each sheet once."""

from __future__ import annotations

from datetime import date, datetime

from sheetwise.operators.eligibility import decision_columns, eligibility
from sheetwise.operators.repair import apply_repairs

ORDER = "period string, employee_id long, loaded_at timestamp, source_row int, source_file string, "


def test_each_sheet_is_read_once(spark):
    # Made-up employees: an executive on two rows, a listed one and one without a known union.
    about = [("2025-05", i, datetime(2025, 5, 2), row, "made-up.xlsx") for row, i in enumerate((1, 1, 2, 3))]
    columns = {
        "roster": ("job_title string, union_text string, full_name string", [("DIRETOR", "x", "A"), ("ANALISTA", "x", "B"), ("ANALISTA", "x", "C"), ("ANALISTA", "x", "D")]),
        "vacation_rows": ("vacation_days int", [(3,)] * 4),
        "leavers": ("termination_date date, notice string", [(date(2025, 5, 20), "OK")] * 4),
        "new_hires": ("hire_date date", [(date(2025, 4, 20),)] * 4),
        "exclusion_rows": ("list_name string", [("intern",)]),
    }
    loaded = {}
    for name, (schema, cells) in columns.items():
        keys = about[2:3] if name == "exclusion_rows" else about
        loaded[name] = spark.createDataFrame([k + c for k, c in zip(keys, cells, strict=True)], ORDER + schema)
    rates = spark.createDataFrame([], "source_file string, source_row int, loaded_at timestamp, state_text string, daily_rate string")
    days = spark.createDataFrame([], "period string, source_row int, union_text string, working_days string")
    repaired, _ = apply_repairs(decision_columns(loaded), None, remove_lists=False)
    decided = eligibility(repaired, rates, days)
    assert {r["employee_id"]: r["reason"] for r in decided.collect()} == {1: "executive", 2: "intern", 3: "no_union"}
    leaves = [line for line in decided._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line]
    for column in ("job_title", "vacation_days", "termination_date", "hire_date", "list_name"):
        assert sum(column in line for line in leaves) == 1
