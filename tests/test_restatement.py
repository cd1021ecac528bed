"""Late and restated sheets: jobs against the plain payout run over folders corrected by DuckDB."""

from __future__ import annotations

from decimal import Decimal

import duckdb
from sheetwise.operators.restatement import employee_spells
from sheetwise.plans import benefit, restatement
from sheetwise.sources.period_store import PeriodStore
from sheetwise.sources.tables import HR_TABLES, SHEET_TABLES, read_tables

CORRECTED = """SELECT * FROM old WHERE source_file NOT IN (SELECT regexp_replace(source_file, '_v2[.]xlsx$', '.xlsx') FROM new)
               UNION ALL SELECT * FROM new"""
IN_TIME = "SELECT * FROM old WHERE loaded_at < CAST(period || '-25' AS TIMESTAMP)"


def changed_folder(root, out, query: str) -> str:
    """A copy of the sheets under ``root`` after ``query``, which sees a table as old and its restatement as new."""
    for name in HR_TABLES:
        with duckdb.connect() as con:
            con.sql("SET TimeZone = 'UTC'")
            con.sql(f"CREATE VIEW old AS SELECT * FROM '{root}/{name}.parquet'")
            if name in SHEET_TABLES:
                con.sql(f"CREATE VIEW new AS SELECT * FROM '{root}/{name}_v2.parquet'")
            con.sql(query if name in SHEET_TABLES else "FROM old").write_parquet(f"{out}/{name}.parquet")
    return str(out)


def payouts(spark, root) -> dict[tuple, tuple]:
    """Total and shares of each payout, from the ledger."""
    shares: dict[tuple, dict] = {}
    for r in benefit.payout_ledger(spark, root).collect():
        shares.setdefault((r["period"], r["employee_id"]), {})[r["account"]] = r["debit"] + r["credit"]
    return {key: (sum(s.values()), s["2.1.01.003"], s["1.2.01.015"]) for key, s in shares.items()}


def test_restated_periods_are_run_again(spark, odd, tmp_path):
    old, new = payouts(spark, odd), payouts(spark, changed_folder(odd, tmp_path, CORRECTED))
    with duckdb.connect() as con:
        touched = {p for t in SHEET_TABLES for (p,) in con.sql(f"SELECT DISTINCT period FROM '{odd}/{t}_v2.parquet'").fetchall()}
    stored = {(r["period"], r["employee_id"]): r for r in restatement.restated_payout_run(spark, odd).collect()}
    expected = {k: v for k, v in old.items() if k[0] not in touched} | {k: v for k, v in new.items() if k[0] in touched}
    assert {k: (r["total"], r["employer"], r["employee"]) for k, r in stored.items()} == expected
    assert all(r["run"] == 1 + (k[0] in touched) and r["days"] * r["daily_rate"] == r["total"] for k, r in stored.items())

    diff = {r["period"]: r for r in restatement.restatement_diff(spark, odd).collect()}
    assert set(diff) == touched
    for period, r in diff.items():
        before, after = ({k: v[0] for k, v in version.items() if k[0] == period} for version in (old, new))
        assert (r["payouts_removed"], r["payouts_added"]) == (len(before.keys() - after.keys()), len(after.keys() - before.keys()))
        assert r["payouts_changed"] >= sum(before[k] != after[k] for k in before.keys() & after.keys())
        assert (r["total_before"], r["total_after"]) == (sum(before.values()), sum(after.values()))
    removed, added = 0, 0
    for table in SHEET_TABLES:
        with duckdb.connect() as con:
            file = "regexp_replace(source_file, '_v2[.]xlsx$', '.xlsx') AS file"
            new_rows = f"SELECT {file}, * EXCLUDE (source_file, source_row, loaded_at) FROM '{odd}/{table}_v2.parquet'"
            old_rows = f"""SELECT source_file AS file, * EXCLUDE (source_file, source_row, loaded_at) FROM '{odd}/{table}.parquet'
                           WHERE source_file IN (SELECT file FROM ({new_rows}))"""
            removed += con.sql(f"SELECT count(*) FROM ({old_rows} EXCEPT {new_rows})").fetchall()[0][0]
            added += con.sql(f"SELECT count(*) FROM ({new_rows} EXCEPT {old_rows})").fetchall()[0][0]
    assert (sum(r["rows_removed"] for r in diff.values()), sum(r["rows_added"] for r in diff.values())) == (removed, added)


def test_a_second_rerun_changes_nothing(spark, tiny, tmp_path):
    store = PeriodStore(spark, f"{tmp_path}/store", restatement.PAYOUT_COLUMNS)
    sheets = read_tables(spark, tiny, SHEET_TABLES)
    periods = restatement.update_payouts(spark, tiny, sheets, store)
    before = store.read().collect()
    assert len(periods) == 12 and restatement.update_payouts(spark, tiny, sheets, store) == []
    assert sorted(store.read().collect()) == sorted(before)
    # A period that loses its roster keeps no payout, and only that period is run again.
    sheets["roster"] = sheets["roster"].filter(f"period != '{periods[3]}'")
    assert restatement.update_payouts(spark, tiny, sheets, store) == [periods[3]]
    assert sorted(store.read().collect()) == sorted(r for r in before if r["period"] != periods[3])


def test_late_rows_are_paid_afterwards(spark, odd, tmp_path):
    paid, due = payouts(spark, changed_folder(odd, tmp_path, IN_TIME)), payouts(spark, odd)
    totals = {key: (paid.get(key, (Decimal(0),))[0], due.get(key, (Decimal(0),))[0]) for key in paid.keys() | due.keys()}
    found = restatement.late_delivery_adjustments(spark, odd).collect()
    assert {(r["period"], r["employee_id"]): (r["paid"], r["due"]) for r in found} == {k: v for k, v in totals.items() if v[0] != v[1]}
    assert found and all(r["adjustment"] == r["due"] - r["paid"] for r in found)


def test_costs_are_explained_to_the_cent(spark, tiny):
    costs: dict[str, dict] = {}
    for (period, employee), (total, *_) in payouts(spark, tiny).items():
        costs.setdefault(period, {})[employee] = total
    rows = restatement.cost_bridge(spark, tiny).orderBy("period").collect()
    before: dict = {}
    for r in rows:
        now = costs.get(r["period"], {})
        assert (r["previous_total"], r["total"]) == (sum(before.values()), sum(now.values()))
        assert (r["joined"], r["gone"]) == (sum(now[e] for e in now.keys() - before.keys()), sum(before[e] for e in before.keys() - now.keys()))
        assert r["total"] == r["previous_total"] + r["joined"] - r["gone"] + r["days_effect"] + r["rate_effect"]
        before = now
    assert len(rows) == 12


def test_spells_of_an_employee(spark):
    # Made-up roster: a change and back, a month's gap, blank and null cells, a second row of one month.
    rows = [(1, "01", "A"), (1, "02", "A "), (1, "03", "B"), (1, "04", "A"), (2, "01", None), (2, "02", " "), (2, "04", None), (0, "03", "A")]
    roster = spark.createDataFrame([(e, p, c, "job", "union", "cc", i, "f") for i, (e, p, c) in enumerate([*rows, (1, "01", "late")])],
                                   "employee_id long, period string, company string, job_title string, union_text string, "
                                   "cost_center string, source_row int, source_file string").selectExpr("*", "timestamp'2025-01-01' loaded_at")
    found = employee_spells(roster, roster).orderBy("employee_id", "valid_from").collect()
    assert [tuple(r)[:5] for r in found] == [
        (1, "01", "02", 2, "A"), (1, "03", "03", 1, "B"), (1, "04", "04", 1, "A"), (2, "01", "02", 2, None), (2, "04", "04", 1, None)]

