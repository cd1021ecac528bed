"""Recovery of roster rows without a usable id, against a plain search and the payroll over a mended roster."""

from __future__ import annotations

from decimal import Decimal

import duckdb
from sheetwise.operators.lost_keys import with_owners
from sheetwise.plans import benefit, recovery
from sheetwise.sources.landing import with_typed
from sheetwise.sources.tables import HR_TABLES, read_table


def totals(spark, root) -> dict[tuple, Decimal]:
    sums: dict[tuple, Decimal] = {}
    for r in benefit.payout_ledger(spark, root).collect():
        sums[r["period"], r["employee_id"]] = sums.get((r["period"], r["employee_id"]), Decimal(0)) + r["debit"] + r["credit"]
    return sums


def owners(rows) -> dict[tuple, int]:
    """Owner of each lost row that has one, by (source_file, source_row)."""
    def who(r):
        return (r["full_name"] or "").strip().upper(), r["company"].strip().upper()

    ids: dict[tuple, set] = {}
    present = set()
    for r in rows:
        if (r["employee_id"] or 0) > 0:
            ids.setdefault(who(r), set()).add(r["employee_id"])
            present.add((r["period"], r["employee_id"]))
    found = {}
    for r in rows:
        fits = ids.get(who(r), set()) if who(r)[0] else set()
        if (r["employee_id"] or 0) <= 0 and len(fits) == 1 and (r["period"], *fits) not in present:
            found[r["source_file"], r["source_row"]] = next(iter(fits))
    return found


def check_folder(spark, root, mended_root) -> int:
    """Compare the job with the payroll over a copy of the folder whose lost rows carry their owner's id."""
    rows = with_typed(read_table(spark, root, "roster"), "roster").collect()
    expected = owners(rows)
    mended = spark.createDataFrame([(f, n, str(e)) for (f, n), e in expected.items()], "source_file string, source_row long, owner string")
    mended.coalesce(1).write.parquet(f"{mended_root}/owners")
    for name in HR_TABLES:
        query = f"SELECT * FROM '{root}/{name}.parquet'"
        if name == "roster":
            query = f"""SELECT r.* REPLACE (coalesce(o.owner, r.matricula) AS matricula) FROM ({query}) r
                        LEFT JOIN '{mended_root}/owners/*.parquet' o USING (source_file, source_row)"""
        with duckdb.connect() as con:
            con.sql("SET TimeZone = 'UTC'")
            con.sql(query).write_parquet(f"{mended_root}/{name}.parquet")
    before, after = totals(spark, root), totals(spark, str(mended_root))
    counts: dict[tuple, int] = {}
    periods = {(r["source_file"], r["source_row"]): r["period"] for r in rows}
    for row, owner in expected.items():
        counts[periods[row], owner] = counts.get((periods[row], owner), 0) + 1
    found = {(r["period"], r["employee_id"]): (r["lost_rows"], r["total"]) for r in recovery.lost_key_recovery(spark, root).collect()}
    assert found == {key: (n, after.get(key, Decimal(0))) for key, n in counts.items()}
    assert before | {key: total for key, (_, total) in found.items() if total} == {k: v for k, v in after.items() if v or k in before}
    return len(found)


def test_recovered_benefit_is_that_of_a_mended_roster(spark, tiny, odd, tmp_path):
    (tmp_path / "tiny").mkdir()
    (tmp_path / "odd").mkdir()
    assert check_folder(spark, tiny, tmp_path / "tiny") + check_folder(spark, odd, tmp_path / "odd") > 0


def test_reasons_for_no_owner(spark):
    # Made-up roster rows: (period, id, name, company).
    rows = [("01", 1, "Ana", "A"), ("02", None, " ana ", "a "), ("01", 0, "Ana", "A"), ("02", -3, "Aná", "A"), ("02", None, " ", "A"),
            ("02", None, None, "A"), ("01", 4, "Bo", "A"), ("01", 5, "Bo", "A"), ("02", None, "Bo", "A"), ("02", None, "Ana", "B")]
    roster = spark.createDataFrame([(*r, "file", n) for n, r in enumerate([*rows])],
                                   "period string, employee_id long, full_name string, company string, source_file string, source_row int")
    found = {r["source_row"]: (r["owner"], r["reason"]) for r in with_owners(roster.unionAll(roster)).collect()}
    assert found == {1: (1, None), 2: (None, "present"), 3: (None, "unknown"), 4: (None, "no name"), 5: (None, "no name"),
                     8: (None, "ambiguous"), 9: (None, "unknown")}
    assert with_owners(roster.limit(0)).count() == 0
