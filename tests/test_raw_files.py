"""Raw sheets with odd headers, and CSV files with damaged rows; all contents are made up for the tests."""

from __future__ import annotations

from pyspark.sql.types import StructType

from sheetwise.sources.csv_files import load_csv
from sheetwise.sources.raw_sheets import conformed, header_matches, load_raw_sheets, sheet_headers

NAMES = ("matricula", "company", "full_name", "cost_center")


def test_every_cell_finds_its_column(spark):
    sheets = {
        "a.xlsx": [["Matrícula ", "COMPANY", "Full Name", "cost_center"], ["1", " x ", None, ""]],
        "b.xlsx": [["cost_centre", "full_nam", "Remarks", "compaany", "matricola"], ["cc", "Ana", "note", "y", "2"], ["cc"]],
        "c.xlsx": [["company", "companny", None, "matricula"], ["z", "second", "blank", "3"]],
    }
    rows = [(file, n, cells, "clash") for file, lines in sheets.items() for n, cells in enumerate(lines, start=1)]
    rows += [("b.xlsx", 1, sheets["b.xlsx"][0], "clash"), ("none.xlsx", 2, ["4"], "clash")]
    raw = (spark.createDataFrame(rows, "source_file string, source_row int, cells array<string>, headers string")
           .selectExpr("source_file", "source_row", "timestamp'2025-01-01' loaded_at", "cells"))
    headers = sheet_headers(raw, NAMES)
    found = conformed(raw, headers, NAMES).orderBy("source_file", "source_row").collect()
    assert [(r["source_file"], *(r[n] for n in NAMES)) for r in found] == [
        ("a.xlsx", "1", " x ", None, ""), ("b.xlsx", "2", "y", "Ana", "cc"), ("b.xlsx", None, None, None, "cc"),
        ("c.xlsx", "3", "z", None, None), ("none.xlsx", None, None, None, None)]
    assert [[(o["header"], o["cell"]) for o in r["others"]] for r in found] == [
        [], [("Remarks", "note")], [], [("companny", "second"), (None, "blank")], [(None, "4")]]
    names = {(r["source_file"], r["header"]): r["name"] for r in header_matches(headers).collect()}
    assert names["b.xlsx", "matricola"] == "matricula" and names["b.xlsx", "Remarks"] is None and len(names) == 13


def test_loading_writes_the_matches(spark, tmp_path):
    raw = spark.createDataFrame([("a", 1, ["company"]), ("a", 2, ["x"])], "source_file string, source_row int, cells array<string>")
    raw = raw.selectExpr("*", "cast(null as timestamp) loaded_at")
    assert load_raw_sheets(spark, raw, ["company"], str(tmp_path)).select("company").collect() == [("x",)]
    assert spark.read.parquet(f"{tmp_path}/header_matches").count() == 1


def test_damaged_csv_rows_are_set_aside(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    (files / "one.csv").write_text('id,name,rate\n1,"Ana, ""Bia""\nLima",1.5\n2, é ,\n3,short\n4,long,1.0,9\n5,"",2\n')
    (files / "two.csv").write_text("id,name,rate\nx,bad number,1\n6,,bad\n6,twice,3\n6,twice,3\n")
    columns = StructType.fromDDL("id long, name string, rate double")
    found, damaged = load_csv(spark, str(files), columns, f"{tmp_path}/loaded")
    assert sorted(map(tuple, found.collect())) == [
        (1, 'Ana, "Bia"\nLima', 1.5), (2, " é ", None), (5, None, 2.0), (6, "twice", 3.0), (6, "twice", 3.0)]
    texts = {(r["source_file"].rsplit("/", 1)[1], r["original_text"].strip()) for r in damaged.collect()}
    assert texts == {("one.csv", "3,short"), ("one.csv", "4,long,1.0,9"), ("two.csv", "x,bad number,1"), ("two.csv", "6,,bad")}
