"""Typed load of the landed HR sheets.

A landed sheet row keeps ``source_file``, ``source_row``, ``loaded_at`` and ``period``
and its raw text cells. Loading adds a 64-bit ``employee_id`` and typed values,
drops rows whose data cells are all blank, then rows whose key is unreadable.
Raw cells stay beside the typed ones (``*_raw``) so checks can report what arrived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.parse import decimal_number, employee_key, parse_sheet_date, whole_number
from sheetwise.functions.text import blank_to_null, is_missing, normalize_union, upper_trim
from sheetwise.sources.tables import DATA_COLUMNS, SHEET_TABLES, read_tables


def all_missing(table: str) -> Column:
    """True when every data cell of a sheet row is NULL or blank."""
    return reduce(lambda a, b: a & b, [is_missing(c) for c in DATA_COLUMNS[table]])


RAW_RENAMES: dict[str, tuple[str, ...]] = {
    "vacation_rows": ("vacation_days",),
    "leavers": ("termination_date", "notice"),
    "new_hires": ("hire_date",),
    "exclusion_rows": ("amount",),
}


def typed_columns(table: str) -> dict[str, Column]:
    """Typed values of one sheet, computed from its raw cells (renamed ``*_raw``)."""
    cols: dict[str, Column] = {"employee_id": employee_key("matricula")}
    if table == "roster":
        cols["union_name"] = normalize_union("union_text")
    elif table == "vacation_rows":
        cols["vacation_days"] = whole_number("vacation_days_raw", default=0)
        cols["vacation_days_parsed"] = whole_number("vacation_days_raw")
    elif table == "leavers":
        cols["termination_date"] = parse_sheet_date("termination_date_raw")
        cols["notice"] = upper_trim("notice_raw")
    elif table == "new_hires":
        cols["hire_date"] = parse_sheet_date("hire_date_raw")
    elif table == "exclusion_rows":
        cols["amount"] = decimal_number(F.regexp_replace(blank_to_null("amount_raw"), ",", "."), "decimal(18,2)")
    return cols


def with_typed(df: DataFrame, table: str) -> DataFrame:
    """All rows of a sheet with typed columns added and raw cells kept as ``*_raw``."""
    renamed = df.withColumnsRenamed({c: f"{c}_raw" for c in RAW_RENAMES.get(table, ())})
    return renamed.withColumns(typed_columns(table))


def load_sheet(df: DataFrame, table: str) -> DataFrame:
    """Loaded sheet: non-empty rows with a readable key, typed, raw cells kept."""
    return with_typed(df.filter(~all_missing(table)), table).filter(F.col("employee_id").isNotNull())


def load_sheets(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: load_sheet(df, name) for name, df in frames.items() if name in DATA_COLUMNS}


def landing_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows read, empty, dropped for a bad key and kept, per (table_name, period).

    One pass per table with partial aggregation; exact repeats count as rows.
    """
    parts = []
    for name, df in frames.items():
        empty = all_missing(name)
        bad = ~empty & employee_key("matricula").isNull()
        parts.append(
            df.groupBy("period").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(empty).alias("rows_empty"),
                F.count_if(bad).alias("rows_bad_key"),
            ).withColumn("table_name", F.lit(name))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "period", "rows_read", "rows_empty", "rows_bad_key",
        (F.col("rows_read") - F.col("rows_empty") - F.col("rows_bad_key")).alias("rows_kept"),
    )


def employee_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """Every input row's raw matricula next to its cleaned 64-bit employee id."""
    parts = [
        df.select(
            F.lit(name).alias("table_name"), "source_file", "source_row", "matricula",
            employee_key("matricula").alias("employee_id"),
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_loaded(loaded: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each typed sheet partitioned by period; returns the table paths."""
    paths = {}
    for name, df in loaded.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").partitionBy("period").parquet(path)
        paths[name] = path
    return paths


def landing_load(spark: SparkSession, root: str, out_dir: str, strict: bool = True) -> DataFrame:
    """Load the sheet tables under ``root`` into typed tables under ``out_dir``; report counts.

    Strict mode fails when a sheet table is absent; lenient mode loads what exists and needs one.
    """
    frames = read_tables(spark, root, SHEET_TABLES, strict=strict)
    write_loaded(load_sheets(frames), out_dir)
    return landing_counts(frames)


def empty_rows_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Per (table_name, column): rows dropped as all-blank, and whether the column is blank in every kept row."""
    parts = []
    for name, df in frames.items():
        cols = DATA_COLUMNS[name]
        empty = all_missing(name)
        agg = df.agg(
            F.count_if(empty).alias("rows_dropped"),
            *[F.count_if(~empty & ~is_missing(c)).alias(c) for c in cols],
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            agg.selectExpr(
                f"'{name}' as table_name", "rows_dropped",
                f"stack({len(cols)}, {stack}) as (column, filled)",
            ).select("table_name", "column", "rows_dropped", (F.col("filled") == 0).alias("all_missing"))
        )
    return reduce(DataFrame.unionByName, parts)


def file_name(source_file: Column) -> Column:
    """Last path segment of a landing path, without a ``_v2`` restatement suffix."""
    return F.regexp_replace(F.regexp_extract(source_file, r"([^/]*)$", 1), r"_v2(\.xlsx)$", "$1")


def landing_audit(frames: dict[str, DataFrame], expected: tuple[str, ...]) -> DataFrame:
    """Per period and expected file: present (files, rows) or missing; unexpected names listed too."""
    found = reduce(
        DataFrame.unionByName,
        [df.select("period", "source_file") for df in frames.values()],
    )
    counts = found.groupBy("period", file_name(F.col("source_file")).alias("file_name")).agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )
    grid = found.select("period").distinct().select(
        "period", F.explode(F.array(*[F.lit(n) for n in expected])).alias("file_name")
    )
    out = grid.join(counts, ["period", "file_name"], "full_outer").withColumn(
        "is_expected", F.col("file_name").isin(list(expected))
    )
    return out.select(
        "period", "file_name",
        F.when(F.col("files").isNull(), "missing").when(F.col("is_expected"), "present")
        .otherwise("unexpected").alias("status"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )
