"""Reading the landed input tables.

Each input table is one Parquet dataset under a root folder. Readers stay lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHEET_TABLES: tuple[str, ...] = ("roster", "vacation_rows", "leavers", "new_hires", "exclusion_rows")
LOOKUP_TABLES: tuple[str, ...] = ("union_rates", "union_days")
HR_TABLES: tuple[str, ...] = SHEET_TABLES + LOOKUP_TABLES

# Data cells of each sheet: the columns after ``period`` (the list name is not a data cell).
DATA_COLUMNS: dict[str, tuple[str, ...]] = {
    "roster": ("matricula", "company", "job_title", "situation", "union_text", "full_name", "cost_center"),
    "vacation_rows": ("matricula", "situation", "vacation_days"),
    "leavers": ("matricula", "termination_date", "notice"),
    "new_hires": ("matricula", "hire_date", "job_title", "full_name", "cost_center"),
    "exclusion_rows": ("matricula", "detail", "amount"),
}

# Tables without a key column of their own in profiles.
KEYLESS_TABLES: tuple[str, ...] = ("union_rates", "union_days")

# Key column of each table, used for repeated-key checks and profiles.
KEY_COLUMNS: dict[str, str] = {
    "roster": "matricula",
    "vacation_rows": "matricula",
    "leavers": "matricula",
    "new_hires": "matricula",
    "exclusion_rows": "matricula",
    "union_rates": "state_text",
    "union_days": "union_text",
    "holidays": "day",
    "passengers_train": "passenger_id",
    "passengers_test": "passenger_id",
    "model_replies": "reply_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table as a lazy DataFrame."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream one input table, be it a single file or a folder of part files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table_path(root, name), None) if fs.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


def read_tables(
    spark: SparkSession, root: str, names: tuple[str, ...] = SHEET_TABLES, strict: bool = True
) -> dict[str, DataFrame]:
    """Several input tables by name.

    Strict mode fails on any absent table; lenient mode skips absent ones and needs at least one.
    """
    found: dict[str, DataFrame] = {}
    missing = []
    for name in names:
        if table_exists(spark, root, name):
            found[name] = read_table(spark, root, name)
        else:
            missing.append(name)
    if strict and missing:
        raise FileNotFoundError(f"missing input tables under {root}: {', '.join(missing)}")
    if not found:
        raise FileNotFoundError(f"no input table found under {root}")
    return found
