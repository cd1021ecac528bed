"""Profiles and outlier scans of input tables.

A profile is one aggregation per table (null counts of every column, distinct keys)
reshaped to tidy rows with ``stack``; only column names and types come from the
schema, never data from the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators.common import union_all


def column_profile(df: DataFrame, table_name: str, key: str | None) -> DataFrame:
    """Per column: rows, Spark type name, nulls, null share, and surplus rows of the key column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                                                  for i, c in enumerate(cols)]
    if key is not None:
        aggs.append(F.count_distinct(F.col(key)).alias("_distinct"))
    agg = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join(f"'{c}', '{types[c]}', _n{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("_rows", "_distinct" if key is not None else "cast(null as bigint) as _distinct",
                          f"stack({len(cols)}, {stack}) as (column, type, nulls)")
    surplus = F.when(F.col("column") == F.lit(key), F.col("_rows") - F.col("_distinct") - F.col("nulls"))
    return long.select(
        F.lit(table_name).alias("table_name"), "column", "type", F.col("_rows").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
        surplus.cast("bigint").alias("surplus_keys"),
    )


def table_profile(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    return union_all([column_profile(df, name, keys.get(name)) for name, df in tables.items()])


def table_flags(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Whether the key column holds a non-NULL value twice, and whether any cell is NULL."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(f"`{c}`").isNull()
    agg = df.agg(
        (F.count(F.col(key)) > F.count_distinct(F.col(key))).alias("has_repeats"),
        F.max(any_null).alias("has_nulls"),
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.coalesce("has_repeats", F.lit(False)).alias("has_repeats"),
                      F.coalesce("has_nulls", F.lit(False)).alias("has_nulls"))


# Penalty variants: points per table with repeated keys, points per table with NULLs.
SCORE_VARIANTS: tuple[tuple[str, int, int], ...] = (("base", 10, 2), ("strict", 10, 5))


def quality_score(tables: dict[str, DataFrame], keys: dict[str, str], gate: int = 30,
                  variants: Sequence[tuple[str, int, int]] = SCORE_VARIANTS) -> DataFrame:
    """Score from 100 down per variant; ``proceed`` when the score is above the gate."""
    flags = union_all([table_flags(df, name, keys[name]) for name, df in tables.items()])
    counts = flags.agg(F.count_if("has_repeats").alias("r"), F.count_if("has_nulls").alias("n"))
    rows = []
    for name, rep, nul in variants:
        score = F.greatest(F.lit(0), F.lit(100) - F.col("r") * rep - F.col("n") * nul).cast("int")
        rows.append(counts.select(F.lit(name).alias("variant"), score.alias("score"),
                                  F.col("r").cast("int").alias("tables_with_repeats"),
                                  F.col("n").cast("int").alias("tables_with_nulls"),
                                  (score > gate).alias("proceed")))
    return union_all(rows)


def zscore_outliers(df: DataFrame, columns: Sequence[str], id_col: str, threshold: float = 3.0) -> DataFrame:
    """Rows more than ``threshold`` sample deviations from their column mean (a zero deviation counts as 1)."""
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"`{id_col}` as _id", f"stack({len(columns)}, {stack}) as (column, value)").filter(
        F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    sd = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd"))
    joined = long.join(F.broadcast(stats), "column")
    z = F.abs(F.col("value") - F.col("_mean")) / sd
    return joined.withColumn("z", z).filter(F.col("z") > threshold).select(
        "column", F.col("_id").alias(id_col), "value", "z")


def iqr_outliers(df: DataFrame, col: str, id_col: str, k: float = 1.5, high_share: float = 0.9) -> DataFrame:
    """Values outside the interpolated quartile fences; 'high' above ``high_share`` of the maximum."""
    vals = df.filter(F.col(col).isNotNull())
    stats = vals.agg(F.percentile(col, 0.25).alias("_q1"), F.percentile(col, 0.75).alias("_q3"),
                     F.max(col).alias("_max"))
    joined = vals.join(F.broadcast(stats), F.lit(True))
    iqr = F.col("_q3") - F.col("_q1")
    out = joined.filter((F.col(col) < F.col("_q1") - k * iqr) | (F.col(col) > F.col("_q3") + k * iqr))
    level = F.when(F.col(col) > high_share * F.col("_max"), "high").otherwise("medium")
    return out.select(id_col, col, level.alias("level"))
