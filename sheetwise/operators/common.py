"""Generic building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# File order of a sheet row: load time, then sheet row, then file name as a stable tie-break.
FILE_ORDER: tuple[str, ...] = ("loaded_at", "source_row", "source_file")


def dealt_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of equal keys brought together, for an aggregation that keeps whole rows.

    Such an aggregation sorts what it reads. Where nearly every row has a key of its own, reducing rows before the shuffle
    saves nothing, but sorts whole input splits, which grow with the table. Rows that already lie by these keys stay.
    """
    return df.repartition(*keys)


def pick_row(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = FILE_ORDER,
    last: bool = False,
    few_keys: bool = False,
) -> DataFrame:
    """The first (or last) row per key in the given order.

    Rows are dealt out by key before they are compared. With ``few_keys``, for keys that each hold a large share of
    the rows, they are reduced before the shuffle as well.
    """
    pick = F.max_by if last else F.min_by
    value = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    rows = df if few_keys else dealt_by(df.select(*dict.fromkeys([*keys, *columns, *order])), keys)
    return rows.groupBy(*keys).agg(pick(value, ordering).alias("_row")).select(*keys, "_row.*")


def worked_out(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with these columns, worked out once for each row.

    Spark copies the expressions of ordinary columns into filters and columns that use them. Where rules build on
    rules, the copies grow beyond what the Java machine compiles, and every row is then handled many times slower.
    """
    found = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(found)))


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_buckets: int = 64,
) -> DataFrame:
    """Exact top-k rows per group without sorting a whole group in one task.

    A first ranking runs per (group, hash bucket), keeping k rows per bucket; the
    second ranking sees at most ``k * salt_buckets`` rows per group.
    """
    bucket = F.abs(F.xxhash64(*df.columns)) % salt_buckets
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(w1))
        .filter(F.col("_rank") <= k)
        .drop("_bucket", "_rank")
    )
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn("_rank", F.row_number().over(w2)).filter(F.col("_rank") <= k)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def first_code(text: Column, codes: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The first code (in listed order) that is a case-sensitive substring of the text, and its label."""
    code = None
    label = None
    for c, lab in reversed(codes):
        hit = text.contains(c)
        code = F.when(hit, F.lit(c)) if code is None else F.when(hit, F.lit(c)).otherwise(code)
        label = F.when(hit, F.lit(lab)) if label is None else F.when(hit, F.lit(lab)).otherwise(label)
    return code, label
