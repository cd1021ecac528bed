"""Facts per key, given back to the rows of that key without gathering a hot key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_facts(rows: DataFrame, keys: list[str], spread: Column, first: str, count: str, order: str,
                     parts: int = 64) -> DataFrame:
    """Add the smallest ``order`` and the number of rows of each row's key (null keys are keys too).

    Rows of one key are dealt to ``parts`` parts by ``spread`` and counted part by part; the
    joined-back facts hold one row for each part that occurs, so a key with a third of all rows is
    counted, joined and returned by many tasks.
    """
    part = "__part"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    counted = dealt.groupBy(*keys, part).agg(F.min(order).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    facts = (counted.groupBy(*keys)
             .agg(F.min("__first").alias(first), F.sum("__rows").alias(count), F.collect_set(part).alias(part))
             .withColumn(part, F.explode(part)))
    left, right = dealt.alias("l"), facts.alias("r")
    same = F.col(f"l.{part}") == F.col(f"r.{part}")
    for key in keys:
        same = same & F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}"))
    return left.join(right, same).select(*[F.col(f"l.`{c}`") for c in rows.columns], f"r.{first}", f"r.{count}")
