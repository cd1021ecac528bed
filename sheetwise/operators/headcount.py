"""Who joins, leaves, appears and vanishes from one monthly roster to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.operators.eligibility import KEY, active_rows


def headcount_flow(roster: DataFrame, new_hires: DataFrame, leavers: DataFrame) -> DataFrame:
    """Per period: hires, leavers, net change and roster size, reconciled with the previous roster.

    ``appeared`` and ``vanished`` count employees in only one of the two rosters; the unexplained ones
    have no hire row in this period or no leaver row in the previous one, as leavers stay on their last
    roster. These four are NULL in the first period. Rows without a period are left out.
    """
    def seen(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("period", "employee_id", *[F.lit(n == name).alias(n) for n in ("hired", "left", "present")])

    sheets = seen(roster, "present").unionByName(seen(new_hires, "hired")).unionByName(seen(leavers, "left"))
    sheets = sheets.filter("period is not null")
    # One row for each month, so the unpartitioned window stays tiny.
    months = sheets.select("period").distinct().select(
        "period", F.lag("period").over(Window.orderBy("period")).alias("before"),
        F.lead("period").over(Window.orderBy("period")).alias("next"))
    now = active_rows(sheets).groupBy(*KEY).agg(*[F.max(c).alias(c) for c in ("hired", "left", "present")])
    earlier = now.join(months.filter("next is not null"), "period").select(
        F.col("next").alias("period"), "employee_id", F.col("present").alias("was_present"), F.col("left").alias("had_left"))
    flags = ("hired", "left", "present", "was_present", "had_left")
    both = now.unionByName(earlier, allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in flags])
    counts = both.groupBy("period").agg(
        F.count_if("hired").alias("hires"), F.count_if("left").alias("leavers"), F.count_if("present").alias("roster_size"),
        F.count_if(F.expr("present and not was_present")).alias("appeared"),
        F.count_if(F.expr("was_present and not present")).alias("vanished"),
        F.count_if(F.expr("present and not was_present and not hired")).alias("appeared_unexplained"),
        F.count_if(F.expr("was_present and not present and not had_left")).alias("vanished_unexplained"))

    def known(name: str):
        return F.coalesce(name, F.lit(0).cast("long"))

    later = [F.when(F.col("before").isNotNull(), known(c)).alias(c)
             for c in ("appeared", "vanished", "appeared_unexplained", "vanished_unexplained")]
    return months.join(counts, "period", "left").select(
        "period", known("hires").alias("hires"), known("leavers").alias("leavers"),
        (known("hires") - known("leavers")).alias("net_change"), known("roster_size").alias("roster_size"), *later)
