"""Business-day calendars per region over pay windows.

The calendar covers only the days of the pay windows in play (about 31 per period)
for each holiday region, so its size depends on the number of periods and regions,
never on the number of employees, and it can be broadcast safely. A running count
of business days turns "business days in [start, end)" into two equi-join lookups
and a subtraction instead of a range join or a per-employee day loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetwise.functions.text import strip_ws
from sheetwise.operators.eligibility import with_window

NATIONAL = "\u0000national"


def _regions(holidays: DataFrame) -> DataFrame:
    named = holidays.select(strip_ws("region").alias("region")).filter(F.col("region").isNotNull())
    return named.union(holidays.sparkSession.createDataFrame([(None,)], "region string")).distinct()


def region_calendar(periods: DataFrame, holidays: DataFrame, anchor_day: int = 15) -> DataFrame:
    """Per region (NULL = national only) and day of any pay window: whether it is a business day,
    and ``before``, the business days of the same region strictly before it."""
    windows = with_window(periods.select("period").distinct(), anchor_day)
    days = windows.select(F.explode(F.sequence("period_start", "period_end")).alias("day")).distinct()
    regions = _regions(holidays).withColumn("rkey", F.coalesce("region", F.lit(NATIONAL)))
    hol = holidays.select("day", F.coalesce(strip_ws("region"), F.lit(NATIONAL)).alias("hkey")).distinct()
    # One row per (day, region): the bounded region list travels as one broadcast row and is exploded.
    region_list = regions.agg(F.collect_set(F.struct("region", "rkey")).alias("rs"))
    cal = days.join(F.broadcast(region_list), F.lit(True)).select("day", F.explode("rs").alias("r")).select(
        "day", "r.region", "r.rkey"
    )
    national = hol.filter(F.col("hkey") == NATIONAL).select("day", F.lit(True).alias("nat"))
    regional = hol.filter(F.col("hkey") != NATIONAL).select("day", F.col("hkey").alias("rkey"), F.lit(True).alias("reg"))
    cal = cal.join(F.broadcast(national), "day", "left").join(F.broadcast(regional), ["day", "rkey"], "left")
    weekday = F.dayofweek("day").between(2, 6)
    business = weekday & F.col("nat").isNull() & F.col("reg").isNull()
    w = Window.partitionBy("rkey").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return cal.withColumn("business", business).withColumn(
        "before", F.coalesce(F.sum(F.col("business").cast("int")).over(w), F.lit(0))
    )


def business_days(periods: DataFrame, holidays: DataFrame, anchor_day: int = 15) -> DataFrame:
    """Per period and region (NULL = national only): calendar days and business days of the window."""
    windows = with_window(periods.select("period").distinct(), anchor_day)
    return spans_business_days(
        windows.select("period", F.col("period_start").alias("start"), F.col("period_end").alias("end")),
        region_calendar(periods, holidays, anchor_day), region_col=None,
    )


def spans_business_days(spans: DataFrame, calendar: DataFrame, region_col: str | None = "state") -> DataFrame:
    """Business days in [start, end) for each row, using the region's calendar (national when unknown).

    With ``region_col=None`` every row is expanded over all calendar regions.
    """
    cal = calendar.select("rkey", "region", "day", "before")
    if region_col is None:
        regions = cal.select("rkey", "region").distinct()
        rl = regions.agg(F.collect_set(F.struct("region", "rkey")).alias("rs"))
        rows = spans.join(F.broadcast(rl), F.lit(True)).select("*", F.explode("rs").alias("r")).drop("rs").select(
            "*", "r.region", "r.rkey").drop("r")
    else:
        known = cal.select(F.col("rkey").alias("_k")).distinct()
        rows = spans.join(F.broadcast(known), spans[region_col] == F.col("_k"), "left").withColumn(
            "rkey", F.coalesce("_k", F.lit(NATIONAL))).drop("_k")
    s = cal.select("rkey", F.col("day").alias("start"), F.col("before").alias("_bs"))
    e = cal.select("rkey", F.col("day").alias("end"), F.col("before").alias("_be"))
    out = rows.join(F.broadcast(s), ["rkey", "start"], "left").join(F.broadcast(e), ["rkey", "end"], "left")
    count = F.when(F.col("end") <= F.col("start"), 0).otherwise(F.col("_be") - F.col("_bs"))
    res = out.withColumns({
        "calendar_days": F.datediff("end", "start").cast("int"),
        "business_days": count.cast("int"),
    }).drop("_bs", "_be", "rkey")
    return res
