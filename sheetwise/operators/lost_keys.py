"""Employees behind roster rows whose id can't be used, found by name and company.

Rows are grouped by who they name before anything is joined, and owners are counted by their smallest and
largest id, so a name or a company with many rows costs no more than a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.functions.text import strip_ws

PERSON = ["person", "employer"]


def _usable() -> Column:
    return F.coalesce(F.col("employee_id") > 0, F.lit(False))


def with_owners(roster: DataFrame) -> DataFrame:
    """The rows without a positive ``employee_id`` of a typed roster, each with its owner and, if none, the reason.

    The owner is the only positive id found, in any period, on rows with the same name and company; case and
    outer white space don't count, accents do. ``owner`` is null and ``reason`` says why if the row names nobody
    ('no name'), if no usable row has that name ('unknown'), if several ids do ('ambiguous'), or if the one
    that does has a row of its own in the period ('present'). Copies of a row are returned once.
    """
    named = roster.withColumns({"person": F.upper(strip_ws("full_name")), "employer": F.upper(strip_ws("company"))})
    lost = named.filter(~_usable()).dropDuplicates(["source_file", "source_row"])
    usable = named.filter(_usable())
    ids = usable.groupBy(*PERSON).agg(F.min("employee_id").alias("owner"), F.max("employee_id").alias("other"))
    present = usable.select("period", F.col("employee_id").alias("owner"), F.lit(True).alias("present")).distinct()
    found = lost.join(ids, PERSON, "left").join(present, ["period", "owner"], "left")
    reason = (F.when(F.coalesce(F.col("person"), F.lit("")) == "", "no name").when(F.col("owner").isNull(), "unknown")
              .when(F.col("owner") != F.col("other"), "ambiguous").when(F.col("present"), "present"))
    return (found.withColumn("reason", reason).withColumn("owner", F.when(F.col("reason").isNull(), F.col("owner")))
            .select(*roster.columns, "owner", "reason"))
