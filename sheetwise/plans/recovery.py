"""What employees lost because their roster rows came without a usable id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.money import MONEY
from sheetwise.operators.eligibility import KEY
from sheetwise.operators.lost_keys import with_owners
from sheetwise.plans.restatement import sheet_payouts
from sheetwise.session import run_dir
from sheetwise.sources.landing import load_sheets, with_typed
from sheetwise.sources.tables import SHEET_TABLES, read_tables


def lost_key_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose roster rows the load drops for an unusable id, and the benefit that they missed in each period.

    Recovered employees have no other roster row in the period, so their payouts follow from the mended rows and
    their own rows of the other sheets; nobody else is priced again. Rows that nobody can be found for are written
    as a table, with the reason.
    """
    out = run_dir(spark, "lost_key_recovery")
    sheets = read_tables(spark, root, SHEET_TABLES)
    with_owners(with_typed(sheets["roster"], "roster")).write.parquet(f"{out}/lost")
    lost = spark.read.parquet(f"{out}/lost")
    lost.filter("owner is null").drop("owner").write.parquet(f"{out}/without_owner")

    mended = lost.filter("owner is not null").withColumn("employee_id", F.col("owner")).drop("owner", "reason")
    recovered = mended.groupBy(*KEY).agg(F.count("*").alias("lost_rows"))
    others = load_sheets({name: sheet for name, sheet in sheets.items() if name != "roster"})
    touched = {name: sheet.join(recovered, KEY, "left_semi") for name, sheet in others.items()}
    payouts = sheet_payouts(spark, root, {"roster": mended} | touched).select(*KEY, "total")
    return recovered.join(payouts, KEY, "left").select(*KEY, "lost_rows", F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"))
