"""Rules that build on other rules stay small enough to be compiled."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetwise.operators.common import worked_out
from sheetwise.operators.eligibility import payable
from sheetwise.plans import hr


def test_columns_worked_out_once_are_not_copied_into_filters(spark):
    df = worked_out(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "x string, n int"), {"x": F.upper("x")})
    assert df.columns == ["n", "x"]
    assert df.filter("x = 'A' or x > 'A'")._jdf.queryExecution().executedPlan().toString().count("upper(") == 1
    assert sorted(df.collect(), key=lambda r: r["n"]) == [(1, "A"), (2, "B"), (3, None)]


def test_the_payout_decision_stays_small_enough_to_be_compiled(spark, tiny):
    """Java leaves methods of more than 8000 bytes uncompiled."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = payable(hr.decisions(spark, tiny))._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        parts = debug.codegenStringSeq(plan)
        assert max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
