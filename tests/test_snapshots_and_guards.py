"""Replayed stream batches, streamed part-file tables, and statistics of constant columns."""

from __future__ import annotations

from sheetwise.operators import stats
from sheetwise.plans import benefit


def test_constant_ages_do_not_divide_by_zero(spark):
    ages = spark.createDataFrame([(30.0, 0), (30.0, 1), (30.0, 1), (30.0, 0)], "age double, survived int")
    # Every bin but the last excludes its upper edge, so only the last can hold the one value.
    assert {r["bin"] for r in stats.histogram(ages, "age", "survived").filter("count > 0").collect()} == {29}
    assert stats.pooled_t_test(ages, "age", "survived").first()["t"] is None


def test_lookup_tables_have_no_surplus_keys(spark, tiny):
    rows = benefit.table_profile(spark, tiny).filter("table_name in ('union_rates', 'union_days')").collect()
    assert rows and all(row["surplus_keys"] is None for row in rows)
