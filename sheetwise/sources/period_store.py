"""Tables kept by period, in which a later run replaces whole periods.

Every run writes its own folder and then one record that names its periods; readers take each period from the
newest run that has one. So a period can be replaced by nothing, periods that aren't run again keep their files, a run that breaks off
changes nothing, and no file is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.common import union_all

_RUNS = "period string, fingerprint decimal(38,0), run int"


def _row_sum(rows: DataFrame) -> Column:
    return F.coalesce(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")


def fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """One number for each period, which changes when any row of its tables does, whatever the order of the rows.

    Tables without a period count for every period.
    """
    always = sum(t.withColumn("table", F.lit(name)).transform(lambda t: t.agg(_row_sum(t))).first()[0]
                 for name, t in tables.items() if "period" not in t.columns)
    sums = [t.withColumn("table", F.lit(name)).transform(lambda t: t.groupBy("period").agg(_row_sum(t).alias("sum")))
            for name, t in tables.items() if "period" in t.columns]
    return union_all(sums).groupBy("period").agg((F.sum("sum") + F.lit(always)).cast("decimal(38,0)").alias("fingerprint"))


class PeriodStore:
    """A table with columns ``period`` and ``schema`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _runs(self) -> DataFrame:
        """The newest run of each period."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/runs")
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], _RUNS)
        runs = self.spark.read.schema(_RUNS).parquet(f"{self.path}/runs")
        return runs.groupBy("period").agg(F.max_by("fingerprint", "run").alias("fingerprint"), F.max("run").alias("run"))

    def stale_periods(self, sources: DataFrame) -> list[str]:
        """Periods whose fingerprint in ``sources`` isn't that of their newest run."""
        kept = self._runs().select("period", F.col("fingerprint").alias("known"))
        changed = sources.join(kept, "period", "left").filter("not (fingerprint <=> known)")
        return sorted(row["period"] for row in changed.select("period").collect())

    def replace(self, rows: DataFrame, sources: DataFrame, periods: list[str]) -> int:
        """Store ``rows`` as all there is of ``periods``; returns the number of the run."""
        run = 1 + (self._runs().agg(F.max("run")).first()[0] or 0)
        rows.filter(F.col("period").isin(periods)).write.partitionBy("period").parquet(f"{self.path}/rows/run={run}")
        done = sources.filter(F.col("period").isin(periods)).select("period", "fingerprint", F.lit(run).alias("run"))
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return run

    def read(self) -> DataFrame:
        """All periods, each from its newest run, with the number of that run."""
        rows = self.spark.read.schema(f"{self.schema}, run int, period string").parquet(f"{self.path}/rows")
        return rows.join(F.broadcast(self._runs().select("period", "run")), ["period", "run"])
