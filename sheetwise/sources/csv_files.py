"""Typed tables from CSV files, with damaged rows set aside whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_csv(spark: SparkSession, path: str, columns: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Load the CSV files under ``path`` into a table under ``out``; returns its good rows and its damaged ones.

    Files have a header row and the given columns in order. Rows with too few or too many fields, or with a value
    that its type can't hold, are damaged: they keep only their original text and their file. Files are parsed once. Quoted text
    keeps its line breaks, so a file is read by one task: large data should come in many files. Empty text becomes null.
    """
    parsed = spark.read.schema(T.StructType([*columns.fields, T.StructField("original_text", T.StringType())])).csv(
        path, header=True, multiLine=True, escape='"', columnNameOfCorruptRecord="original_text")
    bad = F.col("original_text").isNotNull()
    cells = [F.when(~bad, F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
             for f in columns]
    parsed.select(*cells, "original_text", F.input_file_name().alias("source_file"), bad.alias("damaged")).write.partitionBy("damaged").parquet(out)
    found = T.StructType.fromDDL("original_text string, source_file string, damaged boolean")
    stored = spark.read.schema(T.StructType([*columns.fields, *found.fields])).parquet(out)
    return stored.filter("not damaged").select(columns.names), stored.filter("damaged").select("source_file", "original_text")
