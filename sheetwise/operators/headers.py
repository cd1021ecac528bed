"""Matching landed sheet headers to canonical column names by edit distance.

Headers are compared after upper-casing, trimming and removing Portuguese accents;
each header gets the canonical name of its closest alias, ties broken by name, when
the distance is within the limit. The alias table is a fixed dimension and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.text import strip_ws

# Canonical column names and the sheet headers they arrive under.
HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "employee_id": ("MATRICULA",),
    "company": ("EMPRESA",),
    "role": ("TITULO DO CARGO", "CARGO"),
    "situation": ("DESC. SITUACAO",),
    "union_name": ("SINDICATO",),
    "vacation_days": ("DIAS DE FERIAS",),
    "termination_date": ("DATA DEMISSAO",),
    "notice": ("COMUNICADO DE DESLIGAMENTO",),
    "hire_date": ("ADMISSAO",),
    "working_days": ("DIAS UTEIS",),
    "state": ("ESTADO",),
    "daily_rate": ("VALOR",),
}

ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUC"


def header_key(c: Column) -> Column:
    return F.translate(F.upper(strip_ws(c)), ACCENTED, PLAIN)


def alias_table(spark: SparkSession, aliases: dict[str, tuple[str, ...]] = HEADER_ALIASES) -> DataFrame:
    rows = [(canon, alias) for canon, names in aliases.items() for alias in names]
    return spark.createDataFrame(rows, "canonical string, alias string")


def match_headers(headers: DataFrame, col: str, aliases: DataFrame, max_distance: int = 3) -> DataFrame:
    """Each distinct header with its closest canonical name (NULL beyond ``max_distance``)."""
    distinct = headers.select(F.col(col).alias("header")).filter(F.col("header").isNotNull()).distinct()
    keyed = aliases.select("canonical", header_key(F.col("alias")).alias("_alias"))
    pairs = distinct.withColumn("_key", header_key(F.col("header"))).join(F.broadcast(keyed), F.lit(True))
    scored = pairs.withColumn("distance", F.levenshtein("_key", "_alias"))
    best = scored.groupBy("header").agg(F.min_by(F.struct("distance", "canonical"), F.struct("distance", "canonical"))
                                        .alias("b"))
    return best.select("header", F.when(F.col("b.distance") <= max_distance, F.col("b.canonical")).alias("canonical"),
                       F.col("b.distance").alias("distance"))
