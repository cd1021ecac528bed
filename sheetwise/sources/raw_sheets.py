"""Raw sheets whose columns are known only from their own header row.

A raw sheet is a table of unnamed text cells. Every file's headers are matched to the right names, each
name to one column at most, closest pairs first. The work per file is one small expression on its header
row; data rows only pick their cells by place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.operators.headers import header_key

_SHEET = ("source_file", "loaded_at")


def _plain(header: Column) -> Column:
    """A header without case, accents, padding, and differences between spaces and signs."""
    return F.trim(F.regexp_replace(header_key(header), "[^A-Z0-9]+", " "))


def column_places(headers: Column, names: Sequence[str], most_wrong: float = 0.3) -> Column:
    """Which header stands for which name: an array of (distance, place, name), places from 1.

    ``most_wrong`` is the largest edit distance as a share of the name's length. Equally close pairs go by
    place, then by name. Null headers stand for nothing.
    """
    known = F.array(*[F.struct(F.lit(n).alias("name"), _plain(F.lit(n)).alias("key")) for n in names])
    pairs = F.flatten(F.transform(headers, lambda header, at: F.transform(known, lambda name: F.struct(
        F.levenshtein(_plain(header), name["key"]).alias("distance"), (at + 1).alias("place"), name["name"].alias("name")))))
    close = F.array_sort(F.filter(pairs, lambda p: p["distance"] <= most_wrong * F.length(p["name"])))
    none = F.expr("cast(array() as array<struct<distance: int, place: int, name: string>>)")
    return F.aggregate(close, none, lambda taken, pair: F.when(
        F.exists(taken, lambda t: (t["place"] == pair["place"]) | (t["name"] == pair["name"])), taken)
        .otherwise(F.concat(taken, F.array(pair))))


def sheet_headers(raw: DataFrame, names: Sequence[str]) -> DataFrame:
    """The header row of each sheet and the places of the right names in it.

    ``raw`` has source_file, source_row (the header is row 1), loaded_at and ``cells``. A file that landed twice has
    one header row; should there be several, the smallest counts.
    """
    heads = raw.filter("source_row = 1").groupBy(*_SHEET).agg(F.min("cells").alias("headers"))
    return heads.withColumn("places", column_places(F.col("headers"), names))


def header_matches(headers: DataFrame) -> DataFrame:
    """One row for each header cell: its place, text, right name and distance; the name is null where none fits."""
    cells = headers.select(*_SHEET, "places", F.posexplode("headers").alias("before", "header")).withColumn("nth", F.col("before") + 1)
    match = F.try_element_at(F.filter("places", lambda p: p["place"] == F.col("nth")), F.lit(1))
    return cells.select(*_SHEET, F.col("nth").alias("place"), "header", match["name"].alias("name"), match["distance"].alias("distance"))


def conformed(raw: DataFrame, headers: DataFrame, names: Sequence[str]) -> DataFrame:
    """The data rows of raw sheets with every cell under its right name and unchanged.

    Cells whose header fits no name keep that header, in ``others``; a sheet without a header row has all its
    cells there. A name without a column, and a cell missing at the end of a row, give null.
    """
    keys = [F.col(f"r.{k}").eqNullSafe(F.col(f"h.{k}")) for k in _SHEET]
    rows = raw.filter("source_row != 1").alias("r").join(headers.alias("h"), keys, "left")

    def cell(name: str) -> Column:
        return F.try_element_at("cells", F.try_element_at(F.filter("places", lambda p: p["name"] == name), F.lit(1))["place"])

    others = F.transform("cells", lambda c, at: F.struct((at + 1).alias("place"), F.try_element_at("headers", at + 1).alias("header"), c.alias("cell")))
    free = F.filter(others, lambda o: ~F.coalesce(F.exists("places", lambda p: p["place"] == o["place"]), F.lit(False)))
    return rows.select(*[F.col(f"r.`{c}`") for c in raw.columns if c != "cells"], *[cell(n).alias(n) for n in names], free.alias("others"))


def load_raw_sheets(spark: SparkSession, raw: DataFrame, names: Sequence[str], out: str) -> DataFrame:
    """Conform raw sheets to ``names``; the matches of all headers are written to ``out`` first."""
    headers = sheet_headers(raw, names).checkpoint()
    header_matches(headers).write.parquet(f"{out}/header_matches")
    return conformed(raw, headers, names)
