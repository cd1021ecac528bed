"""Exact duplicates through content-defined chunk recipes, in DataFrame functions only.

A text is cut where its own content says so, so equal passages give equal chunks wherever they
stand. Chunks are deduplicated to identifiers that are checked against the chunks' characters, and
a document becomes the ordered list of its chunks' identifiers: its recipe. Documents with equal
recipes are equal. Long documents never travel; only distinct chunks of bounded length and the short
recipes do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.keys import with_group_facts
from sheetwise.sources.tables import read_table

# A chunk ends after a space that follows one of these endings, or at its longest length.
_CHUNK = r"(?s).{%d,%d}?(?<=[aeiouy0-9][nst.] )|.{1,%d}"


def spaced(texts: DataFrame, column: str) -> DataFrame:
    """Replace the column by its text with each run of ASCII white space as one space; null as empty."""
    text = F.coalesce(F.col(column), F.lit(""))
    for other in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    once = texts.withColumn(column, text)
    wide = F.contains(F.col(column), F.lit("  "))
    return once.withColumn(column, F.when(wide, F.regexp_replace(column, " {2,}", " ")).otherwise(F.col(column)))


def chunks(text: Column, shortest: int = 1024, longest: int = 8192) -> Column:
    """The text cut at places that only the characters just before them decide."""
    return F.regexp_extract_all(text, F.lit(_CHUNK % (shortest, longest, longest)), F.lit(0))


def shared_numbers(texts: DataFrame) -> DataFrame:
    """Chunk numbers that stand for more than one chunk, found by comparing the chunks themselves.

    ``texts`` has a column ``chunks``. Equal chunks are merged before the shuffle. A number that is
    missing from the result is verified: it stands for one chunk only and identifies it.
    """
    distinct = (texts.select(F.explode("chunks").alias("chunk"))
                .groupBy(F.xxhash64("chunk").alias("number"), "chunk").agg(F.lit(1).alias("one")))
    return distinct.groupBy("number").agg(F.sum("one").alias("texts")).filter("texts > 1").select("number")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal after merging white space.

    Returns one row per row of ``docs``: the id, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` (whether the row's id is that smallest one) and ``text_sha256`` of the
    normalised text. Null texts count as empty and are copies of each other. Repeated ids each count
    as a row and are kept together; a null id is kept only if its whole group has null ids. Other
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    texts = spaced(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text")
    cut = texts.select("id", chunks(F.col("text")).alias("chunks"), F.sha2("text", 256).alias("text_sha256"))
    recipes = cut.select("id", F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"), "text_sha256").checkpoint()
    keys = ["recipe"]
    if not shared_numbers(cut).isEmpty():
        # Some number stands for two chunks, so recipes alone could confuse texts: their digests decide too.
        keys.append("text_sha256")
    grouped = with_group_facts(recipes, keys, F.col("id"), "keep_id", "group_size", "id")
    return grouped.select(F.col("id").alias(id_column), "keep_id", "group_size",
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents of a folder."""
    return exact_copies(read_table(spark, root, "documents"))
