"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) returning a DataFrame. ``run`` applies them in order
to the ``documents`` table and writes each result to the cluster's shared folder, so a lost executor or
a restarted stage never reaches back further than the last file written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.llm.mixing import mixed
from sheetwise.llm.near_copies import near_copies
from sheetwise.llm.packing import packed_texts
from sheetwise.llm.quality import fit_quality
from sheetwise.llm.recipes import exact_copies
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier fitted on the folder's quality labels scores below 0.3."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    rejected = model.score(docs).filter("score < 0.3").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    dropped = exact_copies(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    dropped = near_copies(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to their target shares: every document once, those of small sources partly again."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return packed_texts(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
