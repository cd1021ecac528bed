"""Remove repeated passages by merging equal runs of word k-mers.

Every k consecutive words are an edge of a word graph, which is never built as a table of nodes. Edges
are drawn as paths, runs that share an anchor, and matched by content hash; equal paths of different places are merged by joins. Only where one anchor leads
to different paths, at the ends of repeated passages, are single edges compared. Source coordinates
then tell the first place of each path or edge from its repeats, and the repeats are cut out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.llm.grams import WordNumbers
from sheetwise.llm.repeats import (branching_paths, common_paths, covered, distinct_paths, paths, removal_lists,
                                   windows)
from sheetwise.sources.tables import read_table


def _word_reader() -> Callable[[bytes], np.ndarray]:
    words = WordNumbers()
    return lambda text: words.of(text.split())


def repeated_spans(docs: DataFrame, words: int, seed: int = 4) -> DataFrame:
    """Spans (doc, start, size in edges) whose edges all occurred before; ``docs`` has doc and text."""
    common = common_paths(paths(docs, _word_reader, words, seed))
    distinct = distinct_paths(common).checkpoint()
    place = F.struct("doc", "start")
    later = (common.join(distinct.filter("places > 1").select("content", "first"), "content").filter(place > F.col("first"))
             .select("doc", "start", "size"))
    edges = windows(docs, branching_paths(distinct), _word_reader, words)
    first = F.first(place).over(Window.partitionBy("edge").orderBy("doc", "start"))
    single = edges.withColumn("first", first).filter(place > F.col("first")).select("doc", "start", F.lit(1).alias("size"))
    return later.unionByName(single)


def without_repeats(docs: DataFrame, words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by ``words`` consecutive words that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one. Returns the id,
    ``n_words``, ``n_removed`` and ``kept_text`` (words joined by one space) for each row of ``docs``.
    Null and short texts lose nothing. Rows with equal id and text count as one place, so neither is a
    repeat of the other; null ids are returned whole and compared with nothing. Other columns are not
    read; an empty table gives an empty result.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    named = chosen.filter("doc is not null")
    spans = removal_lists(repeated_spans(named, words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, sizes, removed, kept = batch.slice(at, 500), [], [], []
                for text, gone in zip(part.column(1), part.column(2), strict=True):
                    found = (text.as_py() or "").encode().split()
                    sizes.append(len(found))
                    gone = gone.as_py()
                    if gone:
                        out = covered(gone, len(found), words)
                        found = [found[i] for i in np.flatnonzero(~out)]
                    removed.append(sizes[-1] - len(found))
                    kept.append(b" ".join(found))
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array([k.decode() for k in kept], pa.string())],
                                      names=["doc", "n_words", "n_removed", "kept_text"])

    # The texts meet their spans as they met their paths, so Spark shuffles them once.
    joined = named.join(spans, "doc", "left").select("doc", "text", "spans").unionByName(
        chosen.filter("doc is null"), allowMissingColumns=True)
    return joined.mapInArrow(cut, "doc long, n_words long, n_removed long, kept_text string").withColumnRenamed("doc", id_column)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stood earlier."""
    kept = without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
