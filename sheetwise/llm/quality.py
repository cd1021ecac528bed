"""A text quality classifier: logistic regression on hashed word n-grams, trained by FTRL.

A text's features are its words, runs of symbols and pairs of neighbours, each hashed to a place in
one weight vector and weighed by count / sqrt(number of words). A pair of equal neighbours is one
feature whatever the word, which catches stuttering text in words never seen. Follow-the-
regularised-leader keeps a sum of gradients and of their squares per place and leaves places with
little evidence at exactly zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.grams import WordNumbers, gram_hashes
from sheetwise.sources.tables import read_table

_PARTS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
_STUTTER = np.uint64(1)


@dataclass(frozen=True)
class FtrlSettings:
    """Training parameters. ``sample`` bounds the labelled documents that a model is fitted on."""

    bits: int = 20
    sample: int = 20_000
    shards: int = 8
    epochs: int = 4
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def features(text: str | None, words: WordNumbers, bits: int) -> np.ndarray:
    """Places in the weight vector of every word and pair of neighbours, repeats included."""
    numbers = words.of(_PARTS.findall((text or "").encode()))
    pairs = gram_hashes(numbers, 2)
    pairs[numbers[1:] == numbers[:-1]] = _STUTTER
    return (np.concatenate((numbers, pairs)) >> np.uint64(64 - bits)).astype(np.int64)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def ftrl(examples: list[tuple[np.ndarray, int]], settings: FtrlSettings) -> np.ndarray:
    """Weights after ``epochs`` passes over (places, label) examples; the last weight is the intercept."""
    size = (1 << settings.bits) + 1
    sums, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        total = sums[at]
        pull = np.sign(total) * settings.l1 - total
        return np.where(np.abs(total) <= settings.l1, 0.0,
                        pull / ((settings.smoothing + np.sqrt(squares[at])) / settings.rate + settings.l2))

    prepared = []
    for places, label in examples:
        at, counts = np.unique(places, return_counts=True)
        prepared.append((np.append(at, size - 1), np.append(counts / np.sqrt(max(len(places), 1)), 1.0), label))
    for _ in range(settings.epochs):
        for at, values, label in prepared:
            now = weights(at)
            slope = (_probability(now @ values) - label) * values
            before = squares[at]
            squares[at] = before + slope * slope
            sums[at] += slope - (np.sqrt(squares[at]) - np.sqrt(before)) / settings.rate * now
    return weights(np.arange(size))


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights; ``score`` gives the probability of label 1."""

    weights: np.ndarray
    bits: int

    def margin(self, text: str | None, words: WordNumbers) -> float:
        places = features(text, words, self.bits)
        return self.weights[-1] + self.weights[places].sum() / np.sqrt(max(len(places), 1))

    def score(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """One row per row of ``docs``: its id and ``score`` between 0 and 1.

        Null and empty texts get the score of the intercept alone. Other columns are not read.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, fitted = WordNumbers(), model.value
            for batch in batches:
                scores = [_probability(fitted.margin(text.as_py(), words)) for text in batch.column(1)]
                yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

        chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        return chosen.mapInArrow(scored, f"id {chosen.schema['id'].dataType.simpleString()}, score double") \
            .withColumnRenamed("id", id_column)


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", settings: FtrlSettings = FtrlSettings()) -> QualityModel:
    """Fit a model on at most ``settings.sample`` labelled documents, chosen by a hash of their ids.

    The sample is dealt to ``settings.shards`` tasks, each trains on its share, and the weights are
    averaged. Rows with a null id or label teach nothing; without any labelled document every score
    is 0.5.
    """
    order = F.xxhash64(F.col(id_column), F.lit("fit"))
    taught = (labels.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("label"))
              .orderBy(F.xxhash64("id", F.lit("sample"))).limit(settings.sample))
    examples = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), order.alias("order"))
                .join(F.broadcast(taught), "id").select("text", "label", "order")
                .repartition(settings.shards, "order").sortWithinPartitions("order"))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, read = WordNumbers(), []
        for batch in batches:
            read += [(features(text.as_py(), words, settings.bits), label.as_py())
                     for text, label in zip(batch.column(0), batch.column(1), strict=True)]
        if read:
            weights = ftrl(read, settings)
            used = np.flatnonzero(weights)
            yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], 1.0))],
                                  names=["place", "weight"])

    # At most 2^bits + 2 rows, whatever the corpus; place -1 counts the shards that had documents.
    rows = (examples.mapInArrow(trained, "place long, weight double")
            .groupBy("place").agg(F.sum("weight").alias("weight")).toPandas())
    weights = np.zeros((1 << settings.bits) + 2)
    weights[rows["place"].to_numpy(dtype=np.int64)] = rows["weight"].to_numpy(dtype=float)
    return QualityModel(weights[:-1] / max(weights[-1], 1.0), settings.bits)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of the ids, never used for fitting."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, root: str, accept: float = 0.3) -> DataFrame:
    """Score every document by a model fitted on labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~is_held_out())
    scores = fit_quality(docs, labels).score(docs)
    return scores.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= accept).cast("int").alias("predicted"))
