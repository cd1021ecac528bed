"""Where texts repeat: paths of windows that stand for whole runs of a sequence.

A window is a fixed number of consecutive symbols (bytes or words). Each document's windows are cut
into paths (see ``grams.shared_paths``); only paths whose anchor occurs more than once can hold a
repeated window, and equal paths are settled without looking at their windows one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.grams import gram_hashes, shared_paths

#: Makes a reader of texts: a function from UTF-8 bytes to an array of numbers, one for each symbol.
Reader = Callable[[], Callable[[bytes], np.ndarray]]
_BATCH_BYTES = 500_000
#: Parts that the paths of one anchor are dealt to, at most 31.
_PARTS = 16


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 bytes (null: empty), in runs of bounded size, with the first one's place."""
    first, held, size = 0, [], 0
    for place, text in enumerate(texts):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= _BATCH_BYTES:
            yield first, held
            first, held, size = place + 1, [], 0
    if held:
        yield first, held


def paths(docs: DataFrame, reader: Reader, window: int, seed: int) -> DataFrame:
    """All paths of all texts (columns doc, text): anchor, content, doc, start and size in windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                numbers = [read(text) for text in texts]
                lengths = np.array([len(n) for n in numbers])
                anchor, content, text, start, size = shared_paths(np.concatenate(numbers), lengths, window, seed)
                yield pa.record_batch(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column(0).take(pa.array(first + text)), pa.array(start.astype(np.int32)),
                     pa.array(size.astype(np.int32))], names=["anchor", "content", "doc", "start", "size"])

    return docs.mapInArrow(cut, "anchor long, content long, doc long, start int, size int")


def common_paths(found: DataFrame) -> DataFrame:
    """Paths whose anchor stands in more than one row; no other path can hold a repeated window.

    The paths of an anchor are dealt to several parts by document, so a line that stands in a third of
    all documents is spread over many tasks. Only anchors and their counts travel to find the common ones.
    """
    dealt = found.withColumn("part", F.pmod(F.hash("doc"), F.lit(_PARTS)))
    counted = dealt.groupBy("anchor", "part").agg(F.count("*").alias("n"))
    common = (counted.select("anchor", F.expr("shiftleft(1, part)").alias("parts"), "n")
              .groupBy("anchor").agg(F.bit_or("parts").alias("parts"), F.sum("n").alias("n")).filter("n > 1")
              .select("anchor", F.explode(F.expr(f"filter(sequence(0, {_PARTS - 1}), p -> getbit(parts, p) = 1)")).alias("part")))
    return dealt.join(common, ["anchor", "part"]).drop("part").checkpoint()


def distinct_paths(common: DataFrame) -> DataFrame:
    """Each content once, at its first place, with its number of ``places``."""
    return (common.groupBy("anchor", "content", "size")
            .agg(F.min(F.struct("doc", "start")).alias("first"), F.countDistinct("doc", "start").alias("places")))


def branching_paths(distinct: DataFrame) -> DataFrame:
    """Distinct paths whose anchor leads to several contents (``branches``), which may share some windows."""
    several = distinct.groupBy("anchor").agg(F.count("*").alias("branches")).filter("branches > 1")
    return distinct.join(several, "anchor").select("anchor", "branches", "first.doc", "first.start", "size")


def windows(docs: DataFrame, chosen: DataFrame, reader: Reader, window: int) -> DataFrame:
    """The hash of every window of the chosen paths (doc, start, size), with its doc and place, dealt by hash."""
    wanted = chosen.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("chosen"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, held, size = reader(), [], 0

        def flushed() -> pa.RecordBatch:
            edges, docs, places = (np.concatenate(column) for column in zip(*held, strict=True))
            return pa.record_batch([pa.array(edges.view(np.int64)), pa.array(docs), pa.array(places)],
                                   names=["edge", "doc", "start"])

        for batch in batches:
            for doc, text, parts in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2), strict=True):
                hashes = gram_hashes(read((text.as_py() or "").encode()), window)
                starts, sizes = (parts.values.field(i).to_numpy() for i in (0, 1))
                places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                held.append((hashes[places], np.full(len(places), doc), places.astype(np.int32)))
                size += len(places)
                if size >= 100_000:
                    yield flushed()
                    held, size = [], 0
        if held:
            yield flushed()

    return docs.join(wanted, "doc").select("doc", "text", "chosen") \
        .mapInArrow(hashed, "edge long, doc long, start int").repartition("edge")


def removal_lists(spans: DataFrame) -> DataFrame:
    """For each document the spans (start, size in windows) in which every window goes."""
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def covered(spans: list[dict] | None, length: int, window: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window that starts in one of the spans."""
    steps = np.zeros(length + 1, dtype=np.int32)
    if spans:
        starts = np.array([s["start"] for s in spans])
        np.add.at(steps, starts, 1)
        np.add.at(steps, np.minimum(starts + np.array([s["size"] for s in spans]) + window - 1, length), -1)
    return np.cumsum(steps[:-1]) > 0
