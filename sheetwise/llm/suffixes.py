"""Find repeated strings of bytes by content hashes and local suffix arrays.

Text that cannot repeat is set aside first, and equal stretches are found by content hash (see
``repeats``). The rest is dealt to tasks by anchor, so that strings that could be equal meet; very
common anchors are compared by hashes of their windows. There is no suffix array of the whole corpus:
each task sorts the suffixes of its own share with a difference cover. Those at places 1 and 2 modulo 3
go by their triples, by recursion on the triples' names where these tie, then the remaining ones by
merging. Neighbours in the order with a long common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.grams import byte_numbers, gram_hashes
from sheetwise.llm.repeats import (branching_paths, common_paths, covered, distinct_paths, paths, removal_lists)
from sheetwise.sources.tables import read_table

_TASK_SYMBOLS = 500_000


def _byte_reader() -> Callable[[bytes], np.ndarray]:
    return byte_numbers


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; symbols are at least 1 and there are at most 2^20."""
    size = len(symbols)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    text = np.concatenate((symbols.astype(np.int64), np.zeros(3, dtype=np.int64)))
    base = int(text.max()) + 1
    # The sample holds one place past the end where needed, so each class of places ends with a sentinel.
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sample = np.concatenate((ones, twos))
    pairs = text[sample] * base + text[sample + 1]
    if base ** 3 >= 1 << 62:
        pairs = np.unique(pairs, return_inverse=True)[1]
    found, names = np.unique(pairs * base + text[sample + 2], return_inverse=True)
    order = np.argsort(names) if len(found) == len(sample) else suffix_order(names + 1)
    rank = np.zeros(size + 3, dtype=np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < size]

    def by_one(at: np.ndarray) -> np.ndarray:
        return text[at] * (size + 3) + rank[at + 1]

    def by_two(at: np.ndarray) -> np.ndarray:
        return (text[at] * base + text[at + 1]) * (size + 3) + rank[at + 2]

    rest = np.arange(0, size, 3)
    rest = rest[np.argsort(by_one(rest))]
    first = sample % 3 == 1
    before = np.empty(len(sample), dtype=np.int64)
    before[first] = np.searchsorted(by_one(rest), by_one(sample[first]))
    before[~first] = np.searchsorted(by_two(rest), by_two(sample[~first]))
    merged = np.empty(size, dtype=np.int64)
    taken = np.arange(len(sample)) + before
    merged[taken] = sample
    free = np.ones(size, dtype=bool)
    free[taken] = False
    merged[free] = rest
    return merged


def repeated_places(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the places where ``length`` bytes start that also start elsewhere in the strings."""
    whole = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.int64) + 2
    ends = np.cumsum([len(s) for s in strings])
    text = np.insert(whole, ends, 1)
    ends = ends + np.arange(len(ends))
    grams = gram_hashes(text.astype(np.uint64), length)
    inside = np.zeros(len(text), dtype=bool)
    for string, end in zip(strings, ends, strict=True):
        inside[end - len(string):max(end - length + 1, end - len(string))] = True
    order = suffix_order(text)
    order = order[inside[order]]
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(text), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return [np.flatnonzero(again[end - len(string):end]) for string, end in zip(strings, ends, strict=True)]


def _path_texts(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of each chosen path."""
    wanted = chosen.groupBy("doc").agg(F.collect_list(F.struct("anchor", "branches", "start", "size")).alias("chosen"))

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, rows = batch.slice(at, 200), []
                for doc, text, parts in zip(*part.columns, strict=True):
                    data = text.as_py().encode()
                    rows += [(p["anchor"], p["branches"], doc.as_py(), p["start"],
                              data[p["start"]:p["start"] + p["size"] + length - 1]) for p in parts.as_py()]
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                      names=["anchor", "branches", "doc", "start", "bytes"])

    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return docs.join(wanted, "doc").select("doc", "text", "chosen").mapInArrow(
        sliced, "anchor long, branches long, doc long, start int, bytes binary")


def _hashed_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings among any pieces, each string compared by its hash."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, data in zip(*batch.columns, strict=True):
                edges = gram_hashes(byte_numbers(data.as_py()), length)
                yield pa.record_batch([pa.array(edges.view(np.int64)), pa.array(np.full(len(edges), doc.as_py())),
                                       pa.array((start.as_py() + np.arange(len(edges))).astype(np.int32))],
                                      names=["edge", "doc", "start"])

    edges = pieces.select("doc", "start", "bytes").mapInArrow(hashed, "edge long, doc long, start int").repartition("edge")
    again = edges.groupBy("edge").agg(F.count("*").alias("n")).filter("n > 1")
    return edges.join(again, "edge").select("doc", "start", F.lit(1).alias("size"))


def _sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings among pieces of equal anchor; an anchor's pieces fit into a task's share."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def found() -> pa.RecordBatch:
            rows = []
            for (_, doc, start, _), places in zip(held, repeated_places([h[3] for h in held], length), strict=True):
                for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else []:
                    rows.append((doc, start + int(run[0]), len(run)))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                    pa.array(columns[2], pa.int32())], names=["doc", "start", "size"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[0] != last and size >= _TASK_SYMBOLS // 2:
                    yield found()
                    held, size = [], 0
                last = row[0]
                held.append(row)
                size += len(row[3]) + 1
        if held:
            yield found()

    return pieces.select("anchor", "doc", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(searched, "doc long, start int, size int")


def repeated_spans(docs: DataFrame, length: int, seed: int = 128, most_branches: int = 3000) -> DataFrame:
    """Spans (doc, start, size) of places where ``length`` bytes start that also start anywhere else.

    Anchors with more than ``most_branches`` different surroundings would not fit into one task; their
    strings are compared by hash, spread over all tasks.
    """
    common = common_paths(paths(docs, _byte_reader, length, seed))
    distinct = distinct_paths(common).checkpoint()
    copies = common.join(distinct.filter("places > 1").select("content"), "content").select("doc", "start", "size")
    pieces = _path_texts(docs, branching_paths(distinct), length)
    fitting, crowded = pieces.filter(F.col("branches") <= most_branches), pieces.filter(F.col("branches") > most_branches)
    return copies.unionByName(_sorted_repeats(fitting, length)).unionByName(_hashed_repeats(crowded, length))


def without_repeated_bytes(docs: DataFrame, length: int = 400, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_bytes`` for each row
    of ``docs``. Null and short texts lose nothing. Rows with equal id and text count as one place; null
    ids are returned whole and compared with nothing. Other columns are not read; an empty table gives
    an empty result.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    named = chosen.filter("doc is not null")
    spans = removal_lists(repeated_spans(named, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text, gone in zip(part.column(1), part.column(2), strict=True):
                    data, gone = (text.as_py() or "").encode(), gone.as_py()
                    if not gone:
                        rows.append((len(data), 0, 0, data))
                        continue
                    out = covered(gone, len(data), length)
                    runs = int(out[0]) + int((out[1:] & ~out[:-1]).sum())
                    rows.append((len(data), int(out.sum()), runs, np.frombuffer(data, dtype=np.uint8)[~out].tobytes()))
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch([part.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                      names=["doc", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    # The texts meet their spans as they met their paths, so Spark shuffles them once.
    joined = named.join(spans, "doc", "left").select("doc", "text", "spans").unionByName(
        chosen.filter("doc is null"), allowMissingColumns=True)
    return joined.mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept_bytes binary") \
        .withColumnRenamed("doc", id_column)


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand in more than one place."""
    kept = without_repeated_bytes(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
