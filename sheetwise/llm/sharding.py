"""Cut a corpus into shards of equal size by histogram sort.

Documents are ordered by a key. Each task counts the bytes of its documents between probe keys; the
sums show between which probes a shard must end, and new probes are set there until every end is exact
enough. Only then do the documents move, once, each to its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.sources.tables import read_table

_KEYS = 1 << 62
_ID_BITS = (1 << 24) - 1


def sort_key(text: Column, doc: Column) -> Column:
    """A number below 2^62 that spreads documents evenly, with equal texts side by side."""
    return F.xxhash64(text).bitwiseAND(F.lit(_KEYS - 1 - _ID_BITS)).bitwiseOR(F.xxhash64(doc).bitwiseAND(F.lit(_ID_BITS)))


def counts_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of ``keys`` (key, size) with a key below each of the sorted probes."""
    shared = keys.sparkSession.sparkContext.broadcast(probes)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = shared.value
        size, rows = np.zeros(len(edges) + 1, dtype=np.int64), np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column(0).to_numpy(), side="right")
            rows += np.bincount(at, minlength=len(rows))
            # Sums of whole numbers in a batch stay far below 2^53, where floats are exact.
            size += np.bincount(at, batch.column(1).to_numpy(), minlength=len(rows)).astype(np.int64)
        used = np.flatnonzero(rows)
        yield pa.record_batch([pa.array(used), pa.array(size[used]), pa.array(rows[used])], names=["bin", "size", "n"])

    binned_rows = keys.select("key", "size").mapInArrow(binned, "bin long, size long, n long")
    size, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
    for row in binned_rows.groupBy("bin").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
        size[row["bin"]], rows[row["bin"]] = row["size"], row["n"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def splitters(keys: DataFrame, pieces: int, tolerance: float, probes: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Keys that end each piece but the last, and the number of rows below each.

    An end is good enough when its bytes miss the exact share by at most ``tolerance`` of a piece, or when
    a single document or key lies between the two nearest probes. The driver holds ``probes`` numbers for
    each piece and turn.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    at, size, rows = np.array([0, _KEYS]), np.array([0, total[0]]), np.array([0, total[1]])
    targets = np.array([total[0] * piece // pieces for piece in range(1, pieces)], dtype=np.int64)
    while True:
        high = np.clip(np.searchsorted(size, targets), 1, len(at) - 1)
        low = high - 1
        nearest = np.where(targets - size[low] <= size[high] - targets, low, high)
        rough = np.abs(size[nearest] - targets) > tolerance * total[0] / pieces
        unsure = rough & (rows[high] - rows[low] > 1) & (at[high] - at[low] > 1)
        if not unsure.any():
            return at[nearest], rows[nearest]
        gaps = np.unique(low[unsure])
        width = at[gaps + 1] - at[gaps]
        steps = np.arange(1, probes + 1)
        new = at[gaps, None] + np.maximum(width // (probes + 1), 1)[:, None] * steps
        new = np.unique(new[new < at[gaps + 1, None]])
        more_size, more_rows = counts_below(keys, new)
        order = np.argsort(np.concatenate((at, new)), kind="stable")
        at, size, rows = (np.concatenate(x)[order] for x in ((at, new), (size, more_size), (rows, more_rows)))


def sharded(docs: DataFrame, shards: int = 24, tolerance: float = 0.001, piece_bytes: int = 64 << 20,
            most_pieces: int = 20_000) -> DataFrame:
    """Give every document (doc_id, text) its ``shard`` and ``slot``, with shards of equal size.

    A document's size is its text's bytes and 8 more. A shard misses its exact share by ``tolerance`` or
    by about one document at most. Equal texts stand side by side, so their group is only cut where a
    shard ends. Slots count from 0 without gaps. Large shards are sorted in pieces of ``piece_bytes``, or
    larger ones beyond ``most_pieces``, so no task takes a whole shard. Null texts count as empty, null ids as any
    other id; rows that repeat an id and its text can't be parted; an empty table gives an empty result.
    Columns of ``docs`` stay, but for those named shard or slot.
    """
    text = F.coalesce("text", F.lit(""))
    key, size = sort_key(text, F.col("doc_id")), F.octet_length(text).cast("long") + 8
    keys = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(1, min(-(-total // (shards * piece_bytes)), most_pieces // shards))
    ends, rows = splitters(keys, shards * parts, tolerance)
    shared = docs.sparkSession.sparkContext.broadcast(ends)

    @F.pandas_udf("int")
    def piece_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(), side="right"))

    starts = np.concatenate(([0], rows))
    pieces = [(piece, piece // parts, int(starts[piece] - starts[piece - piece % parts])) for piece in range(shards * parts)]
    places = docs.sparkSession.createDataFrame(pieces, "piece int, shard int, before long")
    laid = docs.select(F.struct("*").alias("doc"), key.alias("key")).withColumn("piece", piece_of("key"))
    nth = F.row_number().over(Window.partitionBy("piece").orderBy("key", "doc.doc_id"))
    return (laid.withColumn("nth", nth).join(F.broadcast(places), "piece")
            .select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in ("shard", "slot")],
                    "shard", (F.col("before") + F.col("nth") - 1).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents of a folder in 24 shards of equal size; texts are returned as checksums."""
    text = F.coalesce("text", F.lit(""))
    placed = sharded(read_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select("doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
