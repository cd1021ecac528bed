"""Pack documents into training sequences by vector best fit.

Each sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). A piece may enter only where all three suffice, and of those places it takes the best by
the chosen rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.tokens import token_pieces
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table


@dataclass(frozen=True)
class Capacity:
    """Limits of a sequence, and how much each of them weighs when a piece picks its place.

    ``rule`` is "norm" (least weighted norm of what stays free) or "dot" (largest weighted dot product
    of the piece's needs with what is free). By default the last two limits never bind.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece, longest pieces first."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    weights = np.array(capacity.weights)[:, None]
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / limits[:, None]
    if len(lengths) and needs.max() > 1:
        raise ValueError("a piece is larger than an empty sequence")
    least = needs.min(axis=1) if len(lengths) else None
    slack = 1e-12
    numbers = np.empty(len(lengths), dtype=np.int64)
    free, names, opened = np.empty((3, 0)), np.empty(0, dtype=np.int64), 0
    for item in np.argsort(-lengths, kind="stable"):
        need = needs[:, item:item + 1]
        rest = free - need
        fits = np.flatnonzero((rest >= -slack).all(axis=0))
        if not len(fits):
            numbers[item] = opened
            left = 1 - need
            if (left[:, 0] >= least - slack).all():
                free, names = np.append(free, left, axis=1), np.append(names, opened)
            opened += 1
            continue
        if capacity.rule == "dot":
            place = fits[np.argmax((weights * need * free[:, fits]).sum(axis=0))]
        else:
            place = fits[np.argmin((weights * rest[:, fits] ** 2).sum(axis=0))]
        numbers[item] = names[place]
        free[:, place] = rest[:, place]
        if (rest[:, place] < least - slack).any():
            free, names = np.delete(free, place, axis=1), np.delete(names, place)
    return numbers


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` of at least 1.

    Groups of about ``group_rows`` pieces, dealt at random, are packed side by side. Sequences left
    with over 2% of their tokens free are opened again and their pieces packed anew together, so the
    loss does not grow with the number of groups. Rows may repeat: each is a piece of its own. All
    columns of ``pieces`` return; those named like an added column are replaced. An empty table
    gives an empty result.
    """
    plain = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"), F.col("length").cast("long")).checkpoint()
    columns = plain.schema.add("sequence_id", "long").add("offset", "long").add("loose", "boolean")

    def packed(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        numbers = best_fit(lengths, capacity)
        order = np.argsort(numbers, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(numbers[order], np.arange(numbers.max() + 1))
        offsets = np.empty(len(order), dtype=np.int64)
        offsets[order] = before - before[first][numbers[order]]
        filled = np.bincount(numbers, weights=lengths)[numbers]
        names = (group["group"][0].as_py() << 32) + numbers
        return (group.drop(["group"]).append_column("sequence_id", pa.array(names))
                .append_column("offset", pa.array(offsets))
                .append_column("loose", pa.array(filled < 0.98 * capacity.tokens)))

    def dealt(rows: DataFrame, first: int) -> tuple[DataFrame, int]:
        groups = -(-rows.count() // group_rows)
        group = F.floor(F.rand(17) * groups).cast("long") + first
        return (rows.withColumn("group", group).groupBy("group")
                .applyInArrow(packed, columns)), first + groups

    once, used = dealt(plain, 0)
    once = once.checkpoint()
    loose = once.filter("loose").drop("sequence_id", "offset", "loose")
    again, _ = dealt(loose, used)
    return once.filter("not loose").unionByName(again).select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents of a folder into sequences of at most 4096 tokens; a checksum stands for each piece's ids."""
    packed = packed_texts(read_table(spark, root, "documents"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_texts(docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Encode ``docs`` and pack them; returns each piece with its place and its token ids.

    The ids of a sequence are those of its pieces in the order of ``offset``. Only the lengths travel
    through packing; the ids wait in compressed files in the shared folder and join their places
    afterwards, by a number that each piece has for itself.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "packing")
    numbered = token_pieces(docs, tokenizer, capacity.tokens).withColumn("row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    places = pack(pieces.select("row", "length"), capacity).drop("length").checkpoint()
    return pieces.join(places, "row").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
