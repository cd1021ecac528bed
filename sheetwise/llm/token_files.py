"""Compressed token files: range asymmetric numeral coding with shared frequency tables.

A dataset is a folder of blocks. A block holds whole documents in ascending id order and decodes on
its own. Its tokens are dealt to interleaved lanes, each lane a 64-bit coder state, all writing to one
stream of 32-bit words. Neighbouring blocks share one static frequency table, counted over all their
tokens before any is coded. Checkpoints keep the lanes' states and the place in the stream, so
decoding can start inside a block, and a CRC-32 guards the stream. Blocks are rows of Parquet files,
which Spark writes and reads in any shared store, commits whole or not at all, and in which a table
that repeats from row to row is stored once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetwise.llm.tokens import WordIds, default_tokenizer
from sheetwise.session import run_dir
from sheetwise.sources.tables import read_table

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class Coder:
    """Frequencies of all tokens that occur, scaled to a total of 2^bits, and their running sums."""

    frequencies: np.ndarray
    bits: int = 20
    lanes: int = 256

    @classmethod
    def from_counts(cls, counts: np.ndarray, bits: int = 20, lanes: int = 256) -> Coder:
        """Scale counts so that every token that occurs keeps at least 1."""
        seen = counts > 0
        spare = (1 << bits) - int(seen.sum())
        if spare < 0:
            raise ValueError(f"{int(seen.sum())} tokens don't fit into tables of 2^{bits}")
        scaled = seen + (counts / max(counts.sum(), 1) * spare).astype(np.int64)
        if seen.any():
            scaled[np.argmax(counts)] += (1 << bits) - scaled.sum()
        return cls(scaled.astype(np.uint64), bits, lanes)

    def starts(self) -> np.ndarray:
        return (np.cumsum(self.frequencies) - self.frequencies).astype(np.uint64)

    def encode(self, tokens: np.ndarray, every: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """The word stream, and a row (step, words before it, lane states) for every ``every`` steps."""
        bits, starts, states = np.uint64(self.bits), self.starts(), np.full(self.lanes, _LOW)
        full_from = self.frequencies << np.uint64(63 - self.bits)
        written, total, marks = [], 0, []
        for step in range(-(-len(tokens) // self.lanes) - 1, -1, -1):
            part = tokens[step * self.lanes:(step + 1) * self.lanes]
            state = states[:len(part)]
            full = state >= full_from[part]
            words = state[full].astype(np.uint32)
            state = np.where(full, state >> _WORD, state)
            turns, rest = np.divmod(state, self.frequencies[part])
            states[:len(part)] = (turns << bits) + rest + starts[part]
            written.append(words)
            total += len(words)
            if step % every == 0:
                marks.append(np.concatenate((np.array([step, total], dtype=np.uint64), states)))
        stream = np.concatenate(written[::-1]) if written else np.empty(0, dtype=np.uint32)
        rows = np.array(marks[::-1], dtype=np.uint64).reshape(-1, self.lanes + 2)
        rows[:, 1] = total - rows[:, 1]
        return stream, rows

    def decode(self, stream: np.ndarray, marks: np.ndarray, size: int, first: int = 0,
               lookup: np.ndarray | None = None) -> np.ndarray:
        """Tokens from place ``first`` to the end of a block of ``size`` tokens, from the nearest checkpoint."""
        if lookup is None:
            lookup = self.lookup()
        if first >= size:
            return np.empty(0, dtype=lookup.dtype)
        mark = marks[np.searchsorted(marks[:, 0], first // self.lanes, side="right") - 1]
        begin, at, states = int(mark[0]), int(mark[1]), mark[2:].copy()
        bits, mask, starts = np.uint64(self.bits), np.uint64((1 << self.bits) - 1), self.starts()
        out = np.empty(size - begin * self.lanes, dtype=lookup.dtype)
        for place in range(0, len(out), self.lanes):
            state = states[:len(out) - place]
            slot = state & mask
            part = lookup[slot]
            state = self.frequencies[part] * (state >> bits) + slot - starts[part]
            short = np.flatnonzero(state < _LOW)
            state[short] = (state[short] << _WORD) | stream[at:at + len(short)]
            at += len(short)
            states[:len(state)] = state
            out[place:place + self.lanes] = part
        return out[first - begin * self.lanes:]

    def lookup(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.frequencies), dtype=np.int32), self.frequencies.astype(np.int64))


_BLOCK = ("part int, block int, first_token long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "frequencies binary, checkpoints binary, stream binary, checksum long")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, block_tokens: int = 1 << 20,
                      table_tokens: int = 1 << 24) -> None:
    """Encode every text (null: empty) of ``docs`` (doc_id, text) to a new dataset at ``path``.

    Files and blocks follow ascending doc_id, null ids first. A block closes once it has
    ``block_tokens`` tokens; blocks share a frequency table until it covers ``table_tokens`` tokens,
    which also bounds what a task holds. An empty table gives a dataset without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordIds(tokenizer or default_tokenizer()), TaskContext.get().partitionId()
        ids, texts, held, place = [], [], 0, (0, 0)

        def coded() -> Iterator[pa.RecordBatch]:
            nonlocal place
            counts = np.zeros(0, dtype=np.int64)
            for text in texts:
                found = np.bincount(np.frombuffer(text, dtype="<u4"), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
            code = Coder.from_counts(counts)
            ends = np.cumsum([len(text) // 4 for text in texts])
            begin = 0
            while begin < len(texts):
                block, first = place
                before = ends[begin - 1] if begin else 0
                end = min(int(np.searchsorted(ends, before + block_tokens)) + 1, len(texts))
                stream, marks = code.encode(np.frombuffer(b"".join(texts[begin:end]), dtype="<u4"))
                data, size = stream.astype("<u4").tobytes(), int(ends[end - 1] - before)
                row = [part, block, first, size, ids[begin:end], [len(text) // 4 for text in texts[begin:end]],
                       code.frequencies.astype("<u4").tobytes(), marks.astype("<u8").tobytes(), data, zlib.crc32(data)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)],
                                                 schema=schema)
                place, begin = (block + 1, first + size), end

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(name.as_py())
                texts.append(words.of(text.as_py()))
                held += len(texts[-1]) // 4
                if held >= table_tokens:
                    yield from coded()
                    ids, texts, held = [], [], 0
        if ids:
            yield from coded()

    schema = to_arrow_schema(StructType.fromDDL(_BLOCK))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, _BLOCK).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dataset: doc_id, ``start`` (ids of all documents before it), ``n_tokens``, packed ``ids``.

    Blocks decode side by side; a damaged one raises an error.
    """
    blocks = spark.read.parquet(path)
    # One row for each file part, so the running total is over few rows.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    placed = blocks.join(parts.select("part", before.alias("before")), "part").select(
        (F.col("before") + F.col("first_token")).alias("first"), "tokens", "doc_ids", "doc_tokens", "frequencies",
        "checkpoints", "stream", "checksum")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            for row in range(batch.num_rows):
                first, size, ids, lengths, frequencies, marks, stream, checksum = (c[row] for c in batch.columns)
                data = stream.as_py()
                if zlib.crc32(data) != checksum.as_py():
                    raise ValueError(f"the token block from {first} on is damaged")
                if frequencies.as_py() != table:
                    table = frequencies.as_py()
                    code = Coder(np.frombuffer(table, dtype="<u4").astype(np.uint64))
                    lookup = code.lookup()
                tokens = code.decode(np.frombuffer(data, dtype="<u4"),
                                     np.frombuffer(marks.as_py(), dtype="<u8").reshape(-1, code.lanes + 2),
                                     size.as_py(), lookup=lookup).astype("<u4")
                counts = np.array(lengths.as_py(), dtype=np.int64)
                ends = np.cumsum(counts)
                packed = [tokens[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)]
                yield pa.record_batch([pa.array(ids.as_py(), pa.int64()), pa.array(first.as_py() + ends - counts),
                                       pa.array(counts), pa.array(packed, pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents of a folder to token files, read them back, and describe what they hold."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
