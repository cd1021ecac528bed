"""Near copies by circulant MinHash, banding and exact Jaccard verification.

Two permutations of the 32-bit numbers make the whole signature: the first shuffles a document's
shingles, the second is applied once for each coordinate, shifted circularly by the coordinate's
number. Documents that agree on a band of coordinates become candidates, and links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.components import components
from sheetwise.llm.grams import WordNumbers, gram_hashes, mixed
from sheetwise.llm.keys import with_group_facts
from sheetwise.sources.tables import read_table

_SECOND = np.uint32(0x85EBCA6B)
_THIRD = np.uint32(0xC2B2AE35)
_BAND = np.uint64(0x94D049BB133111EB)
#: Bits of the parity map, a power of two.
_PARITIES = 1024


@dataclass(frozen=True)
class NearCopySettings:
    """Shingle length in words, least similarity in percent, and the bands of the signature.

    With 60 bands of 6 coordinates a pair at 75% misses all bands with a chance of 8 in a million, and
    pairs below 30% rarely meet, so documents that only share a common passage cost little.
    """

    words: int = 5
    percent: int = 75
    bands: int = 60
    rows: int = 6
    turns: int = 1


def shingles(text: str | None, numbers: WordNumbers, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, A-Z lower-cased; a shorter text is one run."""
    words = numbers.of((text or "").encode().lower().split())
    return np.unique(gram_hashes(words, min(length, len(words)))) if len(words) else words


def signature(members: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash of a set: ``size`` least values of one permutation under circular shifts."""
    first, shifts = (mixed(members) >> np.uint64(32)).astype(np.uint32), np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(first), 256):
        values = first[at:at + 256] + shifts
        values *= _SECOND
        values ^= values >> np.uint32(15)
        values *= _THIRD
        np.minimum(least, values.min(axis=1), out=least)
    return least


def parities(members: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each of 1,024 places, 64 places in a number.

    Members of both sets cancel out, so two maps never differ in more places than their sets in members.
    """
    odd = np.bincount((members & np.uint64(_PARITIES - 1)).astype(np.int64), minlength=_PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _near_enough(left: str, right: str, settings: NearCopySettings) -> Column:
    """False only for pairs whose parity maps differ in more places than similar enough sets can."""
    apart = F.lit(0)
    for at in range(_PARITIES // 64):
        apart += F.bit_count(F.col(f"{left}.parities_{at}").bitwiseXOR(F.col(f"{right}.parities_{at}")))
    return apart * (100 + settings.percent) <= (F.col(f"{left}.size") + F.col(f"{right}.size")) * (100 - settings.percent)


def _unpacked(name: str, size: int) -> list[Column]:
    """The numbers of an array as columns, which keep a join's condition small enough to be compiled."""
    return [F.coalesce(F.col(name)[at], F.lit(0).cast("long")).alias(f"{name}_{at}") for at in range(size)]


def _signatures(docs: DataFrame, settings: NearCopySettings) -> DataFrame:
    """Each row's id, set size, set key (a 128-bit hash of the set), one number for each band, and parities."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, places = WordNumbers(), np.arange(1, settings.bands + 1, dtype=np.uint64)
        for batch in batches:
            sizes, keys, bands, maps = [], [], [], []
            for text in batch.column(1):
                members = shingles(text.as_py(), numbers, settings.words)
                sizes.append(len(members))
                keys.append(xxhash.xxh3_128_digest(members.tobytes()))
                if len(members):
                    rows = signature(members, settings.bands * settings.rows).reshape(settings.bands, settings.rows)
                    band = places
                    for column in rows.T:
                        band = mixed(band * _BAND + column)
                    bands.append(band.view(np.int64))
                    maps.append(parities(members).view(np.int64))
                else:
                    maps.append(None)
                    bands.append(np.empty(0, dtype=np.int64))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64())), pa.array(maps, pa.list_(pa.int64()))],
                                  names=["id", "size", "key", "bands", "parities"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(signed, f"id {kind}, size long, key binary, bands array<long>, parities array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The full shingle set (packed, sorted) of each wanted document, made anew from its text."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(text.as_py(), numbers, length).tobytes() for text in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], names=["node", "members"])

    texts = docs.join(wanted.withColumnRenamed("node", "id"), "id", "left_semi").select("id", "text")
    return texts.mapInArrow(packed, f"node {docs.schema['id'].dataType.simpleString()}, members binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of documents whose sets are similar enough."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (one, other))
                both = len(left) + len(right) - len(np.union1d(left, right))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("right")), "b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return full.select("a", "b", "left", "right").mapInArrow(confirmed, f"a {kind}, b {kind}")


def _nearby_least(links: DataFrame, steps: int = 2) -> DataFrame:
    """Name each linked node by the smallest node within a few steps, so nodes of equal name are connected.

    Members of a group mostly link to the same few nodes, so two steps name most of a group alike at a
    small part of the cost of whole components.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    named = both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
    for _ in range(steps - 1):
        named = both.join(named.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("component").alias("component"))
    return named.withColumnRenamed("a", "node")


def _placed(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Bucket members with the component that each belongs to so far."""
    return shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _hub_pairs(placed: DataFrame, order: Column) -> DataFrame:
    """Pairs of one member of each bucket's largest component with the members outside that component.

    ``order`` chooses the member: the one where it is largest.
    """
    parts = (placed.withColumn("order", order).groupBy("bucket", "component")
             .agg(F.count("*").alias("n"), F.max(F.struct("order", "node")).alias("hub")))
    hubs = (parts.groupBy("bucket").agg(F.max(F.struct("n", "hub", "component")).alias("top"), F.count("*").alias("parts"))
            .filter("parts > 1").select("bucket", "top.hub.node", "top.component").toDF("bucket", "a", "main"))
    return placed.join(hubs, "bucket").filter("component != main").select("a", F.col("node").alias("b"))


def near_copies(docs: DataFrame, settings: NearCopySettings = NearCopySettings(), id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (whether the row's id is that one). Documents with equal sets are one node of
    the graph. In each bucket nodes are first compared with one of them only, in a few turns; pairs
    that share a bucket but aren't known to be connected after that are all compared, first by parity
    maps, which rule out no similar pair, and then in full. So groups of thousands of near copies need few
    full comparisons and no link between documents of one bucket is lost. Documents without words, null texts
    included, and rows with a null id stay alone. Repeated ids count as one document; other columns are not
    read; an empty table gives an empty result.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = _signatures(chosen, settings).checkpoint()
    linkable = signed.filter("size > 0 and id is not null")
    copies = with_group_facts(linkable.select("id", "size", "key"), ["key"], F.col("id"), "node", "copies", "id").checkpoint()
    nodes = linkable.join(copies.filter("id = node").select("id").distinct(), "id").select(F.col("id").alias("node"), "size", "bands",
                                                                          "parities")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    met = members.join(buckets, "bucket").checkpoint()
    shared = met.select("bucket", "node")
    # A node that meets many others is near the middle of its group and links to most of it.
    facts = met.groupBy("node").agg(F.sum("n").alias("meets")).checkpoint()
    sizes = nodes.select("node", "size").join(facts, "node", "left_semi").checkpoint()
    sets = _shingle_sets(chosen, facts.select("node"), settings.words).checkpoint()

    def tested(pairs: DataFrame) -> DataFrame:
        """Links among the pairs, those left out whose sizes alone rule the similarity out."""
        sized = pairs.distinct().checkpoint().join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
        enough = 100 * F.least("size_a", "size_b") >= settings.percent * F.greatest("size_a", "size_b")
        return _linked(sized.filter(enough).select("a", "b"), sets, settings.percent).checkpoint()

    alone = shared.join(facts, "node").withColumn("component", F.col("node"))
    # Names and pairs are checkpointed by themselves: Spark's driver holds a plan's stages all at once, so plans stay short.
    links = tested(_hub_pairs(alone, F.col("meets")))
    for turn in range(settings.turns):
        placed = _placed(shared, _nearby_least(links).checkpoint())
        links = links.unionByName(tested(_hub_pairs(placed, F.xxhash64("node", "bucket", F.lit(turn)))))
    placed = _placed(shared, _nearby_least(links).checkpoint())
    split = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("bucket"))
    filters = nodes.select("node", "size", *_unpacked("parities", _PARITIES // 64))
    rest = placed.join(split, "bucket").join(filters, "node").checkpoint()
    across = (rest.alias("l").join(rest.alias("r"), "bucket")
              .filter(F.expr("l.node < r.node and l.component != r.component") & _near_enough("l", "r", settings))
              .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
    whole = components(links.unionByName(tested(across)))

    # Nodes are named by their smallest id, so a component's name is the smallest id that it holds.
    linked = (copies.join(whole, "node", "left")
              .select("id", "size", F.coalesce("component", "node").alias("component_id")))
    others = signed.filter("size = 0 or id is null").select("id", "size", F.col("id").alias("component_id"))
    result = linked.unionByName(others)
    return result.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents of a folder."""
    return near_copies(read_table(spark, root, "documents"))
