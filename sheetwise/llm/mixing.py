"""Mix sources to target weights by Pfair scheduling.

Each source's documents, laid end to end, are cut into blocks of equal size. Block j of a source with
weight w is released at j / w and due at (j + 1) / w, and the earliest deadline among released blocks
goes next. Tasks schedule stretches of the mix side by side, in units of half a block: where a stretch
ends each source is less than one unit off its target share, and inside less than two. So at every point
of the mix it is less than one block off, however long the mix is. A document goes where the unit it
begins in goes; the units that a long document also fills stay empty, so the other sources catch up.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetwise.sources.tables import read_table


def blocks_per_cycle(weights: dict[str, float], cycle: int) -> dict[str, int]:
    """Whole blocks of each source in a cycle: at least one, by largest remainders."""
    if len(weights) > cycle:
        raise ValueError(f"{len(weights)} sources don't fit into a cycle of {cycle} blocks")
    if not all(weight > 0 for weight in weights.values()):
        raise ValueError("every source needs a weight above 0")
    spare, total = cycle - len(weights), sum(weights.values())
    exact = {source: weight / total * spare for source, weight in weights.items()}
    shares = {source: 1 + math.floor(value) for source, value in exact.items()}
    by_rest = sorted(exact, key=lambda source: (math.floor(exact[source]) - exact[source], source))
    for source in by_rest[:cycle - sum(shares.values())]:
        shares[source] += 1
    return shares


def schedule(shares: dict[str, int], slots: int | None = None) -> list[str]:
    """The source of each of the first ``slots`` blocks (by default one cycle), earliest deadline first among the released."""
    cycle = sum(shares.values())
    waiting = [(0, source, 0) for source in sorted(shares)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    order = []
    for now in range(cycle if slots is None else slots):
        while waiting and waiting[0][0] <= now:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * cycle // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        order.append(source)
        heapq.heappush(waiting, ((block + 1) * cycle // shares[source], source, block + 1))
    return order


def stretch_counts(shares: dict[str, int], slots: int, most: int = 10_000, least: int = 1000) -> tuple[int, dict[str, np.ndarray]]:
    """The length of a stretch, and how many slots each source gets in every stretch of a mix of ``slots``.

    A source gets the whole slots of its share in each stretch. The fractions left over are scheduled
    across all stretches, so they never add up to a whole slot. There are at most ``most`` stretches,
    each of at least ``least`` slots.
    """
    cycle = sum(shares.values())
    length = max(least, -(-slots // most))
    stretches = -(-slots // length)
    counts = {source: np.full(stretches, share * length // cycle) for source, share in shares.items()}
    rests = {source: share * length % cycle for source, share in shares.items() if share * length % cycle}
    each = sum(rests.values()) // cycle
    for at, source in enumerate(schedule(rests, each * stretches)):
        counts[source][at // each] += 1
    return length, counts


def slot_plan(spark: SparkSession, length: int, counts: list[np.ndarray]) -> DataFrame:
    """The slot of every block of every source (``number`` in ``counts``, ``block``), each stretch scheduled in a task."""
    ends = np.cumsum(counts, axis=1)
    rows = [(n, (ends[:, n] - got).tolist(), got.tolist()) for n, got in enumerate(np.transpose(counts))]

    def scheduled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stretch, first, got in batch.itertuples(index=False):
                order = np.array(schedule({number: int(n) for number, n in enumerate(got) if n}))
                slots = np.argsort(order, kind="stable")
                number = order[slots]
                block = np.arange(length) - (np.cumsum(got) - got)[number] + np.asarray(first)[number]
                yield pd.DataFrame({"number": number, "block": block, "slot": stretch * length + slots})

    stretches = spark.createDataFrame(rows, "stretch long, first array<long>, got array<long>")
    return stretches.mapInPandas(scheduled, "number long, block long, slot long")


def mix_plan(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.9,
             block_size: int = 100_000, cycle: int = 10**12, bucket_rows: int = 20_000) -> DataFrame:
    """Order documents (doc_id, text, source) so that every stretch of the mix has the target weights.

    Weights are shares of characters by source, kept as multiples of 1 / ``cycle``; by default each
    source's size to the ``power``, which lifts small sources. The mix is as long as it takes to use every
    document once; a source that runs out before starts again with its first document, so no document is
    dropped and the shares hold to the end. Returns one row per use: ``slot`` (the place in the mix,
    counted in half blocks), ``source``, doc_id and ``turn`` (0 for the first use). Null sources count as the source '';
    null texts have size 0, and sources without any text are used once; rows with one doc_id move
    together; an empty table gives an empty plan.
    """
    spark = docs.sparkSession
    units = (docs.groupBy("doc_id").agg(F.min(F.coalesce("source", F.lit(""))).alias("source"),
                                        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")).checkpoint())
    facts = {row["source"]: row for row in units.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    if not facts:
        return spark.createDataFrame([], f"slot long, source string, doc_id {docs.schema['doc_id'].dataType.simpleString()}, turn long")
    if weights is None:
        weights = {source: max(row["size"], 1) ** power for source, row in facts.items()}
    shares = blocks_per_cycle({source: weights[source] for source in facts}, cycle)
    # The length of the mix in characters, and each source's part of it.
    length = max(-(-row["size"] * cycle // shares[source]) for source, row in facts.items())
    parts = {source: max(row["size"], length * shares[source] // cycle) if row["size"] else 0 for source, row in facts.items()}
    unit = max(1, block_size // 2)
    blocks = {source: max(1, -(-part // unit)) for source, part in parts.items()}
    names = sorted(shares)
    stretch, counts = stretch_counts(shares, -(-length // unit) or 1)
    plan = slot_plan(spark, stretch, [counts[source] for source in names])
    # A source's last one or two blocks may be due after the end, and follow there.
    late = [(n, block) for n, source in enumerate(names) for block in range(int(counts[source].sum()), blocks[source])]
    end = stretch * len(counts[names[0]])
    if late:
        plan = plan.union(spark.createDataFrame([(*row, end + at) for at, row in enumerate(late)], plan.schema))

    # Large sources are cut into buckets, which lie one after the other.
    sources = spark.createDataFrame([(n, s, -(-facts[s]["n"] // bucket_rows), facts[s]["size"], parts[s], blocks[s]) for n, s in enumerate(names)],
                                    "number long, source string, buckets long, total long, part long, blocks long")
    dealt = (units.join(F.broadcast(sources), "source")
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), "buckets")).withColumn("order", F.xxhash64("doc_id", F.lit("order"))))
    sizes = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("filled"))
    before = sizes.select("source", "bucket", (F.sum("filled").over(Window.partitionBy("source").orderBy("bucket")) - F.col("filled")).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id")
    laid = (dealt.withColumn("local", F.sum("size").over(within) - F.col("size")).join(before, ["source", "bucket"])
            .withColumn("start", F.col("before") + F.col("local")))

    # A document is used as often as its source's part of the mix begins it anew.
    last = F.expr("if(total > 0, greatest((part - 1 - start) div total, 0), 0)")
    used = (laid.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("block", F.expr(f"least((start + turn * total) div {unit}, blocks - 1)")))
    return used.join(plan, ["number", "block"]).select("slot", "source", "doc_id", "turn")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents in mixed order, columns unchanged; documents used again appear again.

    Further columns may have any name. Nulls, empty texts, repeated rows and empty tables are treated as by ``mix_plan``.
    """
    plan = mix_plan(docs, **settings).select("slot", F.col("doc_id").alias("id"))
    rows = docs.select(F.struct("*").alias("document"))
    placed = rows.join(plan, F.col("document.doc_id").eqNullSafe(F.col("id")))
    return placed.repartitionByRange("slot").sortWithinPartitions("slot", "id").select("document.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mixing plan of all documents of a folder."""
    return mix_plan(read_table(spark, root, "documents"))
