"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search in it.

The graph starts from random partitions, whose vectors are compared among themselves. Then, in turns,
the neighbours of each node are introduced to each other through joins, and every node keeps the best
it has met, until few edges change. Vectors are padded by one component so that all have equal length;
among vectors of similar length the nearest are then those of largest inner product. Distances don't change when the mean
is taken off, which keeps the random planes amid the vectors. A query starts at its own node and expands
the best nodes it has seen, until it has expanded them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.llm.keys import with_group_facts
from sheetwise.sources.tables import read_table


@dataclass(frozen=True)
class GraphSettings:
    """``degree`` neighbours for each node; ``trees`` partitions of ``leaf`` vectors; then turns of joins.

    The turns end when at most the share ``unsettled`` of all edges is new. A search ends when the best
    ``width`` nodes it has seen are all expanded.
    """

    degree: int = 32
    trees: int = 12
    leaf: int = 2000
    unsettled: float = 0.01
    met: int = 40
    width: int = 48


def usable(vector: Column) -> Column:
    """Neither null nor zero, without null or non-finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & whole & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Half the squared distance of each pair, negative."""
    return left @ right.T - np.einsum("ij,ij->i", left, left)[:, None] / 2 - np.einsum("ij,ij->i", right, right) / 2


def _best(keys: np.ndarray, matrix: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Each row's ``count`` largest finite entries as (row key, column key, value)."""
    count = min(count, matrix.shape[1])
    at = np.argpartition(-matrix, count - 1, axis=1)[:, :count]
    values = np.take_along_axis(matrix, at, axis=1)
    keep = np.isfinite(values)
    return np.repeat(keys, count).reshape(-1, count)[keep], keys[at][keep], values[keep]


def _edges(node: np.ndarray, other: np.ndarray, likeness: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(node), pa.array(other), pa.array(likeness.astype(np.float32))],
                           names=["node", "other", "likeness"])


_EDGES = "node long, other long, likeness float"


def _first_edges(points: DataFrame, size: int, count: int, settings: GraphSettings) -> DataFrame:
    """Best neighbours within random partitions, made by the signs of random projections."""
    bits = max(0, int(np.log2(max(count / settings.leaf, 1))))
    planes = np.random.default_rng(5).standard_normal((settings.trees, bits, size)).astype(np.float32)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            for tree in range(settings.trees):
                code = ((vectors @ planes[tree].T > 0) << np.arange(bits)).sum(axis=1) * settings.trees + tree
                yield pa.record_batch([pa.array(code.astype(np.int64)), *batch.columns], names=["code", "node", "point"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, code = [], None
        for batch in batches:
            codes, nodes, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if codes[a] != code and held:
                    yield from leaves(held)
                    held = []
                code = codes[a]
                for at in range(a, b, settings.leaf):
                    held.append((nodes[at:min(at + settings.leaf, b)], vectors[at:min(at + settings.leaf, b)]))
                    if sum(len(n) for n, _ in held) >= 2 * settings.leaf:
                        yield from leaves(held)
                        held = []
        if held:
            yield from leaves(held)

    def leaves(held: list) -> Iterator[pa.RecordBatch]:
        nodes, vectors = (np.concatenate(x) for x in zip(*held, strict=True))
        for at in range(0, len(nodes), 500):
            likeness = _likeness(vectors[at:at + 500], vectors)
            likeness[np.arange(len(likeness)), np.arange(at, at + len(likeness))] = -np.inf
            count = min(settings.degree // 2, len(nodes))
            best = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
            values = np.take_along_axis(likeness, best, axis=1)
            keep = np.isfinite(values)
            yield _edges(np.repeat(nodes[at:at + 500], count).reshape(-1, count)[keep], nodes[best][keep], values[keep])

    dealt = points.mapInArrow(coded, "code long, node long, point array<float>")
    # Each code belongs to one tree, so partitions above the leaf size are cut differently in every tree.
    return dealt.repartition("code").sortWithinPartitions("code", F.xxhash64("node", "code")).mapInArrow(compared, _EDGES)


def _nearest(edges: DataFrame, degree: int) -> DataFrame:
    """Each node's best distinct neighbours; ``new`` tells those that no earlier turn has used."""
    once = edges.groupBy("node", "other").agg(F.max("likeness").alias("likeness"), F.min("new").alias("new"))
    order = Window.partitionBy("node").orderBy(F.desc("likeness"), "other")
    return once.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= degree).drop("nth")


def _introduced(graph: DataFrame, points: DataFrame, settings: GraphSettings) -> DataFrame:
    """Pairs of nodes that are neighbours of one node, or have it as one, if at least one of these ties is new."""
    both = graph.select("node", "other", "new").unionByName(
        graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "new"))
    both = both.groupBy("node", "other").agg(F.max("new").alias("new"))
    order = Window.partitionBy("node").orderBy(F.desc("new"), F.xxhash64("node", "other"))
    sampled = both.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= settings.met).drop("nth")
    # A list with room left takes anyone.
    full = F.count("*") >= settings.degree
    worst = graph.groupBy("node").agg(F.when(full, F.min("likeness")).otherwise(F.lit(float("-inf"))).alias("worst"))
    facts = points.join(worst, "node").withColumnRenamed("node", "other")

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = batch if rest is None else pa.concat_batches([rest, batch])
            hosts = table.column(0).to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(hosts)) + 1))
            rest = table.slice(int(cuts[-1]))
            yield from groups(table.slice(0, int(cuts[-1])), np.append(cuts[:-1], cuts[-1]))
        if rest is not None:
            yield from groups(rest, np.array([0, rest.num_rows]))

    def groups(table: pa.RecordBatch, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        guests, new, worst = (table.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        vectors, found = _matrix(table.column(4)), []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1 and new[a:b].any():
                likeness = _likeness(vectors[a:b], vectors[a:b])
                skip = ~(new[a:b, None] | new[None, a:b]) | (likeness <= worst[a:b, None])
                np.fill_diagonal(skip, True)
                likeness[skip] = -np.inf
                found.append(_best(guests[a:b], likeness, 6))
        if found:
            yield _edges(*(np.concatenate(x) for x in zip(*found, strict=True)))

    rows = sampled.join(facts, "other").select("node", "other", "new", "worst", "point")
    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(met, _EDGES)


def _centred(points: DataFrame) -> DataFrame:
    """The points with their mean taken off."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _matrix(batch.column(0)).sum(axis=0, dtype=float)
                yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), batch.num_rows))],
                                      names=["at", "total", "n"])

    sums = points.select("point").mapInArrow(summed, "at long, total double, n long").groupBy("at")
    mean = np.array([row["mean"] for row in sums.agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("at").collect()])

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rest = (_matrix(batch.column(1)) - mean).astype(np.float32)
                ends = pa.array(np.arange(0, rest.size + 1, rest.shape[1], dtype=np.int32))
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rest.ravel()))], names=["node", "point"])

    return points.select("node", "point").mapInArrow(moved, "node long, point array<float>").checkpoint()


def neighbour_graph(points: DataFrame, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """NN-descent graph (node, other, likeness) of vectors of equal length (node, point)."""
    points = _centred(points)
    count, size = points.agg(F.count("*"), F.max(F.size("point"))).first()
    first = _first_edges(points, size or 0, count, settings).withColumn("new", F.lit(True))
    graph = _nearest(first, settings.degree).checkpoint()
    while graph.filter("new").count() > settings.unsettled * graph.count():
        more = _introduced(graph, points, settings).withColumn("new", F.lit(True))
        graph = _nearest(graph.withColumn("new", F.lit(False)).unionByName(more), settings.degree).checkpoint()
    return graph.select("node", "other", "likeness")


def _multiplied(pairs: DataFrame) -> DataFrame:
    """The inner product, in double precision, of pairs (query, node, left, right)."""
    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ij,ij->i", _matrix(batch.column(2)).astype(float), _matrix(batch.column(3)).astype(float))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores)], names=["query", "node", "score"])

    return pairs.select("query", "node", "left", "right").mapInArrow(multiplied, "query long, node long, score double")


def _scored(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the inner product to pairs (query, node)."""
    full = (pairs.join(vectors.select("node", F.col("vector").alias("right")), "node")
            .join(vectors.select(F.col("node").alias("query"), F.col("vector").alias("left")), "query"))
    return _multiplied(full)


def greedy_search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, settings: GraphSettings) -> DataFrame:
    """All nodes that each query (column query, a node of the graph) has met, with scores.

    Vectors much longer than the others have large products with many but are near none of them in the
    graph, so every query meets the longest ``width`` vectors at the start.
    """
    ties = graph.select("node", "other").unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    start = queries.join(graph.select(F.col("node").alias("query"), F.col("other").alias("node")), "query")
    seen = _scored(start.select("query", "node").unionByName(queries.select("query", F.col("query").alias("node"))), vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.orderBy(F.desc(square), "node").limit(settings.width).select("node", F.col("vector").alias("right"))
    asked = queries.join(vectors.select(F.col("node").alias("query"), F.col("vector").alias("left")), "query")
    seen = seen.unionByName(_multiplied(asked.crossJoin(F.broadcast(longest)))).dropDuplicates(["query", "node"])
    seen = seen.withColumn("done", F.col("query") == F.col("node")).checkpoint()
    while True:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
        ranked = seen.withColumn("next", ~F.col("done") & (F.row_number().over(order) <= settings.width)).checkpoint()
        if ranked.filter("next").isEmpty():
            return seen.select("query", "node", "score")
        ahead = ranked.filter("next").select("query", "node").join(ties, "node").select("query", F.col("other").alias("node")).distinct()
        fresh = ahead.join(ranked.select("query", "node"), ["query", "node"], "left_anti")
        seen = (ranked.select("query", "node", "score", (F.col("done") | F.col("next")).alias("done"))
                .unionByName(_scored(fresh, vectors).withColumn("done", F.lit(False))).checkpoint())


def nearest_vectors(rows: DataFrame, queries: Column, count: int = 20, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """The ``count`` vectors of largest inner product found for each row (vec_id, embedding) that ``queries`` selects.

    Returns query_id, ``rank`` from 1, vec_id and ``score``; ties go to the smaller vec_id, a query never
    finds itself. Unusable vectors (see ``usable``) and null ids take no part. Equal vectors are one node
    of the graph. Vectors must have one common size. Other columns are not read; an empty table gives an
    empty result.
    """
    good = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    placed = with_group_facts(good, ["vector"], F.col("vec_id"), "node", "copies", "vec_id").checkpoint()
    vectors = placed.filter("vec_id = node").select("node", "vector").dropDuplicates(["node"]).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.agg(F.max(square)).first()[0] or 0.0
    pad = F.sqrt(F.greatest(F.lit(longest) - square, F.lit(0.0))).cast("float")
    points = vectors.select("node", F.concat("vector", F.array(pad)).alias("point"))
    graph = neighbour_graph(points, settings)
    asking = placed.filter(queries).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    found = greedy_search(asking.select("query").distinct(), graph, vectors, settings)
    near = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    best = found.withColumn("nth", F.row_number().over(near)).filter(F.col("nth") <= count + 1).drop("nth")
    inside = Window.partitionBy("node").orderBy("vec_id")
    members = (placed.select("node", "vec_id").distinct().withColumn("nth", F.row_number().over(inside))
               .filter(F.col("nth") <= count + 1).drop("nth"))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.distinct().join(best, "query").join(members, "node").filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
