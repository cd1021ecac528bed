"""Connected components of a large graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges that a task takes at least, so that a small graph isn't spread over thousands of tiny shuffle files.
_TASK_EDGES = 2000


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b) the smallest node of its component.

    Returns ``node`` and ``component``; nodes whose component is themselves are left out, as are
    nodes without an edge to another node. Each round links all larger neighbours of a node to its
    smallest one, so components shrink to stars in a number of rounds that grows with the logarithm
    of their size. Both halves of a round are checkpointed, so a lost executor repeats one at most and
    Spark's driver holds few stages at once.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state, tasks = now, 2 + now[0] // _TASK_EDGES
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (both.join(least, "node").filter("component > node")
                  .select(F.col("component").alias("node"), F.least("node", "low").alias("component"))
                  .coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        smallest = larger.groupBy("node").agg(F.min("component").alias("low"))
        rest = larger.join(smallest, "node").filter("component != low")
        links = (rest.select(F.col("component").alias("node"), F.col("low").alias("component"))
                 .unionByName(smallest.withColumnRenamed("low", "component"))
                 .coalesce(tasks).distinct().coalesce(tasks).checkpoint())
