"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.llm.stored import stored


def _hooked(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links each node's larger (or all its smaller) neighbours to the smallest node
    around it. The smallest is found by a partial aggregation and joined back, so
    that the neighbours of one node never have to meet in a task."""
    around = edges.union(edges.select("b", "a")).toDF("a", "b") if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(least, "a")
    if both_ways:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", "m")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (its first two columns, of one
    orderable type): ``root`` is the smallest node reachable. Edges are contracted
    alternately towards the smallest neighbour until each component is a star;
    the rounds grow with the logarithm of its size."""
    a, b = edges.columns[:2]
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    now, before = stored(now, "edges"), None
    while True:
        now = stored(_hooked(_hooked(now, True), False), "edges")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(now.select("b", "b").distinct())
