"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.common import staged


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns a, b) with the smallest node it reaches.

    Alternates two steps: hang all larger neighbours of a node on its smallest neighbour,
    then all smaller ones. Both only need the minimum per node, which is combined inside each
    task first, so a node with very many neighbours is no bottleneck. Each round is staged in
    the shared folder; the number of rounds grows with the logarithm of the longest chain.

    Returns columns node, root for every node that has an edge to another node.
    """
    current = staged(spark, edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        current = staged(spark, _small_star(_large_star(current)), "links")
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _with_minimum(neighbours: DataFrame) -> DataFrame:
    lowest = neighbours.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return neighbours.join(lowest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    return (
        _with_minimum(both).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    linked = _with_minimum(down)
    return (
        linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .union(linked.select("u", "m"))
        .where("a <> b")
        .distinct()
    )
