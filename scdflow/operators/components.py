"""Connected components of a graph given as a table of edges, in about as many rounds as the logarithm of its longest path.

Every round connects each node's larger neighbours to its least one (large star), then each node and its
smaller neighbours to the least of them (small star). Paths about halve in length each time, however they are
ordered, until every node hangs on the least node of its component. All steps are aggregations and joins, so
a node with very many neighbours is reduced before the shuffle, and no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges lead from the larger to the smaller node here, as the large star leaves them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `label`, the least node of its component, for every node of the edges in the first two columns.

    Edges may repeat and point either way; an edge to itself keeps its node, and one with a null is ignored.
    The edges and each round are checkpointed: they are read several times, and lost work costs one round.
    """
    edges = edges.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    nodes = edges.select("a").union(edges.select("b")).distinct()
    stars, before = edges.where("a != b"), None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("label"))
