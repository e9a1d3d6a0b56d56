"""Connected components of a graph given as a table of edges.

Alternating "large star" and "small star" steps hang every node under the smallest node it can
see; paths halve, so the number of rounds grows with the logarithm of the longest chain.  Every
step is a grouped minimum and an equi-join: a node with very many neighbours is combined before
the shuffle and its join side can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import session


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.toDF("u", "v")).distinct()


def connected_components(edges: DataFrame, u: str, v: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge to another.

    Loops and edges with a null end are ignored; direction and repetition do not matter.
    """
    session.checkpoint_root(edges.sparkSession)
    a, b = F.col(u), F.col(v)
    current = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
