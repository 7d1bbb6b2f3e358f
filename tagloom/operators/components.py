"""Connected components of a graph whose edges are rows.

Every node is attached to ever smaller neighbours until each component is a
star around its smallest node.  A round takes two steps: larger neighbours
move to a node's smallest neighbour, then smaller ones do.  Stars form after
a number of rounds that grows with the logarithm of the component size, and
no task ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ids import reliable_checkpoint


def _attach(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each ``b`` next to an ``a`` to the smallest node around ``a``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = pairs.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map every node of ``edges`` to the smallest node it is linked to.

    Returns ``node`` and ``component``, one row per node that has an edge to another
    node.  Edges with a null end, loops and repeated edges add nothing.
    """
    differ = F.col(left) != F.col(right)  # not true of a null end either
    links = edges.where(differ).select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = reliable_checkpoint(links.distinct())
    seen = None
    while True:
        # A fixed point is recognised by its number of links and two sums over them.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state[0] == 0 or state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = reliable_checkpoint(_attach(_attach(both, larger=True), larger=False))
