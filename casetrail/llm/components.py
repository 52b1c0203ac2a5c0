"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.plans.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); the component is named by one of its nodes.

    Each pass sends every node to the neighbour, or itself, that comes first
    in a hashed order, and draws the edges anew between the chosen nodes. The
    hashed order shrinks even long chains by a constant factor, so the number
    of passes grows with the logarithm of the longest chain. A node with very
    many neighbours costs one partial minimum per task, never a gathered list.
    """
    levels = []
    while True:
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        order = F.xxhash64(F.col("b"), F.lit(len(levels)))
        chosen = (
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.struct(order.alias("h"), F.col("b").alias("to"))).alias("near"))
            .withColumn("own", F.struct(F.xxhash64("node", F.lit(len(levels))).alias("h"), F.col("node").alias("to")))
            .select("node", F.least("near", "own")["to"].alias("to"))
        )
        levels.append(cut_lineage(chosen))
        at_a = levels[-1].select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        at_b = levels[-1].select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        edges = cut_lineage(
            edges.join(at_a, "a").join(at_b, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break
    found = levels.pop().select("node", F.col("to").alias("component"))
    for level in reversed(levels):
        above = found.select(F.col("node").alias("to"), "component")
        found = level.join(above, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
