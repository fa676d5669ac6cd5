"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b of type long) its component.

    Returns node and root, where root is one node of the component.  Each pass
    lets every node join the neighbour of lowest rank, under ranks drawn anew
    for each pass, and merges the nodes that joined the same one.  So long
    chains shrink by a constant factor a pass, as large groups do.  A node's
    neighbours are only ever aggregated, never gathered.  The result is stored,
    so that no later use repeats the joins of all passes.
    """
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(edges.where("a != b").select(F.inline(both)).distinct())
    passes: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda c, k=len(passes): F.struct(F.xxhash64(F.col(c), F.lit(k)), F.col(c).alias("node"))
        lowest = links.groupBy("a").agg(F.min(rank("b")).alias("b"))
        joins = materialize(lowest.select("a", F.least(rank("a"), "b")["node"].alias("to")))
        passes.append(joins)
        other = joins.select(F.col("a").alias("b"), F.col("to").alias("other"))
        links = materialize(
            links.join(joins, "a").join(other, "b").where("to != other").select(F.col("to").alias("a"), F.col("other").alias("b")).distinct()
        )
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = passes[-1].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for joins in reversed(passes[:-1]):  # from the fewest nodes to all
        later = roots.withColumnRenamed("node", "to")
        roots = joins.join(later, "to", "left").select(F.col("a").alias("node"), F.coalesce("root", "to").alias("root"))
    return materialize(roots)
