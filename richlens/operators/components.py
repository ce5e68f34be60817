"""Connected components of an undirected graph given as an edge list.

Two steps alternate until the links stop changing.  The large step hangs every
larger neighbour of a node on the least id the node knows; the small step hangs
a node and its smaller neighbours on the least of them.  What remains is a star
around the least id of each component.  Paths shorten by a factor each round,
so the number of rounds grows with the logarithm of the longest chain.

Every round is written as a table in the shared work folder and read back:
lineage stays one round long, a lost executor never loses a round, and Spark
plans the next round with true sizes.  The joins attach one least id per node
to that node's links, so adaptive execution can split the links of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from richlens.sources.sinks import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _large_step(edges: DataFrame) -> DataFrame:
    """``edges`` hold (u, v) with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_least_neighbour(both), "u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_step(edges: DataFrame) -> DataFrame:
    """``edges`` hold (u, v) with u > v."""
    least = _least_neighbour(edges)
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that appears in an edge with two ends;
    the component is the least node id in it.  Ids must be orderable (e.g.
    bigint); repeated edges, loops and edges with a null end are harmless."""
    a, b = F.col(src), F.col(dst)
    given = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    current = stored(given, "components")
    loops = current.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"), F.col("u").alias("component"))
    current = current.where(F.col("u") != F.col("v"))
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        current = stored(_small_step(_large_step(current)), "components")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots).unionByName(loops.join(members.unionByName(roots), "node", "left_anti"))
