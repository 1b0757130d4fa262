"""Connected components of a graph given as edges, for chains of any length.

Two steps alternate, each a grouped minimum joined back to the edges: every
node points its larger neighbours at its smallest neighbour, then every node
points its smaller neighbours and itself there. The number of rounds grows with
the logarithm of the longest chain, so there is no limit on rounds. Edges are
stored each round, which keeps lineage short.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.workspace import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "to").union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return both.join(least, "node").filter("to > node").select(
        F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    others = edges.join(least, "node").filter("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return others.union(least.select("node", F.col("least").alias("to"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is
    its smallest node. Edges of a node with itself or with NULL link nothing,
    and a node that has no others is left out."""
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    links, before = materialise(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, links = state, materialise(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("to").alias("component")).union(roots)
