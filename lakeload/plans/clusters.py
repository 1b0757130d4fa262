"""Identity clusters: person ids linked through shared identity numbers.

Two ids are linked when rows of theirs share an identity number; clusters are the
connected groups of that relation. Each number links its ids to the smallest of
them, a grouped minimum that is combined map-side, so a number that very many ids
share adds one edge for each id. The clusters are the connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.numbers import dni_number, id_number
from lakeload.operators.components import connected_components


def identity_clusters(personas: DataFrame) -> DataFrame:
    """One row per person id number: its cluster (smallest id) and cluster size."""
    rows = personas.select(id_number("id_persona").alias("node"), dni_number("dni").alias("via")).filter(
        F.col("node").isNotNull())
    shared = rows.filter(F.col("via").isNotNull()).distinct()
    first = shared.groupBy("via").agg(F.min("node").alias("first"))
    linked = connected_components(shared.join(first, "via").select(F.col("first").alias("a"), F.col("node").alias("b")))
    labels = rows.select("node").distinct().join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id_persona"), F.col("label").alias("cluster_id"), "cluster_size")
