"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.runtime import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    Each iteration applies pointer jumping: the edge to a node's parent (its smallest neighbour) is redirected to
    its grandparent, and its other edges are rewired to connect the endpoints' parents. Path lengths halve and the
    edge count never grows. The loop converges when every component is a star.
    """
    edges = input_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")
    )
    while True:
        parents = store(
            edges.groupBy("node").agg(
                F.min("neighbour").alias("root"), F.max("neighbour").alias("last")
            )
        )
        neighbour_parents = parents.select(
            F.col("node").alias("neighbour"), F.col("root").alias("next")
        )
        unconverged = parents.join(
            neighbour_parents, F.col("root") == F.col("neighbour"), "left"
        ).filter((F.col("root") != F.col("last")) | F.col("next").isNotNull())
        if unconverged.isEmpty():
            return parents.select("node", "root")
        src = F.when(F.col("neighbour") == F.col("root"), F.col("node")).otherwise(
            F.col("root")
        )
        dst = F.coalesce("next", "neighbour")
        rewired = (
            edges.join(parents, "node")
            .join(neighbour_parents, "neighbour", "left")
            .filter(src != dst)
        )
        edges = store(
            rewired.select(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
            )
        )
