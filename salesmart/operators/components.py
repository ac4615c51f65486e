"""Connected components of an edge table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialise import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its least node.

    Each round gives every node the least component among its neighbours and
    then follows components to their own component, so the number of rounds
    grows with the logarithm of the longest path.  Least values are folded
    before each shuffle.
    """
    both = materialise(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                       "component-edges")
    labels = materialise(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                         .withColumnRenamed("a", "node"), "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        stepped = materialise(nearest.join(above, "next").select(
            "node", "before", F.least("next", "above").alias("component")), "components")
        labels = stepped.select("node", "component")
        if stepped.where("component <> before").isEmpty():
            return labels
