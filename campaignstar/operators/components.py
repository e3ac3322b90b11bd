"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.sources.storage import store


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the undirected links (a, b), where
    label is the smallest node of its connected component.

    Each round finds the smallest label among those of a node and its
    neighbours. The node takes it, and so does the node that its label names:
    whole groups join at once, however far their members lie from the smallest
    node. Then each takes the label of its label. The rounds grow with about
    the logarithm of a component's width. Labels are written after each round
    and joined by sorting, never broadcast: only the number of changed rows
    reaches the caller, however many rounds there are.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = store(links.union(links.select("b", "a")), "links")
    labels = store(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
                   .withColumn("changed", F.lit(True)), "labels")
    while not labels.filter("changed").isEmpty():
        around = (edges.join(labels.hint("merge"), edges.b == labels.node)
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        nearest = store(labels.join(around.hint("merge"), "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels-near")
        named = nearest.where("label < old").select(F.col("old").alias("node"), F.lit(None).cast("long").alias("old"), "label")
        joined = store(nearest.union(named).groupBy("node").agg(F.max("old").alias("old"), F.min("label").alias("label")), "labels-joined")
        target = joined.select(F.col("node").alias("at"), F.col("label").alias("onward"))
        labels = store(joined.join(target.hint("merge"), joined.label == target.at).select(
            "node", F.col("onward").alias("label"), (F.col("onward") != F.col("old")).alias("changed")), "labels")
    return labels.select("node", "label")
