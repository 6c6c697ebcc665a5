"""Connected components of a graph held as an edge table, as a loop of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of an undirected graph.

    ``edges`` has the columns ``src`` and ``dst`` (any type with an order, both the same);
    repeated edges and loops are harmless, edges with a null end are ignored. Returns one row
    per node: ``node`` and ``component``, the smallest node it can reach. An empty graph gives
    no rows.

    Each round a node takes the smallest label among its neighbours, then the label of that
    label, so long chains shrink geometrically. Labels stay in tables: the driver only learns
    how many changed. A hub's edges meet its label in a plain join of two stored tables, which
    adaptive execution can split, and the minimum per node is partly taken before the shuffle.
    """
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    both = staged(edges.select("src", "dst").union(edges.select("dst", "src")).distinct(), "edges")
    labels = staged(
        both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near")).select("node", F.least("node", "near").alias("label")),
        "labels",
    )
    while True:
        near = both.join(labels, both.src == labels.node).groupBy("dst").agg(F.min("label").alias("near"))
        lower = staged(
            labels.join(near, labels.node == near.dst).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")),
            "labels",
        )
        if lower.where("label < old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        jump = lower.select(F.col("node").alias("via"), F.col("label").alias("next"))
        labels = staged(lower.join(jump, lower.label == jump.via).select("node", F.col("next").alias("label")), "labels")
