"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import landed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    Each round every node points at one neighbour, or stays, by a random order
    drawn anew per round; edges are then redrawn between the nodes pointed at.
    The number of nodes falls by a constant factor per round whatever the shape
    of the graph, and a node with very many neighbours only ever sends and
    receives minima.  ``component`` is one of the component's nodes.
    """
    edges = landed(edges.where("a <> b").distinct(), "edges")
    labels = landed(
        edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node")),
        "labels",
    )
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = F.struct(F.xxhash64("to", F.lit(turn)).alias("rank"), "to")
        arrows = (
            edges.select(F.col("a").alias("node"), F.col("b").alias("to"))
            .union(edges.select("b", "a"))
            .union(edges.select("a", "a"))
            .union(edges.select("b", "b"))
            .groupBy("node")
            .agg(F.min(rank)["to"].alias("to"))
        )
        arrows = landed(arrows.where("node <> to"), "arrows")
        labels = landed(
            labels.join(arrows.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "labels",
        )
        a = arrows.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        b = arrows.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        moved = edges.join(a, "a", "left").join(b, "b", "left").select(
            F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b")
        )
        edges = landed(
            moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges"
        )
    return labels
